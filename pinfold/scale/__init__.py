"""Utilities for preserving job parallelism under data skew, where one key holds a large share of the rows."""

"""Read-only jobs: each takes a SparkSession and the folder of input tables, and returns a DataFrame.

A job with side outputs, such as rejected lines, also takes an ``output`` folder and writes all
of its tables there.
"""

"""Data I/O: schema definitions, raw dumps, report directories and the versioned store."""

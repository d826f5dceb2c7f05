"""The rules of the domain, as functions from DataFrames to DataFrames.

None opens or writes a table. Those that iterate, or use an intermediate result more than once,
checkpoint it, so calling them already runs jobs.
"""

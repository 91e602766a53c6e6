"""Jobs: each reads named tables from a folder given by the caller and returns a DataFrame.

Jobs whose purpose includes storing a result write it under a fresh folder of the session's
shared folder (or one the caller names) and return the stored table read back. A ``*_SQL``
constant beside a job states its result as a DuckDB statement over the same tables; the tests
compare the two.
"""

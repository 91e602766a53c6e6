"""Table operations composed from Spark built-ins.

Each function takes and returns DataFrames, so they chain with ``DataFrame.transform`` and stay
inside one Catalyst plan. Python runs only where a caller hands in Python code (``rows``).
"""

"""Row-level and aggregate expressions.

Each helper takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` or ``expr``.
They use only built-in functions, so rows are never serialised to Python.
"""

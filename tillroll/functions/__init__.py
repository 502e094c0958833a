"""Column expressions composed from Spark's built-in functions.

Arguments are column names or SQL expressions. Results are independent of the session time zone and
of ANSI mode.
"""

"""Warehouse load jobs. Each job is idempotent and safe to restart after an interruption.

Entry points take `(spark, source, target)`. `source` is a directory of raw extracts or a warehouse.
If `target` is omitted, tables are written to a new directory under the session's shared directory.
"""

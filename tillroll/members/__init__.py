"""Loyalty member analyses. Each takes `(spark, source)`, where `source` is a loaded warehouse or raw extracts."""

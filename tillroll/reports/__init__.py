"""Sales reports. Each takes `(spark, source)`, where `source` is a loaded warehouse or a directory of raw extracts."""

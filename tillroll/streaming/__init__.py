"""Structured Streaming jobs that load incoming Parquet files.

Rows can arrive weeks late and clock skew can reach years, so no watermark is safe. Streaming state is
therefore stored in warehouse tables, where it can grow and be looked up by key range, rather than
in a state store that could never evict it. Results do not depend on micro-batch sizes or restarts.

Entry points take `(spark, source, target)` and a `Pace`. By default they process all available files
and return the stored result. Calling them again with the same `target` resumes from the checkpoint.
"""

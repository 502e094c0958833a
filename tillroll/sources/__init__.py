"""Data sources and sinks: landing files, source extracts and the warehouse."""

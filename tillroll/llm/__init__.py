"""Prepare a text corpus for language-model training: filter, deduplicate, redact, score, pack and store it.

Spark handles all partitioning and shuffling; within a task, numpy and Arrow process one bounded block at a time.
Intermediate results are materialised in the session's shared folder, so executor loss only reruns in-flight tasks.
The rest of the library does not depend on this package. See README.md in this directory for each operator.
"""

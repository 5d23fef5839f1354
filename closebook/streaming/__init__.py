"""Structured Streaming versions of the jobs.

No query uses a watermark, because late files and quotes are always accepted. Per-key state is therefore stored in
tables, and each micro-batch rewrites only the affected partitions. Every merge is idempotent and order-independent, so
replaying a micro-batch after a restart has no effect.
"""

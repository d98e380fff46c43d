"""Structured Streaming versions of the jobs, reading from landing directories.

Streams that feed the warehouse layers never drop late data, so they store their state in tables
instead of using a watermark. Only ``live`` drops late data to keep its state small.
Micro-batch processing is idempotent in every stream.
"""

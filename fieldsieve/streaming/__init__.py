"""Structured Streaming versions of the batch jobs.

Rows may arrive weeks late and must still be processed, so no query uses a watermark. Each job
stores its checkpoint in its output directory and can be stopped and restarted at any point.
"""

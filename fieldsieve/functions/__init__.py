"""Row-level column expressions.

These run in the JVM, except for `keywords` and `terms`, which operate on Arrow batches. Building
each expression node takes several JVM calls, so large expressions are cached for reuse by
streaming jobs and training loops.
"""

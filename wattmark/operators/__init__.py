"""Domain-independent DataFrame operators that take column names as arguments.

Keys may be heavily skewed. An operator therefore collects a group into a single task only when its
size is bounded independently of data volume, usually by the calendar, and documents that bound.
"""

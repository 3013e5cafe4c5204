"""Descriptive analyses of demand, weather and generation.

These operate on current rows. A zone has at most one per day and series regardless of polling
frequency, so the date range bounds the size of every per-zone window partition. Markets have no
such bound and are used only in aggregations and lookups.
"""

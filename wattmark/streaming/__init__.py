"""Streaming jobs that keep stored tables up to date as rows arrive.

Corrections can arrive months late and must still be applied, so no job uses an event-time
watermark. Unbounded state is therefore kept in monthly tables rather than in the state store. Every
micro-batch is applied with idempotent writes, so the result does not depend on arrival order, batch
boundaries or restarts.
"""

"""Extraction: plan requests for each run, fetch the responses and land them as documents."""

"""Data quality: warehouse data tests, the release gate, and audits of documents and readings."""

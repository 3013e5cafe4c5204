"""Change history of the data across extractions."""

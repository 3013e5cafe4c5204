"""Data sources and sinks: input tables, the landing area, the warehouse and exports."""

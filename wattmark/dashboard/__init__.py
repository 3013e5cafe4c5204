"""Dashboard KPIs and chart datasets as DataFrames."""

"""Inputs: typed Parquet tables, caller-held records, and a partitioned custom line source."""

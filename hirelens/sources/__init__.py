"""Inputs and outputs: fixed schemas, table and CSV readers, Parquet and CSV writers, catalog registration."""

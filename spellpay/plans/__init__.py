"""Queries and jobs over a folder of raw input tables, each taking (spark, data_dir)."""

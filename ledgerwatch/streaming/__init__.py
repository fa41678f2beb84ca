"""Continuous versions of the audits, built on Structured Streaming.

Each monitor reads an input table as a file stream, keeps its progress in a checkpoint folder
and publishes results to Parquet tables that batch readers can query at any time.
"""

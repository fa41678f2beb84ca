"""Training-data operators: quality rules, deduplication, decontamination, tokens and packing.

Every operator takes DataFrames and returns a DataFrame.  Texts are read whole, nothing is
collected to the driver, and the heavy per-text work runs in Arrow batches inside Spark tasks.
"""

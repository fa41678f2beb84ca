"""Runnable jobs: one function per named query, each taking ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per input (``scan_state.parquet``, ``chains.parquet`` ...).
Where a query can be stated as plain SQL, a ``<query>.sql`` file beside these modules gives that
statement; it reads the input tables under their own names and serves as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

"""ledgerwatch: audit and repair sequentially numbered ingestion ledgers with Spark.

The library answers the questions an operator of a block-ingestion pipeline asks every day
-- which blocks are missing, stored twice or failed, how far metadata processing has got,
which range to backfill -- plus the operational side around it: where jobs run, what their
latest log lines say, and which archived log indices or filesystem snapshots to restore or
drop.  Every operator is a function from DataFrames to a DataFrame built from Spark's own
relational operators, so Catalyst plans it and the work spreads over the cluster.

Subpackages:

* ``sources``   -- declared schemas, table readers, JSON catalogs, CSV manifests, findings sinks
* ``functions`` -- column expressions (UTC days and hours, log templates) and ordered-sequence helpers
* ``operators`` -- the audit, placement, log and archive operators
* ``plans``     -- runnable jobs: one function per named query, taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming monitors that keep the checks current as data arrives
"""

__version__ = "0.1.0"

"""spokeline: incremental analytics for paged incident feeds, built on Spark.

The library lands time-windowed JSON from a paged feed, refines it through
raw, initial and final layer tables partitioned by batch day, keeps the
latest version of every incident, reports daily counts by type, and tracks
per-day progress in a ledger so that backfills and retries are safe.

Every operator is a DataFrame-to-DataFrame function; I/O happens at the
edges (``spokeline.sources``) and the composed jobs live in
``spokeline.plans`` and ``spokeline.streaming``.
"""

__version__ = "0.1.0"

"""Change analysis across archived snapshots.

Windows in this package are partitioned by site or connection after deduplication, so a window partition has
at most one row per snapshot.
"""

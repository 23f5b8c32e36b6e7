"""Source-independent DataFrame transformations.

Most operate on *points*: rows with the series key columns, a snapshot_date, a denominator, a
numerator and a rate. A series has at most one point per date, so a window partitioned by series is
bounded by the number of dates. Dates, boards and cells have no such bound on their row counts and
are never used as window partitions; see `ordering` for how those are ranked and scanned.

Operators are lazy, except for those that iterate or read their input several times. These eagerly
materialize the input in the shared checkpoint directory when called.
"""

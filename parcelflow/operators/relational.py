"""Generic relational building blocks.

All of them are expressed with DataFrame operations so Catalyst can push
filters and prune columns through them. They avoid collecting keys to the
driver and avoid windows whose partitions grow with a hot key where an
aggregate or a time-bucketed window does the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = True) -> DataFrame:
    """One whole row per key: the one with the largest (``latest``) or smallest ``order`` tuple.

    Written as a single aggregate of ``max``/``min`` over a struct, so Spark
    combines partially before the shuffle and a hot key costs one row per
    map task rather than one huge sort group. Put a unique column last in
    ``order`` to break ties deterministically.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*_cols(order), *_cols([c for c in rest if c not in order]))
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, *[F.col("_pick").getField(c).alias(c) for c in rest])


def filter_membership(col: Column, values, negate: bool = False) -> Column:
    """In-list predicate that is never NULL; the negated form keeps NULL values."""
    vals = sorted(set(values))
    inside = F.coalesce(col.isin(vals), F.lit(False)) if vals else F.lit(False)
    return ~inside if negate else inside


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` value (no session zone involved)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), c)


def flag_close_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_cols: Sequence[str],
    within_seconds: int,
    direction: str,
    out_col: str,
) -> DataFrame:
    """Add boolean ``out_col``: does the previous (or next) row of the group lie within the window?

    Rows are grouped by ``keys`` and ordered by ``time_col`` then ``tie_cols``.
    For ``direction='previous'`` the flag is true when the preceding row's time
    is at most ``within_seconds`` earlier; for ``'next'`` when the following
    row's time is at most that much later. Rows with a NULL key have no
    neighbour. Rows equal in every column behave like consecutive rows of the
    ordering (the later twin sees the earlier one at distance zero).

    Instead of one window per group (a single task for a hot group), the time
    axis is cut into buckets of ``within_seconds``: each row stands in its own
    bucket and is copied into the adjacent one, so a window partitioned by
    ``(keys, bucket)`` sees every neighbour that can be close enough. The work
    per task is bounded by the rows of one group in two buckets. A copy holds
    only what places it in the ordering, so wide rows are shuffled once.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    width = int(within_seconds) * 1_000_000
    row_cols = list(df.columns)
    row_hash = F.xxhash64(*[F.col(c) for c in row_cols])
    base = df.withColumn("_t", epoch_micros(time_col)).withColumn("_h", row_hash)
    bucket = F.floor(F.col("_t") / F.lit(width)).cast("long")
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("copy"))
    copy = F.struct((bucket + F.lit(1 if direction == "previous" else -1)).alias("bucket"), F.lit(True).alias("copy"))
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    placed = base.withColumn("_c", F.explode(F.when(has_keys & F.col("_t").isNotNull(), F.array(own, copy)).otherwise(F.array(own))))
    light = [F.col(c) if c in (*keys, *tie_cols) else F.when(~F.col("_c.copy"), F.col(c)).alias(c) for c in row_cols]
    placed = placed.select(*light, "_t", "_h", F.col("_c.bucket").alias("_bucket"), F.col("_c.copy").alias("_copy"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_t", *tie_cols, "_h")
    neighbour = F.lag if direction == "previous" else F.lead
    near = F.abs(F.col("_t") - neighbour("_t").over(w)) <= F.lit(width)
    # rows identical in every column stand next to each other, with or without a time
    twin = F.col("_h") == neighbour("_h").over(w)
    close = F.coalesce(near, F.lit(False)) | F.coalesce(twin, F.lit(False))
    flagged = placed.withColumn(out_col, has_keys & close).where(~F.col("_copy"))
    return flagged.select(*row_cols, out_col)


def snapshot_as_of(df: DataFrame, snapshot_col: str, period_end, lag_days: int = 5) -> DataFrame:
    """Rows of the snapshot that applies to a period ending at ``period_end``.

    The snapshot is the earliest value of ``snapshot_col`` strictly after
    ``period_end + lag_days``; if there is none, the latest one. The choice is a
    one-row aggregate joined back (broadcast: exactly one row), so the
    snapshot rows never pass through the driver.
    """
    end = F.lit(str(period_end)).cast("date") if not isinstance(period_end, Column) else period_end
    cutoff = F.date_add(end, lag_days)
    chosen = df.agg(
        F.coalesce(
            F.min(F.when(F.col(snapshot_col) > cutoff, F.col(snapshot_col))),
            F.max(F.col(snapshot_col)),
        ).alias("_snap")
    )
    return df.join(F.broadcast(chosen), F.col(snapshot_col) == F.col("_snap"), "left_semi")


def first_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, largest: bool = False, out_col: str = "values"
) -> DataFrame:
    """Per group, the ``k`` smallest (or largest) distinct values as a sorted array.

    Distinct values are ranked with ``dense_rank``; the rank filter is planned
    as a window group limit, so each group keeps at most ``k`` rows before the
    array is built.
    """
    order = F.col(value_col).desc() if largest else F.col(value_col).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    ranked = (
        df.select(*keys, value_col)
        .where(F.col(value_col).isNotNull())
        .withColumn("_r", F.dense_rank().over(w))
        .where(F.col("_r") <= k)
    )
    agg = ranked.groupBy(*keys).agg(F.array_sort(F.collect_set(value_col)).alias(out_col))
    if largest:
        agg = agg.withColumn(out_col, F.reverse(F.col(out_col)))
    return agg


def pad_array(arr: Column, k: int, repeat_last: bool) -> Column:
    """Array of exactly ``k`` elements: short arrays padded with NULL or with their last element."""
    idx = F.sequence(F.lit(1), F.lit(k))
    if repeat_last:
        return F.transform(
            idx, lambda i: F.try_element_at(arr, F.least(i, F.greatest(F.size(arr), F.lit(1))))
        )
    return F.transform(idx, lambda i: F.try_element_at(arr, i))

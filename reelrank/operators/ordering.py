"""Top-k lists, row numbers and running totals that never send a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.joins import lookup_join

Order = Sequence[Column | str]

# monotonically_increasing_id puts the partition id in the upper bits and the row in the lower 33.
_ROW_BITS = 33

# Running totals restart every 2^20 seconds, which is about twelve days.
_PERIOD_BITS = 20

# A key is hot if it holds more than 1/N of the rows, so there are fewer than N hot keys.
_MAX_FREQUENT = 256

# Rows of a hot key are split into time buckets of 2^16 seconds, which is about 18 hours.
_STEP_BITS = 16
ROWS_PER_WINDOW = 500_000


def top_rows(df: DataFrame, order: Order, k: int, place: str = "rank") -> DataFrame:
    """Return the first ``k`` rows by ``order``, numbered from 1. Each task emits only its top k."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn(place, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order``, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a hot key shuffles k rows per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def range_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort by ``order``, adding a monotonically increasing ``sort_key``."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn("sort_key", F.monotonically_increasing_id())


def add_global_row_number(sorted_df: DataFrame, place: str) -> DataFrame:
    """Convert the ``sort_key`` from ``range_sort`` into consecutive 1-based row numbers.

    The input must be materialized: recomputing the sort could sample different partition bounds.
    The broadcast offsets table has one row per partition of that sort.
    """
    indexed = sorted_df.withColumn("_run", F.shiftright("sort_key", _ROW_BITS))
    rows_before = F.sum("count").over(Window.orderBy("_run")) - F.col("count")
    offsets = (
        indexed.groupBy("_run").count().select("_run", rows_before.alias("_offset"))
    )
    row_in_partition = F.col("sort_key").bitwiseAND(2**_ROW_BITS - 1)
    return (
        indexed.join(F.broadcast(offsets), "_run")
        .withColumn(place, F.col("_offset") + row_in_partition + 1)
        .drop("_run", "_offset", "sort_key")
    )


def totals_before(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_before`` and ``sum_before`` over earlier ratings, per ``keys`` and ``ts``.

    Running totals are computed at two levels: over seconds within a period, and across periods.
    A window thus holds at most one row per second of a period, or thirty rows per year, regardless
    of key skew.
    """

    def sum_preceding(
        df: DataFrame, group: Sequence[str], time_col: str, scope: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group)
            .orderBy(time_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            *group,
            time_col,
            F.coalesce(F.sum("n").over(window), F.lit(0)).alias(f"n_{scope}"),
            F.coalesce(F.sum("s").over(window), F.lit(0.0)).alias(f"sum_{scope}"),
        )

    # Filter explicitly: Spark would infer it for only one join side, preventing shuffle reuse.
    bucketed = ratings.withColumn("period", F.shiftright("ts", _PERIOD_BITS))
    bucketed = bucketed.filter(F.col("period").isNotNull())
    period_keys = [*keys, "period"]
    per_second = bucketed.groupBy(*period_keys, "ts").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s")
    )
    per_period = per_second.groupBy(period_keys).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    within_period = sum_preceding(per_second, period_keys, "ts", "within")
    joined = within_period.join(
        sum_preceding(per_period, keys, "period", "across"), period_keys
    )
    return joined.select(
        *keys,
        "ts",
        (F.col("n_within") + F.col("n_across")).alias("n_before"),
        (F.col("sum_within") + F.col("sum_across")).alias("sum_before"),
    )


def is_hot_time_bucket(ratings: DataFrame) -> Column:
    """Return whether a row's time bucket holds too many ``ratings`` for one window partition."""
    time_bucket = F.shiftright("ts", _STEP_BITS)
    return time_bucket.isin(_find_heavy_hitters(ratings, time_bucket, ROWS_PER_WINDOW))


def with_totals_before(
    df: DataFrame,
    ratings: DataFrame,
    key: str | None,
    prefix: str,
    is_hot_bucket: Column,
) -> DataFrame:
    """Add ``<prefix>_count`` and ``<prefix>_sum`` of strictly earlier ratings with the same key.

    ``df`` is ``ratings`` with any extra columns, and is shuffled once. A regular key uses a single
    window partition. Rows of a hot key, or all rows if ``key`` is None, are split into time
    buckets, each offset by its ``totals_before``. Rows in a hot bucket look up totals by second.
    """
    keys = [key] if key else []
    is_hot_key = (
        F.col(key).isin(_find_heavy_hitters(ratings, F.col(key)))
        if key
        else F.lit(True)
    )
    bucket_start = F.shiftleft(F.shiftright("ts", _STEP_BITS), _STEP_BITS)
    start = (
        F.when(~is_hot_key, 0).when(is_hot_bucket, F.col("ts")).otherwise(bucket_start)
    )
    offsets = totals_before(ratings.filter(is_hot_key).withColumn("ts", start), keys)
    offsets = offsets.withColumnRenamed("ts", "_start")
    bucket_keys = [*keys, "_start"]
    bucketed = df.withColumn("_start", start)

    def with_totals(
        joined: DataFrame, n_within: Column, sum_within: Column
    ) -> DataFrame:
        return joined.select(
            *df.columns,
            (F.coalesce("n_before", F.lit(0)) + n_within).alias(f"{prefix}_count"),
            (F.coalesce("sum_before", F.lit(0.0)) + sum_within).alias(f"{prefix}_sum"),
        )

    running_window = Window.partitionBy(*bucket_keys).orderBy("ts")
    same_ts_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    windowed = with_totals(
        bucketed.filter(~(is_hot_key & is_hot_bucket)).join(
            offsets, bucket_keys, "left"
        ),
        F.rank().over(running_window) - 1,
        F.sum("rating").over(running_window) - F.sum("rating").over(same_ts_window),
    )
    hot_rows = lookup_join(
        bucketed.filter(is_hot_key & is_hot_bucket), offsets, bucket_keys, "left"
    )
    return windowed.union(with_totals(hot_rows, F.lit(0), F.lit(0.0)))


def _find_heavy_hitters(df: DataFrame, value: Column, min_rows: int = 0) -> list[int]:
    """Return the values that occur in a large fraction of rows and more than ``min_rows`` times."""
    counts = df.groupBy(value.alias("value")).count()
    threshold = max(df.count() / _MAX_FREQUENT, min_rows)
    return [row.value for row in counts.filter(F.col("count") > threshold).collect()]

"""Positions in a total order over a whole DataFrame: row numbers, ranks, running sums.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into a single
task. Here the frame is range-partitioned on the order instead, each range is
numbered by a window of its own, and the counts and sums of the earlier ranges
(one row per range, so a bounded broadcast) are added as offsets. Equal sort keys
always land in the same range, so ties rank correctly.

Positions within a group are derived without a window partitioned by the group, which would put a
hot group into one task: a row's position in (group, order) minus the smallest position of its group, or
the counts of the group's levels where the order has few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.columns import join_null_safe

PART = "_range_part"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the frame to the session's checkpoint folder."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before computing global positions")
    return df.checkpoint(eager=True)


def _ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The frame in ranges of the order, fixed on disk so that every later step sees the same split."""
    parts = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return materialize(df.repartitionByRange(parts, *order).withColumn(PART, F.spark_partition_id()))


def positions(
    df: DataFrame,
    order: Sequence[Column],
    *,
    row_number: str | None = None,
    rank: str | None = None,
    running_sum: tuple[Column, str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add global positions of each row in ``order``.

    row_number: 1..N in the total order (the order should be total for this to be deterministic).
    rank: 1 + number of rows strictly before the row's sort key (ties share).
    running_sum: (value, name): sum of value over all rows up to and including this one.
    total: N, the number of rows, taken from the same pass as the positions.
    """
    ranged = _ranges(df, order)
    w = Window.partitionBy(PART).orderBy(*order)
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(running_sum[0]).alias("_s")] if running_sum else []
    stats = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"), *sums)
    offsets = stats.select(
        PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_n").over(Window.partitionBy()).alias("_total_n"),
        *([F.sum("_s").over(before).alias("_off_s")] if running_sum else []),
    )
    out = ranged.join(F.broadcast(offsets), PART)
    if row_number:
        out = out.withColumn(row_number, (F.row_number().over(w) + F.col("_off_n")).cast("bigint"))
    if rank:
        out = out.withColumn(rank, (F.rank().over(w) + F.col("_off_n")).cast("bigint"))
    if running_sum:
        value, name = running_sum
        own = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(name, F.when(F.col("_off_s").isNull(), own).otherwise(F.coalesce(own, F.lit(0)) + F.col("_off_s")))
    if total:
        out = out.withColumn(total, F.col("_total_n").cast("bigint"))
    return out.drop(PART, "_off_n", "_off_s", "_total_n")


def percent_ranks(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Add (rank - 1) / (n - 1) of each of ``values``, ascending; ties share the lower rank, NULLs come first, 0 when n = 1.

    ``key`` is unique. All values are ranked in one order: each row is repeated for every value and
    only the first copy carries the row itself, so the frame is computed, sorted and written once.
    """
    names = list(values)
    row = F.struct(*df.columns)
    copies = [
        F.struct(
            F.lit(i).alias("_kind"),
            F.when(F.lit(i == 0), row).alias("_row"),
            # numbers of different types have columns of their own, so that none loses digits
            *[(v if j == i else F.when(F.lit(False), v)).alias(f"_value{j}") for j, v in enumerate(values.values())],
        )
        for i in range(len(names))
    ]
    long = df.select(F.col(key).alias("_key"), F.inline(F.array(*copies)))
    ranked = positions(long, [F.col("_kind"), *[F.col(f"_value{j}") for j in range(len(names))]], rank="_rank", total="_total")
    n = F.col("_total") / len(names)
    share = F.when(n <= 1, F.lit(0.0)).otherwise((F.col("_rank") - 1 - F.col("_kind") * n) / (n - 1))
    back = ranked.withColumn("_share", share).groupBy("_key").agg(
        F.max_by("_row", F.col("_row").isNotNull()).alias("_row"), *[F.max(F.when(F.col("_kind") == i, F.col("_share"))).alias(c) for i, c in enumerate(names)]
    )
    return back.select("_row.*", *names)


def ranks_from_counts(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """rank() over (partition by group order by value desc) for a value of few levels, such as a rounded index.

    Only the counts of each group's levels are ordered, never its rows.
    """
    before = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = levels.select(*group, value, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(name))
    return join_null_safe(df, ranks, [*group, value])


def from_group_start(df: DataFrame, group: Sequence[str], position: str) -> DataFrame:
    """Turn a global position into one that starts at 1 in each group, whose rows stand together."""
    starts = df.groupBy(*group).agg(F.min(position).alias("_start"))
    return join_null_safe(df, starts, list(group)).withColumn(position, F.col(position) - F.col("_start") + 1).drop("_start")


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """row_number() over (partition by group order by order), without a window on the group."""
    g = [F.col(c).asc_nulls_first() for c in group]
    return from_group_start(positions(df, [*g, *order], row_number=name), group, name)


def ntile_from_position(position: Column, n: Column, buckets: int) -> Column:
    """NTILE(buckets) of a 1-based position among n rows: earlier buckets one larger when uneven."""
    q = F.floor(n / buckets)
    rem = n - q * buckets
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((position - 1 - big) / q) + 1
    ).cast("int")


def prefix_max_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """max(value) over (partition by group order by order rows unbounded preceding), hot groups split.

    The frame is range-partitioned on (group, order), so a group with a huge number of
    rows spans several ranges. Each range takes its own running maximum per group; the
    maximum a group reached in earlier ranges (one row per range and group, so a small
    table) is carried in and combined.
    """
    ranged = _ranges(df, [*[F.col(c).asc_nulls_first() for c in group], *order])
    local_w = Window.partitionBy(PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_max", F.max(value).over(local_w))
    ends = ranged.groupBy(PART, *group).agg(F.max(value).alias("_range_max"))
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(PART, *group, F.max("_range_max").over(earlier).alias("_carry"))
    out = local.join(carry, [PART, *group], "left")
    combined = F.when(F.col("_carry").isNull(), F.col("_local_max")).when(F.col("_local_max").isNull(), F.col("_carry")).otherwise(
        F.greatest(F.col("_local_max"), F.col("_carry"))
    )
    return out.withColumn(name, combined).drop(PART, "_local_max", "_carry")

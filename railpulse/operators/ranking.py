"""Order-based operators that stay distributed: top-k per group, global positions and running sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols`` with a ``rank`` column (1-based).

    Two rounds keep a hot group from landing in one task: rows are first ranked within
    ``(group, salt)`` buckets and only each bucket's top ``k`` survive, then the survivors
    (at most ``k * salt_buckets`` per group) are ranked per group. The result is exact.
    """
    g = list(group_cols)
    salt = F.pmod(F.xxhash64(*(F.col(c) for c in ([salt_col] if salt_col else df.columns))), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*g, "_salt").orderBy(*order_cols))).filter(F.col("_r") <= k)
    second = first.withColumn("rank", F.row_number().over(Window.partitionBy(*g).orderBy(*order_cols)).cast("int")).filter(F.col("rank") <= k)
    return second.drop("_salt", "_r")


def global_positions(df: DataFrame, order_cols, partitions: int | None = None, position_col: str = "position") -> DataFrame:
    """Attach the 1-based position of every row in a total order, without a single-task window.

    The rows are range-partitioned and sorted within partitions, then checkpointed so the
    partition boundaries are fixed; per-partition counts (one row per partition) give each
    partition's offset, and a row's position is its offset plus its index inside the
    partition. ``order_cols`` must form a total order (end with a unique key).
    """
    spark = df.sparkSession
    from railpulse.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    return ordered.join(F.broadcast(offsets), "_pid").withColumn(position_col, (F.col("_off") + local + 1).cast("bigint")).drop("_pid", "_mid", "_off")


def running_sums(df: DataFrame, group_cols, order_col: str, values, partitions: int | None = None) -> DataFrame:
    """Add ``<value>_so_far``: the sum of each value over the group's rows up to and including this one.

    Rows are range-partitioned by group and order, and stored to fix the boundaries. Each
    stretch of a group is summed on its own and then shifted by the stretches before it, so a
    group with most of the rows is spread over many tasks. ``order_col`` must be unique within a
    group, and the group columns must not be null.
    """
    from railpulse.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    g = list(group_cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *g, order_col).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*g, "_part").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    shifts = sums.select(*g, "_part", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    so_far = Window.partitionBy(*g, "_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *[F.sum(v).over(so_far).alias(f"{v}_so_far") for v in values]).join(shifts, [*g, "_part"])
    return summed.withColumns({f"{v}_so_far": F.col(f"{v}_so_far") + F.col(f"_{v}") for v in values}).drop("_part", *[f"_{v}" for v in values])

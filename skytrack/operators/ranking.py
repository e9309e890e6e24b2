"""Ordering, ranking and top-k.

* ``top_k`` keeps the first k rows of a total order: Spark plans it as
  TakeOrderedAndProject, a per-partition top-k merged on one task, so only k rows
  per partition ever move.
* ``top_k_per_group`` is ``row_number() <= k`` over a window partitioned by the
  group. Spark inserts a partial WindowGroupLimit before the shuffle, so each
  mapper forwards at most k rows per group and a hot group stays small.
* ``global_rank`` numbers every row of a total order without gathering them on
  one task: rows are range-partitioned, sorted and stored, each partition's row count is
  computed, and a partition's offset (a running sum over one row per partition)
  is added to the local position.
* ``positions_in_groups`` numbers rows inside their groups in a given order with
  range partitions, so a large group spans many tasks; ``next_in_group`` pairs
  each row with its successor through that numbering.
* ``positions_of_values`` generates such numbers from counts where groups have few distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sorted_pieces(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """The rows in range partitions on the order, sorted, with partition ``_pid`` and position ``_pos``.

    The result is stored: rows and per-partition counts must come from the same
    partitions, and Spark may draw other range borders when it sorts a second time.
    """
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    return cut_lineage(ranged.withColumn("_pid", F.shiftright(F.col("_id"), _LOCAL_BITS))
                       .withColumn("_pos", F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1)).drop("_id"))


def top_k(df: DataFrame, order_by: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in the order, numbered 1..k in ``rank_col``."""
    order = _cols(order_by)
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by the order (ties broken by the order)."""
    w = Window.partitionBy(*group_by).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order_by: Sequence, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in a total order, distributed over range partitions."""
    order = _cols(order_by)
    ranged = sorted_pieces(df, order, num_partitions)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running sum is over at most n rows.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(rank_col, (F.col("_off") + F.col("_pos") + 1).cast("int"))
            .drop("_pid", "_pos", "_off"))


def positions_in_groups(df: DataFrame, group_by: Sequence[str], order_by: Sequence,
                        pos_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Number the rows of each group 1..n in the order, without one task per group.

    Rows are range-partitioned on (group, order) and sorted, so a large group spans
    several partitions. Each (partition, group) piece is counted; a group's offset
    in a partition is the sum of its pieces in earlier partitions (a window over at
    most one row per partition per group), added to the row's local index.
    """
    groups = [F.col(g) for g in group_by]
    order = [*groups, *_cols(order_by)]
    ranged = sorted_pieces(df, order, num_partitions)
    pieces = ranged.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"))
    w = (Window.partitionBy(*group_by).orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    p = pieces.select(F.col("_pid").alias("_p_pid"),
                      *[F.col(g).alias(f"_p_{i}") for i, g in enumerate(group_by)],
                      "_start", "_off")
    cond = F.col("_pid") == F.col("_p_pid")
    for i, g in enumerate(group_by):
        cond = cond & ranged[g].eqNullSafe(F.col(f"_p_{i}"))
    joined = ranged.join(p, cond).drop("_p_pid", *[f"_p_{i}" for i in range(len(group_by))])
    return (joined.withColumn(pos_col, (F.col("_off") + F.col("_pos") - F.col("_start") + 1)
                              .cast("bigint"))
            .drop("_pid", "_pos", "_start", "_off"))


def positions_of_values(df: DataFrame, group_by: Sequence[str], value: str, block: int = 1 << 16) -> DataFrame:
    """Group, ``position`` and ``value`` of each row when a group's rows are ordered by ``value``.

    For few distinct values per group: rows of equal value are interchangeable, so they are counted, not moved, and
    their positions are generated in blocks that spread over tasks however many rows one value has.
    """
    before = Window.partitionBy(*group_by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_n"))
    # The sum comes in a step of its own: Spark would explode before it otherwise.
    placed = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    blocks = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(block).cast("long"))).alias("_from"))
    # A stated number of partitions: the few small rows would otherwise be merged into one task.
    spread = blocks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group_by, value, "_from")
    last = F.least(F.col("_from") + block, F.col("_n"))
    return spread.select(*group_by, F.explode(F.sequence(F.col("_off") + F.col("_from") + 1, F.col("_off") + last)).alias("position"), value)


def next_in_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence,
                  carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Each row with columns of the row after it in its group (rows without a next dropped).

    Rows are numbered inside their groups by ``positions_in_groups`` (no task holds a
    whole group), then joined to their successor on (group, position + 1), a key
    that is unique per row, so even a group holding a large share of the rows is
    spread evenly. The order must be total within each group.
    """
    numbered = positions_in_groups(df, group_by, order_by, pos_col="_p")
    succ = numbered.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)],
                           (F.col("_p") - 1).alias("_prev"),
                           *[F.col(c).alias(f"{prefix}{c}") for c in carry])
    cond = F.col("_p") == F.col("_prev")
    for i, g in enumerate(group_by):
        cond = cond & numbered[g].eqNullSafe(F.col(f"_g{i}"))
    joined = numbered.join(succ, cond, "inner")
    return joined.drop("_p", "_prev", *[f"_g{i}" for i in range(len(group_by))])

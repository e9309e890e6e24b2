"""Runs: unbroken stretches of rows in which each row follows from the one before it.

Rows are range-partitioned on group and order, so a group that holds a large share of all rows
spans many tasks, and a run may cross their borders. Inside a partition windows do the work;
one small row per partition says which row and which run the next partition goes on from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.operators.ranking import sorted_pieces


def runs_in_groups(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], carry: Sequence[str],
                   follows: Column) -> DataFrame:
    """Each row with ``run``, the same for all rows of a run, and ``before``, the row before it in its run.

    ``follows`` tests whether a row follows from the one before it in its group, whose ``carry`` columns it
    reads as ``before.<name>``. Where it is false or null, and at the start of each group, a new run
    starts; ``before`` is null there. Nulls in groups equal each other.
    """
    pieces = sorted_pieces(df, [F.col(c) for c in (*group_by, *order_by)])
    row = F.struct(F.struct(*group_by).alias("group"), *carry)
    along = Window.orderBy("_pid")  # one row per partition
    edges = (pieces.groupBy("_pid").agg(F.max_by(row, "_pos").alias("_last"))
             .select("_pid", F.lag("_last").over(along).alias("_edge")))

    inside = Window.partitionBy("_pid").orderBy("_pos")
    compared = pieces.join(F.broadcast(edges), "_pid").withColumn("before", F.coalesce(F.lag(row).over(inside), "_edge"))
    goes_on = F.coalesce(F.col("before.group").eqNullSafe(F.struct(*group_by)) & follows, F.lit(False))
    numbered = (compared.withColumn("_new", ~goes_on)
                .withColumn("_nth", F.sum(F.col("_new").cast("long")).over(inside.rowsBetween(Window.unboundedPreceding, 0))))

    # A partition's rows before its first new run belong to the last run that started in an earlier one.
    started = (numbered.groupBy("_pid").agg(F.max("_nth").alias("_n"))
               .select("_pid", F.last(F.when(F.col("_n") > 0, F.struct("_pid", F.col("_n").alias("_nth"))), ignorenulls=True)
                       .over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_open")))
    return numbered.join(F.broadcast(started), "_pid").select(
        *df.columns, F.when(~F.col("_new"), F.struct(*[F.col(f"before.{c}") for c in carry])).alias("before"),
        F.when(F.col("_nth") > 0, F.struct("_pid", "_nth")).otherwise(F.col("_open")).alias("run"))

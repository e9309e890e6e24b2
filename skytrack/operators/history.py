"""Histories: the rows of a group at which something changed.

Each row is compared with the one before it in its group. Rows are range-partitioned on group and
order, so a group that holds a large share of all rows spans many tasks. Inside a partition
windows do the work; only the first and last group of a partition can go on in another,
and one small row per partition carries what they need across the border.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrack.operators.ranking import sorted_pieces


def changes_in_groups(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], values: Sequence[str],
                      start: str) -> DataFrame:
    """The first row of each group, and every row whose ``values`` differ from those of the row before.

    Adds ``version`` (1, 2, ... in a group) and ``until``, the ``start`` of the group's next change (null for the
    last). ``start`` must not be null; nulls in groups and values equal each other.
    """
    group, state = F.struct(*group_by), F.struct(*values)
    pieces = sorted_pieces(df, [F.col(c) for c in (*group_by, *order_by)])
    along = Window.orderBy("_pid")  # one row per partition
    edges = (pieces.groupBy("_pid").agg(F.min_by(group, "_pos").alias("first"), F.max_by(group, "_pos").alias("last"),
                                        F.max_by(state, "_pos").alias("state"))
             .select("_pid", "first", "last", F.lag(F.struct("last", "state")).over(along).alias("before")))

    inside = Window.partitionBy("_pid", *group_by).orderBy("_pos")
    goes_on = (F.col("_pos") == 0) & F.col("before.last").eqNullSafe(group)
    compared = (pieces.join(F.broadcast(edges), "_pid")
                .withColumn("_nth", F.row_number().over(inside)).withColumn("_old", F.lag(state).over(inside)))
    same = F.when(goes_on, F.col("before.state").eqNullSafe(state)).otherwise(
        (F.col("_nth") > 1) & F.col("_old").eqNullSafe(state))
    changes = (compared.where(~same).withColumn("_nth", F.row_number().over(inside))
               .withColumn("_next", F.lead(start).over(inside)))

    in_first, in_last = group.eqNullSafe(F.col("first")), group.eqNullSafe(F.col("last"))
    found = changes.groupBy("_pid").agg(F.count_if(in_last).alias("n_last"),
                                        F.min_by(F.when(in_first, F.col(start)), F.when(in_first, F.col("_pos"))).alias("start"))
    so_far = F.sum("n_last").over(Window.partitionBy("last").orderBy("_pid"))
    from_here = F.last("start", ignorenulls=True).over(Window.partitionBy("first").orderBy(F.desc("_pid")))
    borders = (edges.join(found, "_pid", "left").select("_pid", "first", "last", so_far.alias("n"), from_here.alias("start"))
               .withColumn("left", F.lag(F.struct("last", "n")).over(along))
               .withColumn("right", F.lead(F.struct("first", "start")).over(along))
               .select("_pid", F.when(F.col("left.last").eqNullSafe(F.col("first")), F.col("left.n")).alias("_earlier"),
                       F.when(F.col("right.first").eqNullSafe(F.col("last")), F.col("right.start")).alias("_later")))
    return changes.join(F.broadcast(borders), "_pid").select(
        *df.columns, (F.col("_nth") + F.when(in_first, F.coalesce("_earlier", F.lit(0))).otherwise(0)).cast("int").alias("version"),
        F.coalesce("_next", F.when(in_last, F.col("_later"))).alias("until"))

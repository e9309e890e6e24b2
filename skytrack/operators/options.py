"""The best option from a time on.

For each request, the least of the options of the same keys that begin at or after its time. Both
sides go through one running minimum per key in falling order of time, so no request meets its
options pair by pair. Summarise options per key and clock time first: clock times are a fixed
domain, so the rows of a key then stay bounded however many records there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_from(requests: DataFrame, options: DataFrame, keys: Sequence[str], time: str, best: str,
              later: bool = False) -> DataFrame:
    """Requests with ``best``, the least ``best`` among their options; requests without one go.

    Both sides have ``keys`` and ``time``. An option of the request's own time counts unless ``later``.
    """
    offered = options.select(*keys, time, best, F.lit(False).alias("_asks"))
    asked = requests.withColumn("_asks", F.lit(True)).unionByName(offered, allowMissingColumns=True)
    # At equal times, requests stand before the options that they must not see.
    first = F.desc("_asks") if later else F.asc("_asks")
    so_far = (Window.partitionBy(*keys).orderBy(F.desc(time), first)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (asked.withColumn(best, F.min(best).over(so_far)).where(F.col("_asks") & F.col(best).isNotNull())
            .select(*requests.columns, best))

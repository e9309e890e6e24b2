"""Merging into bucketed storage: stored rows are not shuffled."""

from __future__ import annotations

import re

from skytrack.sources.bucketed import merged_rows, write_bucketed


def test_merge_leaves_stored_rows_in_their_buckets(spark, tmp_path):
    columns = "row_key string, received_at int, line_no int, v string"
    old = [(f"k{i}", 5, i, "old") for i in range(50)]
    late = [("k1", 4, 900, "stale"), ("k2", 5, 901, "new"), ("k2", 5, 899, "less new"), ("k3", 9, 1, None), ("k99", 1, 1, "first")]
    write_bucketed(spark.createDataFrame(old, columns), "merge_test", 4, str(tmp_path / "one"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merged_rows(spark, "merge_test", spark.createDataFrame(late, columns))
        plan = merged._jdf.queryExecution().executedPlan().toString()
        write_bucketed(merged, "merge_test", 4, str(tmp_path / "two"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Between the join and the scan of the stored side there is no exchange.
    stored = plan[:plan.index("FileScan")]
    assert "SortMergeJoin" in stored and not re.search("Exchange", stored), plan
    got = {r.row_key: r.v for r in spark.table("merge_test").collect()}
    assert got == {f"k{i}": "old" for i in range(50)} | {"k2": "new", "k3": None, "k99": "first"}
    assert (tmp_path / "one").exists()
    spark.sql("DROP TABLE merge_test")

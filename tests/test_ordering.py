"""Group numbering and top-k against brute force, with one group holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shipflow.operators.common import sequence_within, top_k_within


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one merchant-day takes about two thirds of all rows
        group = ("hot", 1) if rnd.random() < 0.66 else (rnd.choice(["a", "b", None]), rnd.randint(1, 3))
        qty = rnd.choice([1, 1, 2, 3, None])
        sku = rnd.choice(["YS-10", "YS-10 ", "KT-01A", None, "ys-10", "乙"])
        out.append((i, group[0], group[1], qty, sku))
    return out


def _brute(rows, k=None):
    def nl(v):
        return (v is None, v if v is not None else 0)

    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r)
    want = {}
    for members in groups.values():
        members.sort(key=lambda r: (nl(r[3]), (r[4] is None, (r[4] or "").encode()), r[0]))
        for pos, r in enumerate(members, start=1):
            if k is None or pos <= k:
                want[r[0]] = pos
    return want


def test_sequence_within_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "row_id long, merchant string, day int, quantity int, sku string")
    out = sequence_within(df, ["merchant", "day"], ["quantity", "sku", "row_id"], "seq")
    assert {r.row_id: r.seq for r in out.collect()} == _brute(rows)


def test_one_large_group_is_numbered_by_many_tasks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "row_id long, merchant string, day int, quantity int, sku string")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")  # these few rows would otherwise be merged into one task
    try:
        out = sequence_within(df, ["merchant", "day"], ["quantity", "sku", "row_id"], "seq")
        placed = spark.read.parquet(*set(out.inputFiles()))
        files = placed.where("merchant = 'hot'").select(F.input_file_name()).distinct().count()
    finally:
        spark.conf.unset(merged)
    assert {r.row_id: r.seq for r in out.collect()} == _brute(rows)
    assert files >= 4


def test_sequence_within_on_empty_input(spark):
    df = spark.createDataFrame([], "row_id long, g string")
    assert sequence_within(df, ["g"], ["row_id"], "seq").count() == 0


def test_top_k_within_matches_brute_force(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "row_id long, merchant string, day int, quantity int, sku string")
    out = top_k_within(df, ["merchant", "day"], [F.col("row_id").asc()], 5, "pos", "row_id", salts=8)
    got = {r.row_id: r.pos for r in out.collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r[0])
    want = {rid: i for ids in groups.values() for i, rid in enumerate(sorted(ids)[:5], start=1)}
    assert got == want


def test_numbering_does_not_shuffle_the_placed_rows_again(spark):
    """The limit for broadcasts lies above the size of the group counts and below that of the rows."""
    df = spark.range(60_000).select(F.col("id").alias("row_id"), (F.col("id") % 5).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        plan = sequence_within(df, ["g"], ["row_id"], "seq")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

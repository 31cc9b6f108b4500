"""Generic operators: merges, consecutive keys, latest row per key, change detection."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ovenhouse.operators.keys import assign_consecutive_keys
from ovenhouse.operators.relational import (
    changes_only,
    latest_per_key,
    merge_insert,
    merge_update,
    merge_upsert,
)


def test_merge_insert_keeps_new_duplicates_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (2, "b"), (2, "c"), (None, "n")], "k int, v string")
    got = sorted(merge_insert(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [(r.k, r.v) for r in got] == [(2, "b"), (2, "c"), (None, "n")]


def test_merge_update_writes_nulls_and_ignores_unmatched(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, w int")
    source = spark.createDataFrame([(1, None, 99), (3, "z", 0)], "k int, v string, w int")
    got = {r.k: (r.v, r.w) for r in merge_update(target, source, ["k"], ["v"]).collect()}
    assert got == {1: (None, 10), 2: ("b", 20)}


def test_merge_update_fails_on_several_matches(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(PySparkException):
        merge_update(target, source, ["k"], ["v"]).collect()


def test_merge_upsert_updates_and_inserts(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    assert sorted(tuple(r) for r in merge_upsert(target, source, ["k"], ["v"]).collect()) == [(1, "b"), (2, "c")]


def test_consecutive_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"), (F.col("id") % 3).alias("g"))
    one = assign_consecutive_keys(df.repartition(1), ["g", "x"], "key", num_partitions=1)
    many = assign_consecutive_keys(df.repartition(7), ["g", "x"], "key", offset=0, num_partitions=7)
    a = sorted((r.g, r.x, r.key) for r in one.collect())
    b = sorted((r.g, r.x, r.key) for r in many.collect())
    assert a == b
    assert sorted(k for _, _, k in a) == list(range(1, 5001))
    assert [k for _, _, k in sorted(a)] == list(range(1, 5001))


def test_consecutive_keys_continue_after_an_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "n string")
    got = {r.n: r.key for r in assign_consecutive_keys(df, ["n"], "key", offset=41).collect()}
    assert got == {"a": 42, "b": 43, "c": 44}


def test_latest_per_key_picks_newest_row(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (1, 3, "new"), (2, 2, "only")], "k int, ts int, v string")
    got = {r.k: (r.ts, r.v) for r in latest_per_key(df, ["k"], "ts").collect()}
    assert got == {1: (3, "new"), 2: (2, "only")}


def test_changes_only_is_null_safe_and_keeps_returns(spark):
    df = spark.createDataFrame(
        [(1, 1, "A"), (1, 2, "A"), (1, 3, "B"), (1, 4, "A"), (2, 1, None), (2, 2, None), (2, 3, "C")],
        "k int, ts int, c string",
    )
    got = sorted((r.k, r.ts) for r in changes_only(df, ["k"], "ts", ["c"]).collect())
    assert got == [(1, 1), (1, 3), (1, 4), (2, 1), (2, 3)]


def test_rank_filter_keeps_ties(spark):
    from ovenhouse.operators.relational import rank_filter
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 5)], "k int, ts int")
    first = sorted(tuple(r) for r in rank_filter(df, ["k"], [F.col("ts")], "first").collect())
    rest = sorted(tuple(r) for r in rank_filter(df, ["k"], [F.col("ts")], "rest").collect())
    assert first == [(1, 1), (1, 1), (2, 5)]
    assert rest == [(1, 2)]

"""Tests for the operators and runtime helpers that keep large or skewed data distributed."""

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators.joins import skew_aware_join
from riskloom.operators.ordering import running_totals
from riskloom.operators.reshape import create_small_table
from riskloom.runtime import (
    SizeLimitError,
    collect_bounded,
    map_concurrently,
    get_shared_dir,
)
from tests.helpers import collect_sorted


def test_running_totals_are_exact_and_split_skewed_group_across_partitions(
    spark, many_partitions
):
    df = spark.range(3000).selectExpr(
        "if(id % 10 < 8, 0, id % 10) AS g", "id", "id % 7 AS n"
    )
    totals_df = running_totals(df, ["g"], ["id"], ["n"]).withColumn(
        "task", spark_partition_id()
    )
    result = sorted(totals_df.collect())
    for g in (0, 8, 9):
        group = [row for row in result if row.g == g]
        assert [row.n_through for row in group] == list(
            accumulate(row.n for row in group)
        )
        assert {row.n_total for row in group} == {group[-1].n_through}
        assert [row.following for row in group] == [row.id for row in group[1:]] + [
            None
        ]
    assert len({row.task for row in result if row.g == 0}) > 2


def test_running_totals_match_global_window_for_nulls_nan_and_signed_zeros(
    spark, many_partitions
):
    value_expr = (
        "array(NULL, double('nan'), 0D, -0D, -1D, double('inf'))[id % 6] AS value"
    )
    df = spark.range(2000).selectExpr(
        value_expr, "nullif(string(id), '7') AS name", "id AS n"
    )
    expected_df = df.selectExpr("n", "sum(n) OVER (ORDER BY value, name)")
    assert collect_sorted(
        running_totals(df, [], ["value", "name"], ["n"]).select("n", "n_through")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 0], ids=["broadcast", "hot_keys_apart"]
)
def test_skew_aware_join_returns_same_rows_for_both_strategies(spark, broadcast_bytes):
    keys = ["hot"] * 50 + ["a", "a", "b", "unknown", None]
    values = {"hot": 1, "a": 2, "b": 3, None: 4, "unused": 5}
    df = create_small_table(spark, enumerate(keys), "id int, key string")
    lookup_df = create_small_table(spark, values.items(), "key string, value int")
    limits = {"broadcast_bytes": broadcast_bytes, "hot_keys": 1}

    assert collect_sorted(skew_aware_join(df, lookup_df, ["key"], **limits)) == [
        (n, key, values.get(key)) for n, key in enumerate(keys)
    ]
    matched = [(n, key) for n, key in enumerate(keys) if key in values]
    assert (
        collect_sorted(skew_aware_join(df, lookup_df, ["key"], "semi", **limits))
        == matched
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_dir_is_read_from_session_config():
    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(10)) == list(
        range(10)
    )
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])

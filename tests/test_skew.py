"""Tests for operators that mitigate data skew by distributing hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from stayscope.operators import joins, ordering
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import create_local_dataframe
from tests.support import NAN, assert_same_rows, collect_column


@pytest.fixture
def wide(spark):
    """Return a session with 16 shuffle partitions and AQE disabled, so skew can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def largest_partition_fraction(df):
    sizes = collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("one_task_rows", [10**6, 5])
def test_running_totals_match_python_reference(spark, monkeypatch, one_task_rows):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", one_task_rows)
    monkeypatch.setattr(ordering, "SMALL_RANGE_ROWS", 5)
    rng, rows, expected = random.Random(3), [], []
    for group, size in {"hot": 900, None: 40, "": 0, 'é"': 7}.items():
        keys = [None, -float("inf"), *sorted(rng.gauss() for _ in range(size)), NAN]
        amounts = [rng.randrange(-5, 10) for _ in keys]
        for row_number, (key, amount) in enumerate(zip(keys, amounts), start=1):
            rows.append((group, key, row_number, amount))
            expected.append(
                (group, row_number, amount, sum(amounts[:row_number]), sum(amounts))
            )
    rng.shuffle(rows)
    df = materialize(
        create_local_dataframe(spark, rows, "g string, key double, place int, n bigint")
    )
    totals_df = ordering.running_totals(df, ["g"], ["key"], ["n"])
    assert_same_rows(totals_df.drop("key").collect(), expected)


def test_row_numbering_distributes_large_group_across_partitions(wide, as_if_huge):
    numbered_df = ordering.with_row_number(wide.range(20_000), [], ["id"], "number")
    assert numbered_df.filter("number != id + 1").isEmpty()
    assert largest_partition_fraction(materialize(numbered_df)) < 0.35


def test_top_ranked_breaks_ties_by_secondary_sort_keys(spark):
    df = create_local_dataframe(
        spark, [("b", 2), ("d", 1), ("a", 2), ("c", 3)], "name string, n int"
    )
    top_df = ordering.top_ranked(df.repartition(3), [-F.col("n"), "name"], 3)
    assert top_df.collect() == [("c", 3, 1), ("a", 2, 2), ("b", 2, 3)]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_lookup_join_handles_hot_and_null_keys_with_or_without_broadcast(
    wide, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    join_key_expr = "CASE WHEN id % 10 < 8 THEN -1 WHEN id % 10 = 8 THEN id END AS key"
    skewed_df = wide.range(5000, numPartitions=8).selectExpr("id", join_key_expr)
    lookup_df = create_local_dataframe(
        wide, [(-1, "hot"), (None, "null"), (8, "rare")], "key bigint, fact string"
    )
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], "left")
    assert dict(joined_df.groupBy("fact").count().collect()) == {
        "hot": 4000,
        "null": 500,
        "rare": 1,
        None: 499,
    }
    assert largest_partition_fraction(materialize(joined_df)) < 0.2


def test_lookup_above_size_threshold_is_not_broadcast(spark, as_if_huge, capsys):
    joins.join_lookup(
        spark.range(10), spark.range(3).withColumn("fact", F.lit(1)), ["id"]
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out

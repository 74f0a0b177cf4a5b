"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLUSTER_LIKE_CONF,
    T0,
    assert_same_rows,
    executed_plan,
    rows,
    settings,
    ticks,
)
from tickwarden.plans.footprint import Footprint
from tickwarden.plans.joins import MAX_BROADCAST_KEYS, lookup_join
from tickwarden.plans.series import Series
from tickwarden.plans.skew import CHUNK_COL, find_hot_keys

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Yield data with a third of its rows on one key and a skewed ordering column with ties."""
    row_id = F.col("id")
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark.range(NUM_ROWS).select(
            "id",
            F.when(row_id % 3 == 0, -1).otherwise(row_id % 200).alias("key"),
            F.floor(F.pow(1.005, row_id)).alias("at"),
            F.when(
                (row_id % 7 == 0) & ~row_id.between(1000, 4000), F.hash(row_id)
            ).alias("value"),
        )


def test_only_hot_key_is_split_and_chunks_are_balanced(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    sizes = [
        size
        for _, size in rows(hot_keys.cut(skewed, "at", "id").groupBy(CHUNK_COL).count())
    ]
    assert rows(hot_keys.keys) == [(-1,)]
    assert sum(sizes) == NUM_ROWS / 3 and max(sizes) < NUM_ROWS / 12
    assert find_hot_keys(skewed.where("key >= 0"), "key") is None


def test_chunked_series_matches_plain_window(skewed):
    def collect_window_results(series):
        value = F.col("value")
        series = series.with_previous("before", value).with_next("after", value)
        series = series.with_greatest_before(top=value).with_count_before(
            "seen", value > 0
        )
        return rows(
            series.to_frame().orderBy("id"), "id", "before", "after", "top", "seen"
        )

    chunked = Series.of(skewed, "key", "at", "id")
    assert chunked.is_cut
    assert collect_window_results(chunked) == collect_window_results(
        Series(skewed, "key", ("at", "id"), is_cut=False)
    )


def test_lookup_is_broadcast_up_to_key_limit(spark, skewed):
    lookup_df = skewed.groupBy("key").count()
    for limit, is_broadcast in [
        (lookup_df.count(), True),
        (lookup_df.count() - 1, False),
    ]:
        with settings(spark, {MAX_BROADCAST_KEYS: str(limit)}):
            plan = executed_plan(lookup_join(skewed, lookup_df, "key"))
        assert ("hashpartitioning" not in plan) == is_broadcast


def test_lookup_over_limit_broadcasts_only_hot_keys_to_avoid_skew(spark, skewed):
    lookup_df = skewed.groupBy("key").count()
    no_aqe_conf = {MAX_BROADCAST_KEYS: "10", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, no_aqe_conf):
        joined_df = lookup_join(skewed, lookup_df, "key")
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
        assert_same_rows(rows(joined_df), rows(skewed.join(lookup_df, "key")))
    assert max(partition_sizes) < NUM_ROWS / 4


def test_aqe_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(
    spark, skewed
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize(("most_keys", "whole_days"), [(0, 2), (1, 1), (100, 0)])
def test_footprint_keeps_conflicts_and_falls_back_to_whole_days_over_limit(
    spark, most_keys, whole_days
):
    ticks_per_day, day_minutes = 50, 24 * 60
    stored_df = ticks(
        spark,
        *(
            (0, -days * day_minutes + minute, 1)
            for days in range(3)
            for minute in range(ticks_per_day)
        )
    )
    minutes = [-day_minutes, *random.Random(0).sample(range(ticks_per_day), 10)]
    footprint = Footprint.of(ticks(spark, *((1, minute, 2) for minute in minutes)))
    with settings(spark, {MAX_BROADCAST_KEYS: str(most_keys)}):
        retained_times = {
            row[0] for row in rows(footprint.narrow(stored_df), "observed_at")
        }
    assert retained_times >= {T0 + timedelta(minutes=minute) for minute in minutes}
    assert len(retained_times) == [11, ticks_per_day + 1, 2 * ticks_per_day][whole_days]

"""Test skew-resistant operators against brute force, with over a third of the rows on one key."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    repeat,
    spark_partition_id,
)

from patronlens.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    prefilter_by_join_keys,
)
from patronlens.operators.ranking import (
    compute_exact_medians,
    compute_value_ranks,
    with_quantile_bands,
    with_global_row_number,
)
from patronlens.operators.running import with_running_aggregates
from patronlens.operators.skew import HotKeys
from patronlens.operators.timeline import with_latest_event, with_range_totals
from tests.helpers import assert_same_rows, create_df, session_settings

KEYS = [0] * 20 + [None, *range(1, 30)]
AS_OF_JOIN_OPTIONS = {"keys": ["key"], "row_time": "asked_at", "event_time": "time"}


def generate_keyed_rows(seed, count, *generators):
    rng = random.Random(seed)
    return [
        (rng.choice(KEYS), *(generate(rng) for generate in generators))
        for _ in range(count)
    ]


def some_time(rng):
    jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
    time = datetime(1970, 1, 1) + timedelta(days=rng.randrange(-20, 20)) + jitter
    return None if rng.random() < 0.05 else time


def some_number(rng):
    return rng.choice([None, *range(-3, 6)])


def some_amount(rng):
    return Decimal(rng.choice([0, 1, -1, 1000, 10**20]) * rng.randrange(20)) / 1000


def test_lookup_is_broadcastable_only_within_size_limit(spark):
    wide_df = spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert Lookup.of(wide_df.drop("text")).broadcastable
        assert not Lookup.of(wide_df).broadcastable


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_broadcast, how):
    df = create_df(
        spark, generate_keyed_rows(1, 500, some_number), "key int, value int"
    )
    lookup_df = create_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key int, name string"
    )
    assert_same_rows(
        Lookup.of(lookup_df).join_onto(df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(
    spark, nothing_broadcast, columns
):
    range_df = spark.range(60_000, numPartitions=64)
    skewed_df = range_df.withColumn("key", expr("if(id % 3 = 0, 0, id)")).select(
        columns
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "48",
    }
    with session_settings(spark, settings):
        joined_df = Lookup.of(spark.range(60_000).toDF("key")).join_onto(
            skewed_df, ["key"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6_000


def test_only_skewed_key_is_detected_as_hot(spark):
    df = create_df(spark, generate_keyed_rows(1, 500), "key int")
    assert_same_rows(df.filter(HotKeys.of(df, ["key"]).is_hot()).distinct(), [(0,)])


def test_prefilter_applies_only_when_other_side_is_broadcastable(spark):
    left_df = spark.range(100)
    right_df = create_df(spark, [(3,), (3,), (None,), (200,)], "id int")
    assert_same_rows(prefilter_by_join_keys(left_df, right_df, ["id"]), [(3,)])
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        assert_same_rows(prefilter_by_join_keys(left_df, right_df, ["id"]), left_df)


def test_running_totals_accumulate_across_blocks(spark):
    rows = [
        (*row, pos) for pos, row in enumerate(generate_keyed_rows(2, 400, some_number))
    ]
    running_totals = with_running_aggregates(
        create_df(spark, rows, "key int, value int, place int"),
        ["value"],
        keys=["key"],
        order=["place"],
        block=floor(col("place") / 25),
    )

    def compute_running_total(key, end_pos):
        values = [
            v for k, v, pos in rows if k == key and pos <= end_pos and v is not None
        ]
        return sum(values) if values else None

    assert_same_rows(
        running_totals, [(*row, compute_running_total(row[0], row[2])) for row in rows]
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(spark.range(500), [desc("id")], "position")
    assert_same_rows(numbered_df, [(number, 500 - number) for number in range(500)])


def test_ranks_bands_and_medians_are_exact_with_ties_and_extremes(spark):
    rows = generate_keyed_rows(3, 400, some_amount)
    df = create_df(spark, rows, "key int, amount decimal(30,3)")
    counts = Counter(amount for _, amount in rows)
    counts_below = {
        amount: sum(n for other, n in counts.items() if other < amount)
        for amount in counts
    }

    assert_same_rows(
        compute_value_ranks(df, "amount"),
        [(a, counts[a], counts_below[a]) for a in counts],
    )
    assert_same_rows(
        with_quantile_bands(df, 7, band=col("amount")),
        [
            (key, amount, 1 + 7 * counts_below[amount] // len(rows))
            for key, amount in rows
        ],
    )
    assert dict(compute_exact_medians(df, "amount", ["key"]).collect()) == {
        key: statistics.median(amount for k, amount in rows if k == key)
        for key, _ in rows
    }


def test_as_of_join_returns_latest_event_at_or_before_row_time(spark):
    rows = generate_keyed_rows(4, 300, some_time)
    events = generate_keyed_rows(5, 500, some_time, some_number)

    def find_latest_event(key, row_time):
        candidates = [
            (time, value is not None, value)
            for k, time, value in events
            if None not in (key, row_time, time) and k == key and time <= row_time
        ]
        time, _, value = max(set(candidates), default=(None, False, None))
        return time, value

    joined_df = with_latest_event(
        create_df(spark, rows, "key int, asked_at timestamp_ntz"),
        create_df(spark, events, "key int, time timestamp_ntz, value int"),
        details=["value"],
        name="event",
        **AS_OF_JOIN_OPTIONS,
    )
    assert_same_rows(
        joined_df.select("key", "asked_at", "event.*"),
        [r + find_latest_event(*r) for r in rows],
    )


def test_range_totals_include_start_and_exclude_end(spark):
    rows = generate_keyed_rows(6, 300, some_time)
    events = generate_keyed_rows(7, 500, some_time, some_number)
    ranges = {
        "before": (timedelta(-9), timedelta(0)),
        "after": (timedelta(0), timedelta(2)),
    }

    def compute_range_total(key, row_time, start, end):
        if key is None or row_time is None:
            return None
        return sum(
            v or 0
            for k, t, v in events
            if k == key and t and start <= t - row_time < end
        )

    range_totals = with_range_totals(
        create_df(spark, rows, "key int, asked_at timestamp_ntz"),
        create_df(spark, events, "key int, time timestamp_ntz, value int"),
        totals={name: ("value", *bounds) for name, bounds in ranges.items()},
        **AS_OF_JOIN_OPTIONS,
    )
    expected = [
        (*row, *(compute_range_total(*row, *bounds) for bounds in ranges.values()))
        for row in rows
    ]
    assert_same_rows(range_totals, expected)

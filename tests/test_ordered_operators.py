"""Tests for running values, as-of joins, ranking and pagination, checked against brute force and under key skew."""

import random
from bisect import bisect_right
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tests.support import frame, get_physical_plan, rows
from tillstream.operators.buckets import with_bucket
from tillstream.operators.joins import (
    as_of_join,
    salted_join,
    filter_by_key_range,
    lookup,
)
from tillstream.operators.ranking import (
    descending_sort_keys,
    with_global_row_number,
    paginate,
    top_k_per_key,
)
from tillstream.operators.sequences import Sequences
from tillstream.session import configured, materialize


@pytest.mark.parametrize(
    "bounds", [[], [5], [2, 2, 7], [1, 3, 5, 7], list(range(0, 22, 2))]
)
def test_buckets_match_binary_search(spark, bounds):
    points_df = frame(
        spark, "point int", [(None,), *((point,) for point in range(-1, 23))]
    )
    expected = [
        (None, 0),
        *((point, bisect_right(bounds, point)) for point in range(-1, 23)),
    ]
    assert rows(with_bucket(points_df, "bucket", col("point"), bounds)) == expected


@pytest.mark.usefixtures("tiny_pieces")
def test_running_values_match_brute_force(spark):
    rng = random.Random(1)
    input_rows = [
        (
            rng.choice(["hot", "hot", None, f"cold{index % 40}"]),
            rng.randrange(3),
            index,
            value,
        )
        for index in range(1500)
        for value in [rng.choice([None] * 150 + [index])]
    ]
    value = col("value")
    sequences = Sequences.of(
        frame(spark, "key string, ts int, id int, value int", input_rows),
        ["key"],
        ["ts", "id"],
    )
    assert len(sequences.hot_hashes) == 2
    # The filter empties entire chunks of a hot key; running values must still carry across the remaining chunks.
    scanned = sequences.where(col("ts") != 1).scan(
        previous={"before": value},
        following={"after": col("id")},
        latest={"last": value},
        totals={"sum": value},
    )

    expected = []
    filtered_rows = sorted(
        (row for row in input_rows if row[1] != 1),
        key=lambda row: (str(row[0]), row[1:3]),
    )
    for _, group in groupby(filtered_rows, key=lambda row: row[0]):
        _, _, ids, values = zip(*group)
        for index, row_id in enumerate(ids):
            seen = [value for value in values[: index + 1] if value is not None]
            previous_value = (None, *values)[index]
            next_id = (*ids, None)[index + 1]
            expected.append(
                (row_id, previous_value, next_id, seen[-1] if seen else None, sum(seen))
            )
    assert rows(scanned.rows, "id", "before", "after", "last", "sum") == sorted(
        expected
    )


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    input_df = spark.range(900_000).select("id", key.alias("key"), lit(0).alias("ts"))
    chunk_sizes_df = (
        Sequences.of(input_df, ["key"], ["ts", "id"])
        .pieces.groupBy("key", "_piece")
        .count()
    )
    max_chunk_size, cold_chunk_count = chunk_sizes_df.agg(
        F.max("count"), count_if(col("key") >= 0)
    ).first()
    assert max_chunk_size < 900_000 / 12
    assert cold_chunk_count == 5000


@pytest.mark.parametrize("hot_key", [False, True])
def test_sparse_duplicates_are_dropped_without_extra_shuffle(spark, hot_key):
    input_df = spark.range(300_000).select((col("id") % 290_000).alias("ts"))
    keyed_df = input_df.withColumn(
        "key", when(lit(hot_key) & (col("ts") % 3 == 0), -1).otherwise(col("ts") % 5000)
    )
    scanned_df = (
        Sequences.of(materialize(keyed_df), ["key"], ["ts"], copies=True)
        .scan(totals={"nth": lit(1)})
        .rows
    )
    assert scanned_df.count() == 290_000
    assert (
        get_physical_plan(scanned_df).split("BroadcastExchange")[0].count("Exchange")
        == 1
    )


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    ts = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    chunks_df = Sequences.of(
        spark.range(300_000).select(ts.alias("key"), ts.alias("ts")),
        ["key"],
        ["ts"],
        True,
    ).pieces
    plan = get_physical_plan(chunks_df)
    assert "HashAggregate" in plan[plan.rindex("Exchange") :]
    assert chunks_df.count() == 200_001


@pytest.mark.usefixtures("tiny_pieces")
def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(2)
    keys = ["hot", "hot", "hot", "a", "b", None]
    events = sorted(
        {(rng.choice(keys), rng.randrange(20, 200)) for _ in range(60)}, key=str
    )
    probes = [
        (rng.choice([*keys, "unknown"]), rng.randrange(200), index)
        for index in range(800)
    ]
    joined_df = as_of_join(
        frame(spark, "key string, at int, id int", probes * 2),
        frame(spark, "key string, at int", events * 2).withColumn(
            "event_at", col("at")
        ),
        ["key"],
        ["at"],
        "event",
        copies=True,
    )
    expected = [
        (
            index,
            max(
                (
                    ts
                    for event_key, ts in events
                    if event_key == key and key and ts <= probe_ts
                ),
                default=None,
            ),
        )
        for key, probe_ts, index in probes
    ]
    assert rows(joined_df, "id", "event.event_at") == expected


def test_ranking_and_pagination_match_python_sort(spark):
    rng = random.Random(3)
    input_rows = [
        (index, rng.choice([None, 0.0, -1.0, 2.5, rng.random()]))
        for index in range(10_050)
    ]
    sorted_ids = [
        index
        for index, _ in sorted(
            input_rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
        )
    ]
    expected = list(enumerate(sorted_ids, 1))
    prices_df = materialize(frame(spark, "id int, price double", input_rows))
    sort_keys = [*descending_sort_keys(col("price")), col("id")]

    ranked_df = with_global_row_number(prices_df, sort_keys)
    assert rows(ranked_df, "hit_rank", "id") == expected
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    for offset in (0, 40, 10_040, 20_000):
        assert (
            rows(paginate(prices_df, sort_keys, offset, 20), "hit_rank", "id")
            == expected[offset : offset + 20]
        )


@pytest.mark.parametrize("k", [2, 1100])
def test_top_k_per_key(spark, k):
    top_k_df = top_k_per_key(
        spark.range(4000).withColumn("key", col("id") % 2), ["key"], [desc("id")], k
    )
    expected = [
        (key, rank, 4000 + key - 2 * rank) for key in (0, 1) for rank in range(1, k + 1)
    ]
    assert rows(top_k_df, "key", "place", "id") == expected


def test_top_k_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_key(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 5
        )
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def test_lookup_allows_aqe_skew_join_between_aggregations(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    key = when(col("id") % 3 > 0, col("id") % 5000).otherwise(0)
    facts_df = spark.range(0, 200_000, 1, 8).withColumn("key", key)
    with configured(spark, skew_join_conf):
        joined_df = (
            lookup(facts_df, facts_df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert len(joined_df.collect()) == 5000
        assert "skew=true" in get_physical_plan(joined_df)


def test_null_keys_match_nothing(spark):
    facts_df = frame(spark, "key int", [(None,), (0,), (1,), (5,)])
    lookup_df = frame(
        spark, "key int, name string", [(None, "none"), (0, "zero"), (2, "two")]
    )
    assert rows(lookup(facts_df, lookup_df, "key")) == [
        (None, None),
        (0, "zero"),
        (1, None),
        (5, None),
    ]
    assert rows(filter_by_key_range(facts_df, lookup_df, "key")) == [(0,), (1,)]
    assert rows(filter_by_key_range(facts_df, lookup_df.limit(0), "key")) == []


def test_salted_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left_df = spark.range(600).select(
        greatest(col("id") - 499, lit(0)).alias("key"), col("id").alias("a")
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = salted_join(left_df, right_df, "key", pairs_per_block=2000).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = (
        joined_df.groupBy("task").agg(count("*"), count_distinct("a", "b")).collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == sum(row[2] for row in partition_counts)
        == 500 * 500 + 100
    )
    assert max(row[1] for row in partition_counts) < 500 * 500 / 3

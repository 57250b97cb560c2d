"""Test sliced window functions against a plain Python reference, and test joins on skewed keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from runledger.operators import ordered
from runledger.operators.joins import as_of_join, skew_aware_join
from runledger.session import MIN_SLICE_ROWS
from tests.compare import get_physical_plan, sorted_rows
from tests.samples import at, frame


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows share one key and also tie on the `time` ordering column."""
    is_hot = F.col("id") % 3 == 0
    skewed_col = F.when(~is_hot, F.col("id")).otherwise(-1)
    return spark.range(num_rows).select(
        "id", skewed_col.alias("key"), skewed_col.alias("time")
    )


def test_running_columns_match_plain_python(spark, either_way):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), n, rng.choice([None, None, n]))
        for n in range(300)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (row[0] or "", row[1])), lambda row: row[0]
    ):
        _, ids, values = zip(*group_rows)
        for i, n in enumerate(ids):
            non_nulls = [value for value in values[: i + 1] if value is not None]
            first_last = (non_nulls[0], non_nulls[-1]) if non_nulls else (None, None)
            lag_lead = (None, *values, None)[i], (*values, None)[i + 1]
            expected.append(
                (
                    n,
                    i + 1,
                    sum(non_nulls),
                    *first_last,
                    *lag_lead,
                    list(ids[:i][::-1][:20]),
                )
            )

    result = ordered.with_running_columns(
        frame("key string, n int, value int", rows),
        ["key"],
        ["n"],
        number=ordered.row_number(),
        total=ordered.running_sum("value"),
        first=ordered.first_non_null("value"),
        last=ordered.last_non_null("value"),
        before=ordered.previous_value("value"),
        after=ordered.next_value("value"),
        history=ordered.previous_values("n", 20),
    )
    assert sorted_rows(result.drop("key", "value")) == sorted(expected)


def test_skewed_group_is_split_into_balanced_slices(spark, configure):
    configure({MIN_SLICE_ROWS.key: "1000"})
    df = make_skewed_df(spark, 90_000)
    slices = (
        ordered.OrderedGroups(df, ["key"], ["time", "id"])
        .sliced(df)
        .groupBy("key", ordered.SLICE_COLUMN)
        .count()
    )
    assert slices.agg(F.max("count")).first()[0] < 6_000


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_slices_respect_row_limit_regardless_of_input_partitioning(
    spark, configure, partitions
):
    configure({MIN_SLICE_ROWS.key: "2000"})
    df = spark.range(30_000, numPartitions=partitions).withColumns(
        {"key": F.col("id") % 2, "time": F.hash("id")}
    )
    slices = (
        ordered.OrderedGroups(df, ["key"], ["time", "id"])
        .sliced(df)
        .groupBy(ordered.SLICE_COLUMN)
        .count()
    )
    sizes = [size for _, size in slices.collect()]
    assert sum(sizes) == 30_000 and max(sizes) <= 2_000 and len(sizes) <= 18


def test_row_numbers_are_consecutive_when_all_rows_in_skewed_group_tie(
    spark, configure
):
    configure({MIN_SLICE_ROWS.key: "100"})
    df = spark.range(2_000).withColumns(
        {"key": F.lit(1), "time": F.lit(None).cast("long")}
    )
    numbered = ordered.with_running_columns(
        df, ["key"], ["time"], number=ordered.row_number()
    )
    assert sorted_rows(numbered.select("number")) == [
        (number,) for number in range(1, 2_001)
    ]


def test_window_without_skew_uses_one_shuffle_and_no_joins(spark, configure):
    configure({MIN_SLICE_ROWS.key: "1000"})
    df = spark.range(90_000).withColumn("key", F.col("id") % 900)
    plan = get_physical_plan(
        ordered.with_running_columns(df, ["key"], ["id"], number=ordered.row_number())
    )
    assert "Join" not in plan and plan.count(") Exchange") == 1


def test_skew_join_applies_between_aggregations_and_other_joins(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = make_skewed_df(spark, 30_000).withColumn(
        "text", F.sha1(F.col("id").cast("string"))
    )
    counts = df.groupBy("key").count()
    min_ids = df.groupBy("key").agg(F.min("id").alias("first"))
    joined = skew_aware_join(skew_aware_join(df, counts, ["key"]), min_ids, ["key"])
    result = joined.groupBy("key").agg(F.max("text"), F.max("count"), F.max("first"))
    assert len(result.collect()) == 20_001
    assert get_physical_plan(result).count(") SortMergeJoin(skew=true)") == 2


@pytest.mark.parametrize(
    ("forward", "expected"),
    [(False, [None, 2, 2, 3, 3, None]), (True, [1, 1, 3, 3, None, None])],
)
def test_as_of_join_matches_nearest_event_including_ties(
    spark, either_way, forward, expected
):
    events = frame(
        "key int, time timestamp_ntz, id long",
        [(1, at(2), 2), (1, at(2), 1), (1, at(4), 3), (1, None, 4)],
    )
    df = frame(
        "key int, asked timestamp_ntz",
        [*((1, at(day_number)) for day_number in range(1, 6)), (2, at(3))],
    )
    matched = as_of_join(df, events, ["key"], "asked", ("time", "id"), forward)
    assert [row[-1] for row in sorted_rows(matched)] == expected

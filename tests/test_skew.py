"""Test that salted joins and sliced windows match Spark's built-in results and reduce skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from roadledger.operators import ordered
from roadledger.operators.identity import assign_ids
from roadledger.operators.ordered import OrderedGroups
from roadledger.operators.ranking import rank_descending
from roadledger.operators.skew import (
    SALT_COL,
    Salting,
    fan_out_join,
    repeated_joins,
    salted_join,
    get_max_slices,
)
from tests.compare import assert_rows_equal, get_query_plan
from tests.datasets import frame

pytestmark = pytest.mark.usefixtures("tiny_slices")

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: about a third with a hot key, a third with null. Most values are null."""
    rng = random.Random(5)
    keys = (
        rng.choice(["hot", None, f"k{rng.randrange(300)}"]) for _ in range(NUM_ROWS)
    )
    rows = [
        (key, rng.choice([None, 1, 2]), row_id, rng.choice([None] * 80 + [-4, 0, 3, 9]))
        for key, row_id in zip(keys, rng.sample(range(10**12), NUM_ROWS))
    ]
    return frame(spark, rows, "key string, day int, id long, value long").repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("unused", "e")]
    return frame(spark, rows, "key string, label string")


def max_key_share(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0] / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, how):
    assert_rows_equal(
        salted_join(skewed, labels, "key", how), skewed.join(labels, "key", how)
    )


def test_salted_join_rejects_full_outer_join(skewed, labels):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, labels, "key", "full")


def test_unrepresentative_sample_does_not_change_join_result(spark, skewed, labels):
    sample_df = spark.range(1000).select(lit("k1").alias("key"))
    assert_rows_equal(
        salted_join(skewed, labels, "key", like=sample_df), skewed.join(labels, "key")
    )


def test_salting_distributes_hot_and_null_keys(skewed):
    assert (
        max_key_share(Salting.of(skewed, "key").spread(skewed), "key", SALT_COL) < 0.06
    )


def test_hot_key_count_is_bounded(spark):
    def get_hot_keys(num_keys):
        return Salting.of(
            spark.range(400_000).select((col("id") % num_keys).alias("k")), "k"
        ).hot

    assert get_hot_keys(8).count() == 8 <= get_max_slices(spark)
    assert get_hot_keys(1000) is None


def test_fan_out_join_salts_both_sides_and_matches_unsalted_join(spark):
    left_df = spark.range(400).select(
        least("id", lit(50)).alias("key"), col("id").alias("a")
    )
    right_df = spark.range(300).select(
        expr("CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN 7 ELSE id END"), "id"
    )
    joined_df = fan_out_join(left_df, right_df.toDF("key", "b"), "key")
    assert "_left_salt" in get_query_plan(joined_df)
    assert_rows_equal(joined_df, left_df.join(right_df.toDF("key", "b"), "key"))


def test_repeated_joins_match_unsalted_join(skewed, labels):
    with repeated_joins(skewed, "key") as join:
        for right_df in (labels, labels.where("label > 'a'")):
            assert_rows_equal(join(right_df), skewed.join(right_df, "key"))


@pytest.mark.parametrize("keys", [["key"], ["key", "day"], []])
def test_measures_match_builtin_window_functions(skewed, keys):
    value = col("value")
    order_cols = [name for name in ("day", "id") if name not in keys]
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    sliced = OrderedGroups.of(skewed, keys, order_cols).annotate(
        total=ordered.running_total(value),
        place=ordered.row_number(),
        last=ordered.latest(value),
        highest=ordered.preceding_max(value),
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("value"),
        lowest=ordered.group_aggregate(F.min, value),
    )
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(window)),
        row_number().over(window),
        last(value, True).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag(struct(value)).over(window),
        lead(struct(value)).over(window),
        F.min(value).over(Window.partitionBy(*keys)),
    )
    assert_rows_equal(sliced.rows, expected_df)


def test_measures_propagate_across_slices_emptied_by_filter(skewed):
    window = Window.partitionBy("key").orderBy("id")
    sliced = (
        OrderedGroups.of(skewed, ["key"], ["id"])
        .annotate(place=ordered.row_number())
        .where(col("value") == 9)
        .annotate(before=ordered.lag_struct("place"))
    )
    filtered_df = skewed.withColumn("place", row_number().over(window)).where(
        "value = 9"
    )
    assert_rows_equal(
        sliced.rows.withColumn("before", col("before.place")),
        filtered_df.withColumn("before", lag("place").over(window)),
    )


def test_slicing_is_correct_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8192)
    numbered_df = assign_ids(
        session.range(40_000, numPartitions=1), "id", {"number": -1}
    )
    assert numbered_df.where("id = number").count() == 40_000


def test_slicing_splits_skewed_groups(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["day", "id"])
    assert max_key_share(groups.frame, "key", "_slice") < 0.08


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_contiguous_regardless_of_partitioning(skewed, partitions):
    is_hot = col("key") == "hot"
    numbered_df = assign_ids(
        skewed.repartition(partitions), "id", {"a": 0, "b": 2**40}, {"b": is_hot}
    )
    window = Window.orderBy("id")
    hot_row_id = when(is_hot, count_if(is_hot).over(window) + 2**40)
    assert_rows_equal(
        numbered_df, skewed.select("*", row_number().over(window), hot_row_id)
    )


def test_assign_ids_rejects_existing_id_column(skewed):
    with pytest.raises(ValueError, match="always generated"):
        assign_ids(skewed, "id", {"value": 0})


def test_ties_share_rank_across_slices(skewed):
    df = skewed.fillna(0)
    ranked_df = rank_descending(df, ["key"], col("value"), "id", "rank")
    window = Window.partitionBy("key").orderBy(desc("value"))
    assert_rows_equal(ranked_df, df.withColumn("rank", rank().over(window)))

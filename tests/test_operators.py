"""Test each operator against a brute-force reference implementation in plain Python."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from math import prod
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from roadledger.operators import paths
from roadledger.operators.asof import asof_join
from roadledger.operators.claims import resolve_key_conflicts
from roadledger.operators.components import cluster_by_shared_keys, connected_components
from roadledger.operators.frames import apply_deltas
from roadledger.operators.intervals import count_covering_intervals, merge_intervals
from roadledger.operators.itemsets import frequent_itemsets
from roadledger.operators.ordered import OrderedGroups
from roadledger.operators.pagerank import pagerank
from roadledger.operators.similarity import one_substitution_join
from roadledger.operators.skew import SLICE_ROWS_SETTING
from roadledger.runtime import scratch
from roadledger.runtime.concurrency import run_concurrently
from tests.compare import assert_rows_equal, group_by_label, merge_overlapping_sets
from tests.datasets import frame

pytestmark = pytest.mark.usefixtures("tiny_slices")

CLAIMS_SCHEMA = "seq long, id string, badge long"


@pytest.fixture
def draw():
    return random.Random(11)


def test_apply_deltas_preserves_nulls_and_ignores_unknown_keys(spark):
    scores_df = frame(
        spark, [("a", 1), ("b", None), ("c", -3)], "key string, score long"
    )
    deltas_df = frame(
        spark, [("a", 2), ("a", 3), ("b", 1), ("z", 9)], "key string, score long"
    )
    assert_rows_equal(
        apply_deltas(scores_df, deltas_df, "key", "score"),
        [("a", 6), ("b", None), ("c", -3)],
    )


def test_asof_join(spark, draw):
    def generate_rows(count):
        keys = ["hot"] * 4 + ["a", "b", None]
        times = [*range(12), None]
        return [
            (draw.choice(keys), draw.choice(times), row_id) for row_id in range(count)
        ]

    def get_state_as_of(key, time):
        candidates = [
            s[1:] for s in states if None not in (key, time, s[1]) and s[0] == key
        ]
        return max(
            (state for state in candidates if state[0] <= time), default=(None, None)
        )[1]

    events = generate_rows(300)
    states = generate_rows(30)
    joined_df = asof_join(
        frame(spark, events, "key string, at int, event long"),
        frame(spark, states, "key string, since int, state long"),
        "key",
        ("at", "event"),
        ("since", "state"),
        ["state"],
    )
    assert_rows_equal(
        joined_df,
        [(key, time, event, get_state_as_of(key, time)) for key, time, event in events],
    )


def test_merge_intervals(spark, draw):
    starts = [(draw.choice("aaab"), draw.randrange(900)) for _ in range(300)]
    rows = [(key, start, start + draw.randrange(4), 2) for key, start in starts]
    rows.append(("a", 100, 400, 1))
    expected = []
    for key, start, end, weight in sorted(rows):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + 1:
            _, start, prev_end, prev_weight = expected.pop()
            end = max(end, prev_end)
            weight = weight + prev_weight
        expected.append((key, start, end, weight))
    intervals_df = frame(spark, rows, "key string, first long, last long, weight long")
    assert_rows_equal(merge_intervals(intervals_df, "key", lit(1)), expected)


def test_count_covering_intervals(spark, draw):
    intervals = [
        (draw.choice("aaab"), draw.randrange(30), draw.randrange(30))
        for _ in range(100)
    ]
    points = [
        (draw.choice("aaabc"), draw.randrange(30), point_id) for point_id in range(200)
    ]
    counts_df = count_covering_intervals(
        frame(spark, points, "key string, at long, id long"),
        frame(spark, intervals, "key string, first long, last long"),
        "key",
        col("at"),
        "id",
        "covering",
    )
    assert_rows_equal(
        counts_df,
        [
            (k, pos, n, sum(k == key and a <= pos <= b for key, a, b in intervals))
            for k, pos, n in points
        ],
    )


def test_identical_intervals_do_not_skew_slices(spark, monkeypatch):
    captured_groups = []
    original_of = OrderedGroups.of

    def capture_groups(*args):
        captured_groups.append(original_of(*args))
        return captured_groups[-1]

    monkeypatch.setattr(OrderedGroups, "of", capture_groups)
    points_df = spark.range(1000).withColumn("key", lit("hot"))
    intervals_df = points_df.withColumns(
        {"first": lit(1), "last": lit(5), "weight": lit(1)}
    )
    assert_rows_equal(
        merge_intervals(intervals_df, "key", lit(0)), [("hot", 1, 5, 1000)]
    )
    counts_df = count_covering_intervals(
        points_df, intervals_df, "key", lit(3), "id", "covering"
    )
    assert_rows_equal(counts_df.groupBy("covering").count(), [(1000, 1000)])

    merge_slices_df, count_slices_df = (groups.frame for groups in captured_groups)
    assert merge_slices_df.count() == 1
    assert count_slices_df.groupBy("_slice").count().where("count > 100").isEmpty()


def test_one_substitution_join(spark, draw):
    texts = {"".join(draw.choices("a🚗ž", k=draw.randrange(5))) for _ in range(80)}
    texts_df = frame(spark, [(text,) for text in [*texts, None]], "a string")
    pairs = [(a, b) for a in texts for b in texts if a and len(a) == len(b)]
    distances = [(a, b, sum(x != y for x, y in zip(a, b))) for a, b in pairs]
    expected = [pair for pair in distances if pair[2] <= 1]
    assert_rows_equal(
        one_substitution_join(texts_df, texts_df.toDF("b"), "a", "b"), expected
    )


def test_frequent_itemsets_min_support_is_inclusive(spark, draw):
    rows = [
        (basket, item) for basket in range(100) for item in draw.choices("abcde", k=3)
    ]
    rows += [(basket, "x") for basket in range(7)] + [
        (basket, "y") for basket in range(6)
    ]
    support = Counter(
        itemset
        for basket in range(100)
        for size in range(1, 6)
        for itemset in combinations(
            sorted({item for b, item in rows if b == basket}), size
        )
    )
    expected = [
        (
            list(itemset),
            count,
            count / 100 / prod(support[item,] / 100 for item in itemset),
        )
        for itemset, count in support.items()
        if count >= 7
    ]
    baskets_df = frame(spark, rows, "basket int, item string")
    assert_rows_equal(
        frequent_itemsets(baskets_df, "basket", "item", Fraction(7, 100)), expected
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark, draw):
    chain_edges = [(node, node + 1) for node in range(1000, 1400)]
    star_edges = [(2000, leaf) for leaf in range(2001, 2300)]
    random_edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(90)]
    edges = [*chain_edges, *star_edges, *random_edges, (-1, -1)]
    labels_df = connected_components(frame(spark, edges, "a long, b long"))
    assert group_by_label(labels_df) == merge_overlapping_sets(edges)


def test_members_without_shared_keys_are_not_clustered(spark):
    rows = [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 2),
        ("d", 3),
        ("d", 3),
        ("e", None),
        ("f", None),
    ]
    clusters_df = cluster_by_shared_keys(
        frame(spark, rows, "who string, key int"), "who", "key"
    )
    assert group_by_label(clusters_df) == {frozenset("abc")}


def assert_nearest_sources(spark, rows, sources):
    edges = [(a, b) for a, key in rows for b, other_key in rows if key == other_key]
    expected = {source: (0, source) for source in sources}
    previous = None
    while expected != previous:
        previous = dict(expected)
        for node, neighbour in edges:
            if node in expected:
                candidate = (expected[node][0] + 1, expected[node][1])
                expected[neighbour] = min(candidate, expected.get(neighbour, candidate))
    memberships_df = frame(spark, rows, "who int, key int")
    result_df = paths.find_nearest_sources(
        memberships_df, frame(spark, zip(sources), "who int"), "who", "key"
    )
    assert_rows_equal(
        result_df, [(member, *nearest) for member, nearest in expected.items()]
    )


def make_chain_edges(members):
    return [(member, 5000 + pair[0]) for pair in pairwise(members) for member in pair]


def test_nearest_sources_with_hot_key_and_high_degree_member(spark, draw):
    rows = [(draw.randrange(60), draw.randrange(50)) for _ in range(120)]
    rows += [(member, 0) for member in range(100, 160)] + [
        (1, key) for key in range(100, 160)
    ]
    assert_nearest_sources(spark, rows, [3, 7, 100, 999])


@pytest.mark.parametrize(("length", "slice_rows"), [(13, 8), (401, 1000)])
def test_nearest_sources_from_both_ends_of_a_chain(spark, length, slice_rows):
    spark.conf.set(SLICE_ROWS_SETTING, slice_rows)
    unreachable = make_chain_edges(range(1000, 1000 + length)) + make_chain_edges(
        [*range(2000, 2007), 2000]
    )
    cycle = [(5, 9000), (3000, 9000), *make_chain_edges([*range(3000, 3009), 5])]
    assert_nearest_sources(
        spark, make_chain_edges(range(length)) + unreachable + cycle, [length - 1, 0]
    )


def test_nearest_sources_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    spark.conf.unset(SLICE_ROWS_SETTING)
    copy_spy = Mock(wraps=scratch._copy)
    monkeypatch.setattr(scratch, "_copy", copy_spy)
    chain_df = frame(spark, make_chain_edges(range(30_000)), "who int, key int")
    result_df = paths.find_nearest_sources(
        chain_df, frame(spark, [(0,)], "who int"), "who", "key"
    )
    assert_rows_equal(result_df, [(member, member, 0) for member in range(30_000)])
    assert copy_spy.call_count <= 20


def test_nearest_sources_stores_each_distance_once_on_ladder_graph(spark, monkeypatch):
    spark.conf.unset(SLICE_ROWS_SETTING)
    row_counts = []

    class CountingAccumulation(scratch.Accumulation):
        def add(self, df):
            added_df = super().add(df)
            row_counts.append(added_df.count())
            return added_df

    monkeypatch.setattr(paths, "Accumulation", CountingAccumulation)
    cross_edges = [
        (offset + step, 9000 + step) for step in range(9) for offset in (0, 100)
    ]
    assert_nearest_sources(
        spark,
        make_chain_edges(range(9)) + make_chain_edges(range(100, 109)) + cross_edges,
        [0],
    )
    assert len(row_counts) >= 4 and sum(row_counts) == 17


@pytest.mark.parametrize("iterations", [0, 7])
def test_pagerank(spark, draw, iterations):
    edges = [
        (draw.choice([0, draw.randrange(30)]), draw.randrange(60)) for _ in range(200)
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    ranks = dict.fromkeys(out_degree | in_degree, 1 / len(out_degree | in_degree))
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        )
        ranks = {
            node: (0.15 + 0.85 * dangling_mass) / len(ranks)
            + 0.85
            * sum(ranks[src] / out_degree[src] for src, dst in edges if dst == node)
            for node in ranks
        }
    ranks_df = pagerank(frame(spark, edges, "source int, target int"), iterations)
    assert_rows_equal(
        ranks_df,
        [
            (node, in_degree[node], out_degree[node], rank)
            for node, rank in ranks.items()
        ],
    )


def resolve_claims_sequentially(claims, existing):
    ids = {row[1] for row in existing}
    badges = {row[2] for row in existing}
    for seq, key, badge in sorted(claims):
        if key not in ids and (badge is None or badge not in badges):
            ids.add(key)
            badges.add(badge)
            yield seq, key, badge


def test_rejected_claim_does_not_block_later_claims(spark):
    claims_df = frame(spark, [(1, "A", 1), (2, "B", 1), (3, "B", 2)], CLAIMS_SCHEMA)
    accepted_df = resolve_key_conflicts(
        claims_df, frame(spark, [], CLAIMS_SCHEMA), "seq", "id", "badge"
    )
    assert_rows_equal(accepted_df, [(1, "A", 1), (3, "B", 2)])


def test_resolve_key_conflicts_with_hot_keys_and_chain_longer_than_batch(spark, draw):
    keys = [(f"chain{(step + 1) // 2}", 500 + step // 2) for step in range(201)]
    for _ in range(150):
        badge = draw.choice([None, 0, draw.randrange(60), draw.randrange(60)])
        key = draw.choice(["hot", f"p{draw.randrange(50)}"])
        keys.insert(draw.randrange(len(keys)), (key, badge))
    claims = [(seq, *pair) for seq, pair in enumerate(keys)]
    existing = [(0, "p1", 2), (0, "p3", None)]
    dfs = (frame(spark, rows, CLAIMS_SCHEMA) for rows in (claims, existing))
    assert_rows_equal(
        resolve_key_conflicts(*dfs, "seq", "id", "badge"),
        resolve_claims_sequentially(claims, existing),
    )


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    tasks = [lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2]
    results = run_concurrently(spark, tasks)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == ["nightly", 2]

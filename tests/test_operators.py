"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallygrid.operators import graph, joins
from tallygrid.operators.as_of import as_of_join
from tallygrid.operators.series import fill_missing_periods, with_running_totals
from tests.builders import sort_rows, values


def make_df(spark, schema, rows):
    column_names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), schema)


def brute_force_page_rank(edges, iterations, damping):
    nodes = {node for src, dst, _ in edges for node in (src, dst)}
    out_weights = defaultdict(int)
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if node not in out_weights) / len(nodes),
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a long", [(None, 1), ("", 2), ("x", 3)])
    right_df = make_df(spark, "key string, b long", [(None, 10), ("x", 30)])
    assert values(joins.null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1, 10),
        ("", 2, None),
        ("x", 3, 30),
    ]
    assert values(joins.skew_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1, None),
        ("", 2, None),
        ("x", 3, 30),
    ]


def test_missing_periods_are_filled_with_zeros(spark):
    df = make_df(
        spark,
        "store string, month int, sales long",
        [("a", 2, 5), ("a", 9, 7), (None, None, 1)],
    )
    filled_df = fill_missing_periods(df, ["store"], "month", lit([1, 2]))
    assert values(filled_df) == [(None, 1, 0), (None, 2, 0), ("a", 1, 0), ("a", 2, 5)]


def test_running_totals_match_brute_force(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    rng = random.Random(1)
    values_by_group = {
        group: [0, *rng.sample(range(-999, 9999, 2), 300)] for group in "ab"
    }
    rows = [
        (group, value, rng.randrange(9))
        for group in values_by_group
        for value in values_by_group[group]
    ]
    expected = [
        (
            group,
            value,
            sum(n for g, v, n in rows if g == group and v < value),
            sum(n for g, _, n in rows if g == group),
        )
        for group, value, _ in rows
    ]
    totals_df = with_running_totals(
        make_df(spark, "kind string, value long, n long", rows),
        ["kind"],
        ["value"],
        ["n"],
    )
    assert values(totals_df, "kind", "value", "n_below", "n_total") == sort_rows(
        expected
    )


@pytest.mark.parametrize("hot_from", [1, 100, 10_000])
def test_as_of_join_result_is_independent_of_hot_key_threshold(spark, hot_from):
    rng = random.Random(2)

    def make_random_event():
        return rng.choice([1, 1, 1, 1, 2, 3]), datetime(2025, 3, 8) + timedelta(
            minutes=20 * rng.randrange(250)
        )

    events = [*(make_random_event() for _ in range(200)), (4, datetime(2025, 3, 9))]
    states = [(*make_random_event(), rng.randrange(-2, 5)) for _ in range(90)]
    expected = []
    for key, time in events:
        state_time, level = max(
            ((str(t), level) for k, t, level in states if k == key and t <= time),
            default=(None, None),
        )
        expected.append((key, str(time), state_time, level))

    events_df = make_df(spark, "key long, time timestamp_ntz", events)
    states_df = make_df(spark, "key long, time timestamp_ntz, level long", states)
    joined_df = as_of_join(events_df, states_df, "key", "time", hot_from)
    assert values(joined_df, "key", "time", "state.time", "state.level") == sort_rows(
        expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1100), 100)
    groups = [range(-5, 60), shuffled_nodes, [2000, 2001, 2002, 2000]]
    edges = [pair for group in groups for pair in zip(group, group[1:])] + [
        (5000, leaf) for leaf in range(3000, 3050)
    ]
    expected = {
        node: min(group)
        for group in [*groups, [5000, *range(3000, 3050)]]
        for node in group
    }
    components_df = graph.connected_components(
        make_df(spark, "src long, dst long", [*edges, *edges, (9, 9), (7777, 7777)])
    )
    assert values(components_df) == sort_rows(expected.items())


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_find_nearest_sources_breaks_ties_by_lowest_source_id(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    edges_df = make_df(
        spark,
        "src long, dst long",
        [(1, 10), (10, 11), (2, 11), (2, 10), (11, 12), (12, 1), (20, 1)],
    )
    nearest_df = graph.find_nearest_sources(
        edges_df, make_df(spark, "node long", [(1,), (2,), (2,)])
    )
    assert values(nearest_df) == [
        (1, 0, 1),
        (2, 0, 2),
        (10, 1, 1),
        (11, 1, 2),
        (12, 2, 2),
    ]


def test_page_rank_with_sharded_nodes_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 4)
    edges = [
        *((0, dst, dst) for dst in range(1, 30)),
        (1, 0, 5),
        (1, 2, 1),
        (2, 1, 9),
        (40, 0, 3),
    ]
    scores_df = graph.page_rank(
        make_df(spark, "src long, dst long, weight long", edges),
        iterations=4,
        damping=0.85,
    )
    assert dict(values(scores_df)) == pytest.approx(
        brute_force_page_rank(edges, 4, 0.85), rel=1e-12
    )


def test_find_nearest_sources_writes_each_node_of_long_chain_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph, "fresh_folder", lambda *_: str(tmp_path))
    chain_df = spark.range(0, 50, 1, 1).selectExpr("id AS src", "id + 1 AS dst")
    nearest_df = graph.find_nearest_sources(
        chain_df.union(chain_df.select("dst", "src")),
        make_df(spark, "node long", [(0,)]),
    )
    assert (
        values(nearest_df)
        == values(spark.read.parquet(str(tmp_path)))
        == [(node, node, 0) for node in range(51)]
    )


def test_page_rank_keeps_two_score_checkpoints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "fresh_folder", lambda *_: str(tmp_path))
    graph.page_rank(
        make_df(spark, "src long, dst long, weight long", [(1, 2, 1)]),
        iterations=5,
        damping=0.85,
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_page_rank_never_broadcasts_scores(spark, monkeypatch):
    plans, original_write = [], graph.written_with

    def record_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(graph, "written_with", record_plan_and_write)
    edges = [(1, 2, 1), (1, 3, 4), (3, 1, 2)]
    scores_df = graph.page_rank(
        make_df(spark, "src long, dst long, weight long", edges),
        iterations=3,
        damping=0.85,
    )
    assert dict(values(scores_df)) == pytest.approx(
        brute_force_page_rank(edges, 3, 0.85), rel=1e-12
    )
    assert len(plans) == 3 and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("words, most_rows", [(1, 10_000), (10_000, 1_100)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", words)
    candidate_rows = values(
        joins.bloom_prefilter(spark.range(10_000), spark.range(0, 10_000, 10), "id")
    )
    assert (
        set(candidate_rows) >= {(number,) for number in range(0, 10_000, 10)}
        and len(candidate_rows) <= most_rows
    )


@pytest.mark.parametrize(
    "keys", [0, joins.MAX_IN_FILTER_KEYS, joins.MAX_IN_FILTER_KEYS + 2]
)
def test_semi_join_keys_handles_small_and_large_key_sets(spark, keys):
    assert values(
        joins.semi_join_keys(spark.range(1000), spark.range(keys), "id")
    ) == values(spark.range(keys))

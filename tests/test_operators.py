"""Test the generic operators against brute-force implementations on skewed inputs."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, explain_plan
from tillmart.operators import graph
from tillmart.operators.cooccurrence import find_frequent_pairs
from tillmart.operators.joins import skew_join
from tillmart.operators.ordered import SLICE_COLUMN, SlicedFrame, lower_quantiles
from tillmart.operators.versions import build_version_history

pytestmark = pytest.mark.usefixtures("like_a_cluster")

EVENTS_SCHEMA = "key string, time int, value int"


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[int | None]]:
    """Return each key's values in time order. The hot key has a null run and a constant run that each span whole slices."""
    rng = Random(0)
    hot_values = (
        rng.choices([None, 1, 2], k=200)
        + [None] * 300
        + [3] * 300
        + rng.choices([1, 2, 3], k=100)
    )
    return {"hot": hot_values} | {
        key: rng.choices([None, 1, 2], k=rng.randint(1, 9)) for key in [None, *"abcxyz"]
    }


@pytest.fixture
def events(spark, groups):
    return create_df(
        spark,
        EVENTS_SCHEMA,
        [
            (key, *event)
            for key, values in groups.items()
            for event in enumerate(values)
        ],
    )


def test_skewed_group_is_split_into_balanced_slices(events):
    sizes = [
        size
        for _, size in SlicedFrame.cut(events, ["key"], ["time"])
        .rows.groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert max(sizes) < sum(sizes) / 4


def test_running_sums_carry_across_slices(events, groups):
    sums_df = SlicedFrame.cut(events.fillna(0), ["key"], ["time"]).running_sums(
        sum=F.col("value")
    )
    expected = []
    for key, values in groups.items():
        running_sums = list(accumulate(value or 0 for value in values))
        expected += [
            (key, time, running_sum, running_sums[-1])
            for time, running_sum in enumerate(running_sums)
        ]
    assert to_multiset(
        sums_df.select("key", "time", "sum", "sum_total")
    ) == to_multiset(expected)


def test_last_before_forward_fills_across_all_null_slices(events, groups):
    filled_df = SlicedFrame.cut(events, ["key"], ["time"]).last_before(
        "last", F.col("value")
    )
    expected = [
        (key, time, next(filter(None, reversed(values[:time])), None))
        for key, values in groups.items()
        for time in range(len(values))
    ]
    assert to_multiset(filled_df.select("key", "time", "last")) == to_multiset(expected)


def test_version_history_merges_runs_across_slices(events, groups):
    expected = []
    for key in filter(None, groups):
        non_null_events = [
            (time, value) for time, value in enumerate(groups[key]) if value
        ]
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(non_null_events, lambda event: event[1])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, n + 1, value, times[0], end_times[n], len(times))
            for n, (value, times) in enumerate(runs)
        ]
    assert to_multiset(
        build_version_history(events, "key", "value", ["time"])
    ) == to_multiset(expected)


def test_lower_quantiles_are_exact(spark):
    rng = Random(0)
    samples = {
        key: sorted(rng.choices(range(300), k=size))
        for key, size in {"a": 1, "b": 2, "hot": 1000}.items()
    }
    histogram = [
        (key, *entry) for key in samples for entry in Counter(samples[key]).items()
    ]
    probabilities = {
        "fifth": Fraction(1, 5),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    actual_df = lower_quantiles(
        create_df(spark, "key string, value int, n int", histogram),
        ["key"],
        "value",
        "n",
        probabilities,
    )
    expected = [
        (key, *(values[math.ceil(q * len(values)) - 1] for q in probabilities.values()))
        for key, values in samples.items()
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("min_count", "tile_size"), [(3, 512), (3, 4), (5, 12), (1, 7)]
)
def test_frequent_pairs_are_exact_with_oversized_groups(spark, min_count, tile_size):
    rng = Random(tile_size)
    items = [f"item{n}" for n in range(40)]
    baskets = [
        sorted(rng.sample(items, size))
        for size in [40, 35, 30, 20, *rng.choices(range(1, 9), k=40)]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    ]
    basket_items_df = create_df(
        spark,
        "basket int, item string",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    assert to_multiset(
        find_frequent_pairs(basket_items_df, min_count, tile_size)
    ) == to_multiset(expected)


def test_connected_components_finds_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 160)]
    components_df = graph.connected_components(
        create_df(spark, "a int, b int", [*chain, *star, (200, 201)])
    )
    actual = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == [
        list(range(61)),
        list(range(100, 160)),
        [200, 201],
    ]


def test_page_rank_is_within_tolerance_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 8)
    edges = (
        [(0, n, n) for n in range(1, 30)]
        + [(n, n + 1, 100) for n in range(29, 37)]
        + [(38, 39, 1)]
    )
    weights = np.zeros((40, 40))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected_scores = np.linalg.solve(
        np.eye(40) - 0.85 * weights / weights.sum(axis=0), np.full(40, 0.15)
    )
    actual = (
        graph.page_rank(create_df(spark, "a int, b int, weight int", edges))
        .orderBy("node")
        .collect()
    )
    assert [row.links for row in actual] == list(np.count_nonzero(weights, axis=0))
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=0.01)


def test_skew_join_lets_aqe_split_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).select(
        "id", F.expr("IF(id % 2 = 0, 0, id) AS key")
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in explain_plan(joined_df)

"""Test the operators for skewed data against brute-force implementations in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.feeds import values
from waybill.entities import DELIVERY_EVENTS
from waybill.operators import checks, graphs, ordering, percentiles
from waybill.operators.bloom import BloomFilter
from waybill.operators.frames import create_literal_df, repeat_rows
from waybill.operators.ordering import SLICE
from waybill.operators.scans import get_scans_with_next
from waybill.operators.skew import semi_join, deduplicate_within_batches
from waybill.quality.rejections import stratified_sample
from waybill.sources.raw import read_raw
from waybill.specification import prepend_definitions


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def grouped(rng):
    """Return sorted (key, position) pairs for a hot key, two regular keys and a single-row key."""
    sizes = {"hot": 400, "a": 30, "b": 3, "single": 1}
    return sorted(
        (key, n) for key, size in sizes.items() for n in rng.sample(range(500), size)
    )


def make_sliced_df(spark, pairs):
    df = create_literal_df(spark, pairs[::-1], "key string, n int").repartition(3)
    return df.withColumn(SLICE, F.floor(F.col("n") / 20))


def test_with_next_row_crosses_slice_boundaries(spark, grouped):
    with_next_df = ordering.with_next_row(
        make_sliced_df(spark, grouped), ["key"], ["n"], ["n"]
    )
    expected = [
        (key, n, next_pair[1] if next_pair[0] == key else None)
        for (key, n), next_pair in pairwise([*grouped, (None, None)])
    ]
    actual_df = with_next_df.selectExpr("key", "n", "successor.n AS next")
    assert set(values(actual_df, "key", "n", "next")) == set(expected)


@pytest.mark.parametrize("hot_key_rows", [0, 100, 10_000])
def test_next_scan_is_independent_of_hot_key_threshold(
    spark, awkward_dir, hot_key_rows
):
    query = """-- uses: layers
        SELECT shipment_id, event_id, event_ts, lead(event_id) OVER journey AS next_id,
            lead(location_city) OVER journey AS next_city
        FROM scans WINDOW journey AS (
            PARTITION BY shipment_id ORDER BY event_ts, step, event_id, location_city)"""
    events_df = read_raw(spark, awkward_dir, DELIVERY_EVENTS)
    actual_df = get_scans_with_next(
        events_df, ["event_id", "location_city"], hot_key_rows
    ).selectExpr(
        "shipment_id",
        "event_id",
        "event_ts",
        "successor.event_id AS next_id",
        "successor.location_city AS next_city",
    )
    assert_same_rows(actual_df, run_sql(awkward_dir, prepend_definitions(query)))


@pytest.mark.parametrize("by_range", [False, True])
def test_running_totals_continue_across_slices(spark, grouped, by_range):
    df = make_sliced_df(spark, grouped)
    df = ordering.assign_range_slices(df, "key", "n") if by_range else df
    actual_df = ordering.with_running_totals(df, ["key"], ["n"], held=F.col("n"))
    expected = set()
    for key, pairs in groupby(grouped, key=lambda pair: pair[0]):
        numbers = [n for _, n in pairs]
        expected |= {
            (key, running_total, sum(numbers)) for running_total in accumulate(numbers)
        }
    assert set(values(actual_df, "key", "held", "held_total")) == expected


def test_take_first_n_per_group_returns_exactly_n_lowest_ranked_rows(spark, grouped):
    actual_df = ordering.take_first_n_per_group(
        make_sliced_df(spark, grouped), ["key"], ["n"], lambda size: size / 3
    )
    expected = set()
    for key, pairs in groupby(grouped, key=lambda pair: pair[0]):
        numbers = [n for _, n in pairs]
        expected |= {
            (key, n, rank) for rank, n in enumerate(numbers[: len(numbers) // 3], 1)
        }
    assert set(values(actual_df, "key", "n", "rank")) == expected


def test_percentiles_are_exact(spark, rng):
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 12) for _ in range(500)],
        "ties": [rng.choice([-0.0, 0.0, 1.0, 1.001]) for _ in range(300)],
        "pair": [-4.0, 9.0],
        "single": [2.5],
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ]
    counts_df = percentiles.value_counts(
        create_literal_df(spark, rows, "key string, x double"), ["key"], "x"
    )
    quantiles = [0, 0.1, 0.5, 0.9, 0.99, 1]
    counts_by_key = percentiles.with_cumulative_counts(counts_df, ["key"]).groupBy(
        "key"
    )
    for key, *actual in counts_by_key.agg(
        *map(percentiles.percentile, quantiles)
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups[key], quantiles).tolist(), rel=1e-9
        )
    for row in percentiles.compute_median_and_mad(counts_df, ["key"]).collect():
        numbers = np.array(groups[row.key])
        assert row.spread == pytest.approx(np.median(abs(numbers - np.median(numbers))))


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    path = rng.sample(range(150), 150)
    edges = [*pairwise(path), *((299, n) for n in range(200, 299)), (400, 400)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    actual_df = graphs.connected_components(
        create_literal_df(spark, edges, "src int, dst int")
    )
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    assert sorted(values(actual_df, "node", "root")) == sorted(expected)


def test_shortest_paths_minimize_cost_then_hop_count(spark, rng):
    edges = {(n, n + 1): 1 for n in range(11)} | {(0, 2): 2, (3, 9): 50}
    edges |= {tuple(rng.sample(range(10, 20), 2)): rng.randint(1, 4) for _ in range(25)}
    shortest = defaultdict(
        lambda: (np.inf, 0), {pair: (cost, 1) for pair, cost in edges.items()}
    )
    for via, a, b in product(range(20), repeat=3):
        candidate = tuple(
            x + y for x, y in zip(shortest[a, via], shortest[via, b], strict=True)
        )
        shortest[a, b] = min(shortest[a, b], candidate)
    edges_df = create_literal_df(
        spark, [(*p, c) for p, c in edges.items()], "src int, dst int, cost long"
    )
    actual = {
        (r.src, r.dst): (r.cost, r.legs)
        for r in graphs.all_pairs_shortest_paths(edges_df).collect()
    }
    assert actual == {
        (a, b): x for (a, b), x in shortest.items() if a != b and x[0] < np.inf
    }


def test_pagerank_matches_stationary_distribution(spark):
    damping, nodes = 0.85, "abcde"
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("b", "d", 5), ("e", "a", 2)]
    weights = np.zeros((5, 5))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (
        damping * weights / weights.sum(axis=1, keepdims=True) + (1 - damping) / 5
    )
    expected = dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 500)[0], strict=True)
    )
    edges_df = create_literal_df(spark, edges, "src string, dst string, weight long")
    actual_df = graphs.pagerank(edges_df, damping)
    assert dict(values(actual_df, "node", "rank")) == pytest.approx(expected, abs=1e-10)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    keys_df = spark.range(40_000).selectExpr("id", "sha1(string(id)) AS key")
    bloom_filter = BloomFilter(spark, str(tmp_path / "filter"))
    bloom_filter.build(keys_df.filter("id < 20000"), "key", 20_000)
    absent = (
        bloom_filter.certainly_absent(keys_df, "key")
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert absent[0] >= 20_000 and absent[1] >= 19_900
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 20_000 * 5


def test_semi_join_returns_exactly_the_matching_rows(spark):
    df = spark.range(20_000).selectExpr("string(id DIV 2) AS key", "id % 2 AS day")
    matched_days = values(semi_join(df, df.filter("day = 1")), "day")
    assert matched_days.count(1) == 10_000
    assert matched_days.count(0) == 0


def test_deduplicate_within_batches_preserves_distinct_rows(spark):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS key", "timestamp_seconds(id % 3) AS at"
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert deduplicated_df.filter("key IS NULL").count() <= 10
    assert_same_rows(deduplicated_df.distinct(), df.distinct())


def test_repeat_rows_produces_exact_counts(spark):
    counts = {"none": 0, "one": 1, "many": 250_001}
    df = repeat_rows(
        create_literal_df(spark, counts.items(), "name string, times long"), "times"
    )
    assert dict(df.groupBy("name").count().collect()) == {"one": 1, "many": 250_001}


def test_stratified_sample_draws_duplicate_rows_proportionally(spark):
    # In each stratum 60 of 100 rows are identical, so they should be 60% of the draws.
    df = spark.range(30_000).selectExpr(
        "id DIV 100 AS stratum", "least(id % 100, 40) AS value"
    )
    df = df.union(spark.sql("SELECT * FROM VALUES (-1, NULL), (-1, NULL)"))
    draws = values(
        stratified_sample(df, ["stratum"], 5, 1),
        "stratum",
        "draw_no",
        "weight",
        "value",
    )
    assert Counter(draw[1] for draw in draws) == {
        1: 301,
        2: 301,
        3: 300,
        4: 300,
        5: 300,
    }
    assert sum(draw[2] for draw in draws) == 30_002
    assert sum(draw[3] == 40 for draw in draws) == pytest.approx(900, abs=60)

    resampled_df = stratified_sample(df.repartition(7), ["stratum"], 5, 1)
    assert values(resampled_df, "stratum", "draw_no", "weight", "value") == draws


def test_checks_count_failing_rows_and_handle_empty_tables(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 0), (None, None), (None, 2)], "key string, n int"
    )
    rules = [
        checks.is_complete("key"),
        checks.is_unique("key"),
        checks.values_above("n", 0),
    ]
    for input_df, expected_counts in [(df, (4, 2)), (df.limit(0), (0, 0))]:
        results_df = checks.evaluate(input_df, rules)
        assert (
            values(results_df, "rows_checked", "failing_rows") == [expected_counts] * 3
        )

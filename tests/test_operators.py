"""Test generic operators against brute force on skewed data, where one key has at least a third of the rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dinemart.operators import (
    graph,
    joins,
    nearest_sets,
    ordered,
    ranking,
    sets,
    shortlist,
    similarity,
)
from dinemart.operators.nearest_sets import find_top_k_similar
from dinemart.operators.upsert import upsert
from tests.compare import assert_rows_equal
from tests.rows import make_df
from tests.traffic import shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed():
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "b", "z", None]
    rows = [
        (rng.choice(keys), step, rng.choice([None] * 30 + [1, 5]))
        for step in rng.sample(range(9999), 400)
    ]
    return make_df(rows, "key string, step int, value long")


def make_membership_df(item_sets: dict[str, set]):
    return make_df(
        [(owner, item) for owner, items in item_sets.items() for item in items],
        "owner string, item int",
    )


def generate_skewed_sets(seed: int) -> dict[str, set]:
    """Generate sets with a few rare items each, plus popular items 0 to 3 that appear in most sets."""
    rng = random.Random(seed)
    item_sets = {
        f"o{i}": {item for item in range(4) if rng.random() < 0.7}
        | set(rng.sample(range(4, 60), rng.randrange(7)))
        for i in range(70)
    }
    return {**item_sets, "has-everything": set(range(60))}


def make_ordered_window():
    return Window.partitionBy("key").orderBy(F.desc("step"))


def earlier():
    return make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)


def test_with_row_number_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "position", F.row_number().over(make_ordered_window())
    )
    assert_rows_equal(
        ordered.with_row_number(skewed, ["key"], [F.desc("step")], "position"),
        expected_df,
    )


def test_with_preceding_sum_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "total", F.coalesce(F.sum("value").over(earlier()), F.lit(0))
    )
    assert_rows_equal(
        ordered.with_preceding_sum(skewed, ["key"], [F.desc("step")], "value", "total"),
        expected_df,
    )


@pytest.mark.parametrize("value", ["step", "value"])
def test_with_previous_value_forward_fills_across_all_null_partitions(skewed, value):
    expected_df = skewed.withColumn(
        "previous", F.last(value, ignorenulls=True).over(earlier())
    )
    assert_rows_equal(
        ordered.with_previous_value(
            skewed, ["key"], [F.desc("step")], value, "previous"
        ),
        expected_df,
    )


@pytest.mark.parametrize("k", [5, 60])
def test_top_k_below_and_above_window_group_limit_threshold(skewed, set_conf, k):
    set_conf({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(make_ordered_window())
    ).filter(F.col("rank") <= k)
    assert_rows_equal(
        ranking.top_k(skewed, ["key"], [F.desc("step")], k, "rank"), expected_df
    )


@pytest.mark.parametrize("k", [0, -1, 2.5, "3"])
def test_top_k_rejects_invalid_k(skewed, k):
    with pytest.raises(ValueError):
        ranking.top_k(skewed, ["key"], ["step"], k, "rank")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(skewed, how):
    lookup_df = make_df(
        [("hot", 1), ("a", 2), ("a", 3), (None, 4)], "key string, extra int"
    )
    assert_rows_equal(
        joins.skew_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_tiled_join_matches_regular_join_and_spreads_hot_key_across_partitions(skewed):
    right_df = skewed.select("key", F.col("step").alias("other_step"))
    joined_df = joins.tiled_join(skewed, right_df, "key", tile_rows=20)
    assert_rows_equal(joined_df, skewed.join(right_df, "key"))
    assert (
        joined_df.filter("key = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 8
    )


def test_upsert_replaces_whole_rows_and_matches_columns_by_name():
    target_df = make_df(
        [("a", 1, "x"), ("b", 1, "x")], "key string, number int, text string"
    )
    updates_df = make_df(
        [(None, "b", 2), ("y", "c", 2)], "text string, key string, number int"
    )
    assert_rows_equal(
        upsert(target_df, updates_df, ["key"]),
        [("a", 1, "x"), ("b", 2, None), ("c", 2, "y")],
    )


def test_unseen_candidates_skip_all_seen_items():
    lists_df = make_df(
        [("main", item) for item in range(50)] + [("short", 7)], "list string, item int"
    )
    subscriptions = [
        ("new", "main"),
        ("avid", "main"),
        ("avid", "short"),
        ("lost", "none"),
    ]
    readers_df = make_df(subscriptions, "reader string, list string")
    seen_df = make_df(
        [("avid", item) for item in range(47) if item != 20], "reader string, item int"
    )
    candidates_df = shortlist.get_unseen_candidates(
        lists_df,
        readers_df,
        seen_df,
        list_key="list",
        order=["item"],
        n=2,
        page_positions=7,
    )
    top_items_df = ranking.top_k(candidates_df, ["reader"], ["item"], 2, "rank").select(
        "reader", "item"
    )
    assert_rows_equal(
        top_items_df, [("new", 0), ("new", 1), ("avid", 20), ("avid", 47)]
    )
    assert candidates_df.filter("reader = 'new'").count() == 2


def test_one_reader_with_long_history_does_not_force_full_sort_of_all_lists(spark):
    lists_df = spark.range(60_000).selectExpr(
        "id div 2000 AS list", "id % 2000 AS item"
    )
    readers_df = spark.range(30).selectExpr("id AS reader", "id AS list")
    seen_df = spark.range(1500).selectExpr("0L AS reader", "id AS item")
    with shuffled_rows(spark) as row_counts:
        candidates_df = shortlist.get_unseen_candidates(
            lists_df, readers_df, seen_df, list_key="list", order=["item"], n=1
        )
        assert_rows_equal(
            candidates_df.select("reader", "item"),
            [(0, 1500), *((reader, 0) for reader in range(1, 30))],
        )
    assert max(row_counts) < 3000


@pytest.mark.parametrize("spare_positions", [0, 6, 500])
def test_long_lists_return_top_unseen_items_regardless_of_spare_positions(
    spare_positions,
):
    rng = random.Random(6)
    items_by_list = {"even": range(0, 120, 2), "all": range(120), "short": [4]}
    seen_by_reader = {
        f"r{count}": rng.choices(range(40), k=count) for count in (0, 1, 3, 8, 20, 300)
    }
    candidates_df = shortlist.get_unseen_candidates_from_long_lists(
        make_membership_df(items_by_list).toDF("list", "item"),
        make_df(
            [(reader, name) for reader in seen_by_reader for name in items_by_list],
            "reader string, list string",
        ),
        make_membership_df(seen_by_reader).toDF("reader", "item"),
        list_key="list",
        order=["item"],
        n=3,
        spare_positions=spare_positions,
    )
    expected = [
        (reader, name, item)
        for reader, seen in seen_by_reader.items()
        for name, items in items_by_list.items()
        for item in sorted(set(items) - set(seen))[:3]
    ]
    top_items_df = ranking.top_k(candidates_df, ["reader", "list"], ["item"], 3, "rank")
    assert_rows_equal(top_items_df.select("reader", "list", "item"), expected)


def test_identical_sets_share_a_representative():
    representatives_df = sets.assign_set_representatives(
        make_membership_df({"b": {1, 2}, "a": {2, 1}, "c": {1}, "d": {1, 3}})
    )
    assert_rows_equal(
        representatives_df, [("a", 2, "a"), ("b", 2, "a"), ("c", 1, "c"), ("d", 2, "d")]
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 5), (1 / 3, 1), (1.0, 1)])
def test_similar_pairs_match_brute_force(threshold, min_size):
    item_sets = {
        owner: items
        for owner, items in generate_skewed_sets(1).items()
        if len(items) >= min_size
    }
    pairs = [
        (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
        for a, b in combinations(sorted(item_sets), 2)
    ]
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap / union_size >= threshold
    ]
    assert expected
    assert_rows_equal(
        similarity.find_similar_pairs(
            make_membership_df(generate_skewed_sets(1)), threshold, min_size
        ),
        expected,
    )


def find_most_similar_brute_force(
    item_sets: dict[str, set], k: int, min_overlap: int
) -> list[tuple]:
    matches_by_owner = defaultdict(list)
    for a, b in permutations(item_sets, 2):
        if (overlap := len(item_sets[a] & item_sets[b])) >= min_overlap:
            matches_by_owner[a].append(
                (-overlap / len(item_sets[a] | item_sets[b]), b, overlap)
            )
    return [
        (owner, other, overlap, -negated_jaccard, rank)
        for owner, matches in matches_by_owner.items()
        for rank, (negated_jaccard, other, overlap) in enumerate(
            sorted(matches)[:k], start=1
        )
    ]


@pytest.mark.parametrize(
    ("popular_above", "min_shared"), [(1000, 2), (20, 2), (4, 3), (0, 1)]
)
def test_top_k_similar_is_exact_for_any_popularity_threshold(popular_above, min_shared):
    item_sets = (
        generate_skewed_sets(2)
        | {f"twin{i}": {0, 1, 2} for i in range(6)}
        | {"wide": set(range(200))}
    )
    result_df = find_top_k_similar(
        make_membership_df(item_sets), 3, min_shared, popular_above, tile_owners=16
    )
    assert_rows_equal(
        result_df, find_most_similar_brute_force(item_sets, 3, min_shared)
    )


def test_top_k_similar_is_exact_with_large_sets_and_skips_null_owners(monkeypatch):
    monkeypatch.setattr(nearest_sets, "LARGE_ABOVE", 5)
    item_sets = generate_skewed_sets(3)
    result_df = find_top_k_similar(
        make_membership_df(item_sets | {None: {0, 1, 2}}), 3, 2
    )
    assert_rows_equal(result_df, find_most_similar_brute_force(item_sets, 3, 2))


def test_null_item_counts_towards_set_size_but_not_intersection():
    result_df = find_top_k_similar(
        make_membership_df({"a": {1, 2, None}, "b": {1, 2, None}}), 3, 2
    )
    assert_rows_equal(result_df, [("a", "b", 2, 0.5, 1), ("b", "a", 2, 0.5, 1)])


def test_top_k_similar_handles_empty_input():
    assert find_top_k_similar(make_membership_df({}), 3, 2).isEmpty()


def test_overlapping_popular_items_do_not_cause_quadratic_shuffle(spark):
    rng, num_owners = random.Random(9), 800
    item_sets = {
        f"o{i}": {item for item in range(20) if rng.random() < 0.6}
        | set(rng.sample(range(20, 900), 3))
        for i in range(num_owners)
    }
    with shuffled_rows(spark) as row_counts:
        actual = find_top_k_similar(make_membership_df(item_sets), 5, 2).collect()
    assert_rows_equal(actual, find_most_similar_brute_force(item_sets, 5, 2))
    assert 0 < max(row_counts) < num_owners**2 / 20


def test_sender_preserves_sums_when_hubs_are_sharded():
    edges = [(0, target, 2.0) for target in range(1, 40)] + [(1, 2, 3.0), (2, 0, 1.0)]
    expected = Counter()
    for source, target, weight in edges:
        expected[target] += weight * (source + 1)
    with graph.sender(
        make_df(edges, "source int, target int, weight double"), shard_edges=5
    ) as send:
        messages_df = send(
            make_df(
                [(node, node + 1.0) for node in range(40)], "node int, value double"
            )
        )
        assert_rows_equal(messages_df.groupBy("node").sum("value"), expected.items())


def test_page_rank_redistributes_dangling_node_scores():
    nodes_df = make_df([("a",), ("b",), ("alone",)], "node string")
    edges_df = make_df([("a", "b", 7)], "source string, target string, weight long")
    base_score = 0.5 / 3 + 0.5 * (2 / 3) / 3
    assert_rows_equal(
        graph.page_rank(nodes_df, edges_df, 1, 0.5),
        [("a", base_score), ("b", base_score + 0.5 / 3), ("alone", base_score)],
    )


def test_page_rank_matches_power_iteration_when_hubs_are_sharded(monkeypatch):
    monkeypatch.setattr(graph, "sender", partial(graph.sender, shard_edges=4))
    rng = random.Random(7)
    edges = {
        (rng.choice([0, 0, *range(4)]), rng.randrange(12)): rng.randint(1, 5)
        for _ in range(30)
    }
    out_weights = {
        source: sum(
            weight
            for (edge_source, _), weight in edges.items()
            if edge_source == source
        )
        for source, _ in edges
    }
    scores = [1 / 15] * 15
    for _ in range(6):
        contributions = [
            sum(score for node, score in enumerate(scores) if node not in out_weights)
            / 15
        ] * 15
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = [0.15 / 15 + 0.85 * value for value in contributions]
    edges_df = make_df(
        [(*endpoints, weight) for endpoints, weight in edges.items()],
        "source int, target int, weight long",
    )
    assert_rows_equal(
        graph.page_rank(make_df(zip(range(15)), "node int"), edges_df, 6, 0.85),
        enumerate(scores),
    )


def test_connected_components_converges_on_long_chain():
    chain = random.Random(8).sample(range(20_000), 20_000)
    components_df = graph.connected_components(
        make_df(zip(chain, chain[1:]), "a int, b int")
    )
    assert_rows_equal(components_df.groupBy("root").count(), [(0, 19_999)])


def test_connected_components_on_chain_and_star_graphs():
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in range(301, 400)),
        (601, 600),
    ]
    assert_rows_equal(
        graph.connected_components(make_df(edges, "a int, b int")), expected
    )

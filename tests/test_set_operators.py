"""Test basket and graph operators against brute force, including large and duplicate baskets."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.support.tables import assert_same_rows, collect_sorted, write_source
from wardstar.mining.jobs import comorbidity_clusters
from wardstar.operators.components import connected_components
from wardstar.operators.itemsets import frequent_itemsets
from wardstar.operators.pairs import cooccurrences, tiled_self_join
from wardstar.operators.similarity import find_similar_sets

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_memberships_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "stay long, code string")


def random_baskets(seed, count, vocab_size, max_size):
    rng = random.Random(seed)
    items = ["", "é", *(f"i{n}" for n in range(vocab_size))]
    return [set(rng.sample(items, rng.randint(1, max_size))) for _ in range(count)] + [
        set(items)
    ]


def test_tiled_self_join_returns_each_pair_once(spark):
    df = spark.range(45).selectExpr("IF(id < 40, 0, id DIV 2) AS group", "id")
    expected = [*combinations(range(40), 2), (40, 41), (42, 43)]
    assert collect_sorted(tiled_self_join(df, "group", "id", tile_rows=7)) == expected


@pytest.mark.parametrize(("min_shared", "percent"), [(1, 0), (2, 0), (3, 10), (5, 20)])
def test_cooccurrences_do_not_truncate_large_baskets(spark, min_shared, percent):
    baskets = random_baskets(min_shared, 80, 40, 14)
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, support[a], support[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_shared
        and count * 100 >= percent * (support[a] + support[b] - count)
    ]
    actual_df = cooccurrences(
        create_memberships_df(spark, baskets), "stay", "code", min_shared, percent
    )
    assert expected
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize(("percent", "min_size"), [(70, 8), (50, 1), (100, 3)])
def test_similar_sets_match_brute_force_across_set_sizes(spark, percent, min_size):
    rng = random.Random(percent)
    items = [f"i{n}" for n in range(400)]
    baskets = []
    for size in (1, 2, 7, 8, 9, 10, 17, 34, 37, 40, 60, 165, 175, 250):
        base_items = rng.sample(items, size)
        for _ in range(7):
            subset = rng.sample(base_items, size - rng.randint(0, size // 4))
            baskets.append({*subset, *rng.sample(items, rng.randint(0, size // 6))})
    baskets += [baskets[35]] * 30 + [baskets[35] | {"extra"}] * 9

    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(baskets), 2)
        if min(len(left), len(right)) >= min_size
        and len(left & right) * 100 >= percent * len(left | right)
    ]
    memberships_df = create_memberships_df(spark, baskets)
    actual_df = find_similar_sets(
        memberships_df, "stay", "code", percent, min_size, tile_rows=4
    )
    assert_same_rows(actual_df.collect(), expected)


def test_frequent_itemsets_respect_max_size(spark):
    baskets = random_baskets(3, 150, 12, 8)
    baskets += [{f"copied{n}" for n in range(18)}] * 6
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 5)
        for items in combinations(sorted(basket), size)
    )
    actual_df = frequent_itemsets(
        create_memberships_df(spark, baskets), "stay", "code", 6, 4
    )
    assert_same_rows(
        actual_df.collect(), [(list(items), n) for items, n in counts.items() if n >= 6]
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    nodes = list(range(800))
    random.Random(4).shuffle(nodes)
    chain = nodes[:500]
    star = nodes[500:797]
    pair = nodes[797:799]
    loop = nodes[799:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair[::-1],
        loop * 2,
    ]
    rows = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    ).collect()

    components = {}
    for node, component_id in rows:
        components.setdefault(component_id, []).append(node)
    expected = sorted(map(sorted, (chain, star, pair, loop)))
    assert sorted(map(sorted, components.values())) == expected
    assert all(component_id in members for component_id, members in components.items())


def test_long_diagnosis_chain_forms_one_cluster(spark, tmp_path):
    rows = [
        {
            "hadm_id": 3 * edge + repeat,
            "icd_code": f"{edge + offset:05}",
            "icd_version": 9,
        }
        for edge in range(11_999)
        for repeat in range(3)
        for offset in (0, 1)
    ]
    clusters = comorbidity_clusters(
        spark, write_source(tmp_path, diagnoses_icd=rows)
    ).collect()
    assert Counter(row[1:3] for row in clusters) == {("00000_9", 12_000): 12_000}

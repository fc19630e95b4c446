"""Compare the operators that replace plain windows and self-joins with brute-force results."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_sorted_tuples
from tillhouse.operators import itemsets, ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.ordered import Ordering
from tillhouse.operators.pareto import cumulative_levels
from tillhouse.tables import Table

VALUES = Table("values", "owner string, day int, id bigint, value bigint")
AMOUNTS = Table("amounts", "shop string, amount decimal(38,2), weight bigint")
EDGES = Table("edges", "one string, other string")
ENTRIES = Table("entries", "basket int, item int")


def compute_expected_aggregates(rows: list[dict], index: int) -> dict:
    def get_non_null_values(window: list[dict]) -> list[int]:
        return [row["value"] for row in window if row["value"] is not None]

    before, through_current, from_current, after = map(
        get_non_null_values,
        (rows[:index], rows[: index + 1], rows[index:], rows[index + 1 :]),
    )
    return {
        "running_count": index + 1,
        "running_sum": sum(through_current) if through_current else None,
        "sum_before": sum(before) if before else None,
        "sum_onward": sum(from_current) if from_current else None,
        "max_before": max(before, default=None),
        "min_after": min(after, default=None),
        "last_known": through_current[-1] if through_current else None,
        "previous": before[-1] if before else None,
        "following": after[0] if after else None,
    }


@pytest.mark.parametrize("by", [[], ["owner"]], ids=["one_group", "hot_groups"])
@pytest.mark.parametrize("min_rows_to_cut", [0, 10**6], ids=["cut", "uncut"])
def test_window_aggregates_match_brute_force(spark, monkeypatch, by, min_rows_to_cut):
    monkeypatch.setattr(ordered, "MIN_ROWS_TO_CUT", min_rows_to_cut)
    rng = random.Random(3)
    rows = [
        {
            "owner": rng.choice(["hot", None, str(rng.randrange(60))]),
            "day": rng.choice([0, rng.randrange(-9, 9)]),
            "id": row_id,
            "value": rng.randrange(-50, 50) if rng.random() < 0.15 else None,
        }
        for row_id in range(900)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["day"], row["id"])):
        groups[row["owner"] if by else None].append(row)
    expected = [
        row | compute_expected_aggregates(group, index)
        for group in groups.values()
        for index, row in enumerate(group)
    ]

    names = compute_expected_aggregates(rows, 0).keys() - {"running_count"}
    aggregates = {name: getattr(ordered, name)("value") for name in names}
    ordering = Ordering(VALUES.of(spark, rows), by, ["day", "id"])
    assert_same_rows(
        ordering.scan(running_count=ordered.running_count(), **aggregates), expected
    )


def test_cumulative_levels_equal_sums_over_all_lower_amounts(spark):
    rng = random.Random(4)
    amounts = [
        Decimal(rng.choice([-300, 0, 400, rng.randrange(2000), rng.randrange(10**20)]))
        for _ in range(400)
    ]
    rows = [
        {"shop": rng.choice("ab"), "amount": amount / 100, "weight": rng.randrange(9)}
        for amount in amounts
    ]

    def sum_weights(shop: str, below: Decimal = Decimal("Infinity")) -> int:
        return sum(
            row["weight"]
            for row in rows
            if row["shop"] == shop and row["amount"] < below
        )

    levels = {(row["shop"], row["amount"]) for row in rows}
    expected = sorted(
        (shop, amount, sum_weights(shop, amount), sum_weights(shop))
        for shop, amount in levels
    )
    assert (
        collect_sorted_tuples(
            cumulative_levels(AMOUNTS.of(spark, rows), ["shop"], "amount", "weight")
        )
        == expected
    )


def test_surrogate_keys_are_unique_increasing_per_group_and_independent_of_partitioning(
    spark,
):
    df = spark.range(3000).selectExpr("id % 700 AS owner", "id")
    results = [
        collect_sorted_tuples(
            with_surrogate_keys(
                df.repartition(num_partitions), "key", 50, ["owner"], ["id"]
            ),
            "owner",
            "key",
            "id",
        )
        for num_partitions in (1, 5)
    ]
    keys = {key for _, key, _ in results[0]}
    assert results[0] == results[1] and len(keys) == 3000 and min(keys) > 50
    assert results[0] == sorted(results[0], key=lambda row: (row[0], row[2]))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(6)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 400)]
    chain = nodes[:100]
    star = nodes[100:399]
    isolated_node = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (isolated_node, isolated_node),
        (chain[1], chain[0]),
    ]
    components_df = connected_components(
        EDGES.of(spark, [{"one": src, "other": dst} for src, dst in edges])
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("tile_items", [3, 64], ids=["large_baskets", "small_baskets"])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, tile_items):
    monkeypatch.setattr(itemsets, "TILE_ITEMS", tile_items)
    rng = random.Random(8)
    baskets = [
        sorted(rng.sample(range(14), size))
        for size in [1, 2, 3, 3] * 12 + [4] * 6 + [13]
    ]
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, 6)
        for subset in combinations(items, size)
    )
    frequent = {subset: count for subset, count in counts.items() if count >= 3}
    basket_items_df = ENTRIES.of(
        spark,
        [
            {"basket": key, "item": item}
            for key, items in enumerate(baskets)
            for item in items
        ],
    )

    expected = [
        {
            "items": list(subset),
            "basket_count": count,
            "is_maximal": not any({*subset} < {*other} for other in frequent),
        }
        for subset, count in frequent.items()
    ]
    assert max(map(len, frequent)) >= 3
    assert_same_rows(collect_rows(itemsets.frequent_sets(basket_items_df, 3)), expected)
    pairs = sorted(
        (*subset, count) for subset, count in frequent.items() if len(subset) == 2
    )
    assert collect_sorted_tuples(itemsets.frequent_pairs(basket_items_df, 3)) == pairs

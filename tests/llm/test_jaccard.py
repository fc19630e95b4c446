"""Tests that the Jaccard join matches a brute-force all-pairs comparison, regardless of matrix block size."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.comparing import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import cliques, jaccard, queries, queries_sql, rows, tiling
from tillhouse.llm.jaccard import drop_near_duplicates, link_near_duplicates


def brute_force_components(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(w[pos : pos + width])
            for pos in range(max(len(w) - width + 1, min(len(w), 1)))
        }
        for w in words
    ]
    component_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if a & b and Fraction(len(a & b), len(a | b)) >= Fraction(threshold):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-threshold clusters and chains, texts with shared boilerplate, exact duplicates and short texts."""
    rng = random.Random(4)

    def perturb(text: str) -> str:
        words = text.split()[rng.randrange(3) :]
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), generate_text(rng, 1))
        return " ".join(words)

    texts = [
        None,
        "",
        " \n",
        " \n",
        "a",
        "A",
        "a b",
        "a\tb\x0b",
        "a\xa0b",
        "É",
        "é",
        "a b c d e",
        "a a a a a a a",
    ]
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    for num_words, cluster_size in ((12, 10), (40, 30), (70, 90), (1500, 4)):
        base_text = generate_text(rng, num_words)
        texts += [perturb(base_text) for _ in range(cluster_size)]
    for _ in range(25):
        texts.append(
            perturb(texts[-1] if len(texts[-1]) < 2000 else generate_text(rng, 90))
        )
    boilerplate = generate_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(40))}" for _ in range(70)
    ] + [texts[60]] * 100
    rng.shuffle(texts)
    return texts


def test_components_match_reference_sql(spark, sample):
    expected = query_duckdb(queries_sql.NEAR_DUPLICATE_COMPONENTS, sample)
    assert_same_rows(queries.near_duplicate_components(spark, sample), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "small_blocks"), [(5, "0.75", True), (2, "0.6", False)]
)
def test_links_match_brute_force(spark, monkeypatch, width, threshold, small_blocks):
    if small_blocks:
        monkeypatch.setattr(jaccard, "ENTRIES_PER_COLUMN_BLOCK", 3000)
        monkeypatch.setattr(tiling, "MAX_SETS_PER_BLOCK", 8)
        monkeypatch.setattr(jaccard, "MIN_COMMON_HOLDERS", 20)
        monkeypatch.setattr(jaccard, "MAX_COMMON_SHINGLES", 90)
        monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    texts = generate_near_duplicate_texts()
    linked_df = link_near_duplicates(
        make_documents(spark, texts), width, float(threshold)
    )
    assert collect_sorted_tuples(linked_df) == brute_force_components(
        texts, width, threshold
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_prunes_most_tiles_for_large_cluster(spark, monkeypatch, count_links):
    tile_counts = []
    original_sides_of = tiling.sides_of
    rng = random.Random(12)
    monkeypatch.setattr(
        tiling,
        "sides_of",
        lambda df: tile_counts.append(df.count()) or original_sides_of(df),
    )
    monkeypatch.setattr(tiling, "MAX_SETS_PER_BLOCK", 10)
    monkeypatch.setattr(jaccard, "MIN_PARTS_TO_SETTLE", 2)
    base_text = generate_text(rng, 50)
    texts = generate_near_duplicate_texts() + [
        f"{base_text} copy {number}" for number in range(1500)
    ]

    linked_df = link_near_duplicates(
        make_documents(spark, texts), count_links=count_links
    )
    assert collect_sorted_tuples(linked_df) == [
        row[: 3 + count_links] for row in brute_force_components(texts, 5, "0.75")
    ]
    assert sum(tile_counts) < 0.1 * 150**2 / 2


def test_counts_links_once_across_clique_boundary(spark, monkeypatch):
    """Near-duplicates with up to four changed words fall on both sides of the clique bound and span several anchors."""
    members = []
    original_clique_links = cliques.clique_links
    rng = random.Random(13)

    def spy_clique_links(*args):
        links_df = original_clique_links(*args)
        members.extend(collect_rows(links_df))
        return links_df

    monkeypatch.setattr(cliques, "clique_links", spy_clique_links)
    monkeypatch.setattr(tiling, "MAX_SETS_PER_BLOCK", 20)
    monkeypatch.setattr(jaccard, "MIN_PARTS_TO_SETTLE", 1)
    base_words = generate_text(rng, 150).split()
    texts = []
    for _ in range(400):
        replacements = {
            rng.randrange(len(base_words)): generate_text(rng, 1)
            for _ in range(rng.randrange(5))
        }
        texts += [
            " ".join(replacements.get(pos, word) for pos, word in enumerate(base_words))
        ] * rng.choice([1, 1, 3])

    assert collect_sorted_tuples(
        link_near_duplicates(make_documents(spark, texts))
    ) == brute_force_components(texts, 5, "0.75")
    assert 0.3 < len(members) / len(set(texts)) < 0.8


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = " ".join(map(str, range(200_000)))
    chain = [" ".join(map(str, range(n, n + 24))) for n in (0, 2, 4)]
    texts = [
        None,
        "",
        "twice",
        "twice",
        "other",
        *chain,
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2],
        "no id",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [1, 2, 3, 3, 3, 6, None, 5, 8, 7, 9, None]),
        "locator",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        collect_rows(deduped_df)
    )
    assert [doc_id for doc_id, in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        3,
        5,
        7,
        9,
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["a b c d e f g h", "a b c d e x y z"]]
)
def test_handles_corpora_without_near_duplicates(spark, texts):
    assert collect_sorted_tuples(
        link_near_duplicates(make_documents(spark, texts))
    ) == brute_force_components(texts, 5, "0.75")


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        link_near_duplicates(make_documents(spark, []), threshold=0)

"""Test toxicity features against hand-computed values, and the model on held-out texts. The insults are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_by_id,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.llm.toxicity_features import FEATURES, Lexicon, dense_features

SLURS = ["grunk", "grunkish", "grunker", "zorbo", "zorbos"]


def generate_toxic_text(rng: random.Random, slurs: list[str] = SLURS) -> str:
    return " ".join(
        f"{generate_text(rng, rng.randrange(5, 30))} {slur}"
        for slur in rng.sample(slurs, 3)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(6)
    texts = [
        (
            generate_toxic_text(rng)
            if i % 4 == 0
            else generate_text(rng, rng.randrange(90))
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    documents_df = with_conflicting_columns(make_documents(spark, texts), "toxic")
    return fit_toxicity(
        documents_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        max_examples=300,
    )


def test_features_are_normalized_per_document():
    lexicon = Lexicon(pa.table({"length": [4], "term": ["grun"], "weight": [0.5]}))
    texts = ["YOU are an 1d10t!", "grunk, Grunker grunk", "you", "", "stuuuupid 1337"]
    feature_matrix = dense_features(pa.array(texts), lexicon)
    direct_insult, lexicon_match, pronoun_only, empty, elongated = (
        dict(zip(FEATURES, row)) for row in feature_matrix
    )
    rate_features = [
        "insult_density",
        "second_person_rate",
        "capitals_rate",
        "exclamation_rate",
        "obfuscated_hit_rate",
    ]
    assert [direct_insult[name] for name in rate_features] == [
        0.25
    ] * 5 and direct_insult["second_person_proximity"] == 1
    assert [
        lexicon_match[f"medium_{metric}"] for metric in ("density", "variety", "peak")
    ] == [1, 2, 3]
    assert (
        lexicon_match["strong_density"]
        == lexicon_match["second_person_proximity"]
        == pronoun_only["second_person_proximity"]
        == 0
    )
    assert not any(empty.values())
    assert elongated["insult_density"] == elongated["obfuscation_rate"] == 0.5


def test_detects_unseen_inflections_and_obfuscations_and_scores_edge_case_rows(
    spark, model
):
    rng = random.Random(7)
    inflected = ["grunking", "ZORBOLA", "grunks"]
    obfuscated = ["z0rb0", "g.r.u.n.k", "grunk3r"]
    toxic_texts = [
        generate_toxic_text(rng, slurs) for slurs in (SLURS, inflected, obfuscated)
    ]
    clean_texts = [
        None,
        "",
        "same",
        "same",
        generate_text(rng, 200_000),
        *(generate_text(rng, 50) for _ in range(20)),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, toxic_texts + clean_texts, [None] * 28),
        "score",
        "probability",
    )
    rows = collect_rows(model.score(documents_df))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["text"] in toxic_texts)
        for row in rows
    )
    assert len(rows) == 28 and preserves_conflicting_columns(rows)

    non_toxic_rows = collect_rows(model.drop_toxic(documents_df))
    assert Counter(row["text"] for row in non_toxic_rows) == Counter(clean_texts)
    assert (
        list(non_toxic_rows[0]) == documents_df.columns
        and non_toxic_rows[0]["score"] == "own"
    )
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    documents_df = make_documents(spark, ["one", None])
    model = fit_toxicity(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (
        collect_sorted_tuples(model.score(documents_df), "score", "predicted")
        == [(score, score)] * 2
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, samples):
    labels = read_table_by_id(f"{samples}/sf0.1", "labels")
    scores = collect_rows(
        queries.toxicity_scores(spark, f"{samples}/sf0.1").filter("held_out")
    )
    eval_rows = [
        row | labels[row["doc_id"]] for row in scores if row["doc_id"] in labels
    ]
    confusion_matrix = Counter((row["toxic"], row["predicted"]) for row in eval_rows)
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0]
    )
    assert abs(sum(row["score"] - row["toxic"] for row in eval_rows)) < 0.02 * len(
        eval_rows
    )

"""End-to-end tests for the corpus pipeline. The insults and email address are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import TOKEN_TYPE
from tillhouse.llm.tokenizing import WordEndEncoder, vocabulary_file


@pytest.fixture
def results(monkeypatch) -> dict[str, list[dict]]:
    """Capture each stage's output rows during the next pipeline run, keyed by stage name."""
    stage_outputs = {}

    def wrap_stage(name, stage):
        def run_and_capture(*args):
            result_df = stage(*args)
            stage_outputs[name] = collect_rows(result_df)
            return result_df

        return name, run_and_capture

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_outputs


def write_corpus(
    spark, folder, texts: list, doc_ids: list, toxicity_labels: list[tuple[int, int]]
) -> list[str]:
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, doc_ids), "score", "surrogates"
    )
    documents_df = documents_df.withColumn("n_chars", F.length("text").cast("long"))
    documents_df.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(toxicity_labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return documents_df.columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path, results):
    rng = random.Random(11)
    texts = [
        generate_text(rng, 60) + " you stupid idiot" * (i % 4 == 0) for i in range(200)
    ]
    texts += [texts[1].upper(), f"{texts[2]} more", None, "", "write to ada@shop.test"]
    texts += [generate_text(rng, 9000), texts[3], "no id"]
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    columns = write_corpus(spark, tmp_path, texts, [*range(206), 3, None], labels)
    pieces = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))

    expected_ids = [i for i in range(206) if i % 4 or i >= 200] + [3, None]
    for stage, dropped_ids in {
        "toxicity": [],
        "exact_dedup": [1, 3, 202],
        "jaccard_join": [201],
        "pii": [],
    }.items():
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted((row["doc_id"] for row in results[stage]), key=str) == sorted(
            expected_ids, key=str
        )
        assert list(results[stage][0]) == columns and preserves_conflicting_columns(
            results[stage]
        )

    tokenizer = WordEndEncoder.from_file(
        vocabulary_file(queries.WORD_VOCABULARY)
    ).tokenizer
    for row in results["pii"]:
        assert "ada@" not in row["text"] and row["n_chars"] == len(row["text"])
        doc_pieces = sorted(
            (piece["piece"], piece["tokens"])
            for piece in pieces
            if piece["doc_id"] == row["doc_id"]
        )
        tokens = np.frombuffer(
            b"".join(token_bytes for _, token_bytes in doc_pieces), TOKEN_TYPE
        )
        assert tokens.tolist() == [
            *tokenizer.encode(row["text"]).ids,
            queries.END_OF_DOCUMENT_ID,
        ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

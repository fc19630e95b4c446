"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "_fields",
        "_digest",
        "_locator",
        "_component",
        "_features",
        "_raw",
        "_figures",
        "_lane",
        "_redraws",
    ),
    *("row", "key", "size", "count", "label", "odd.name"),
]
# Text fragments that tokenizers and splitters often mishandle.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "B",
        "the",
        "word",
        "é",
        "e\u0301",
        "İ",
        "ß",
        "Σ",
        "語",
        "🙂",
        "7",
        "42",
        "'s",
        "'",
        ".",
        ",",
        "...",
        "!",
    ),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1f", "\x00", "\x85", "\xa0"),
    *("\u2003", "\u180e", "\u3000"),
]


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence | None = None
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_cols], F.lit("own"))
        | {"lang": F.lit(None).cast("string")}
    )


def preserves_conflicting_columns(rows: Sequence[dict]) -> bool:
    return all(
        row[name] == "own" and row["lang"] is None
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def generate_text(rng: random.Random, words: int, vocab_size: int = 400) -> str:
    syllables = ["ba", "ko", "mi", "tu", "ren", "sal", "do", "vi", "na", "pel"]
    word_ids = (str(int(vocab_size ** rng.random())) for _ in range(words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(count)
    ]


def read_table_by_id(folder: str, table_name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    }

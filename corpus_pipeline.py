"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents` and `labels` tables. All stages except the last return the columns of `documents`.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.packing import PackingConfig, assemble_sequences, pack_pieces
from tillhouse.llm.pii import replace_personal_data
from tillhouse.llm.queries import (
    read_documents,
    get_surrogate_key,
    train_toxicity_model,
    build_training_pieces,
)
from tillhouse.session import build_session
from tillhouse.sources.folders import Folder, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop documents with a toxicity probability above 0.5."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and adjust `n_chars` by the change in text length. No rows are dropped."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    length_offset_df = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    pseudonymized_df = replace_personal_data(
        length_offset_df, get_surrogate_key(spark), spans=None
    )
    return pseudonymized_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its tokens and sequence position. An empty text yields a single end token."""
    return pack_pieces(
        build_training_pieces(docs).withColumn("ids_crc32", F.crc32("tokens")),
        PackingConfig(),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", pseudonymize),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Folder.temporary(spark) as temp_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.source)).write.parquet(
        arguments.target
    )

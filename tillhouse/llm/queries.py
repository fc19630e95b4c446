"""Reports that run each operator with default parameters on the `documents` table in a source directory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import byte_bpe
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard import link_near_duplicates
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.packing import (
    TOKEN_TYPE,
    PackingConfig,
    tokenize_and_split,
    pack_pieces,
)
from tillhouse.llm.pii import replace_personal_data
from tillhouse.llm.quality import fit_log_ratios, score_quality
from tillhouse.llm.rows import broadcast_if_small
from tillhouse.llm.runtime import batch_udf
from tillhouse.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tillhouse.llm.sharding import assign_shards, shard_for_key
from tillhouse.llm.tokenizing import WordEndEncoder, vocabulary_file
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.sources.folders import materialize

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40
NUM_FOLDS = 5
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tillhouse.surrogates.secret"
# This key is public, so use it only for demos and test runs.
DEMO_SURROGATE_KEY = "trial"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/labels.parquet").filter(~held_out())


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit the default sequence length."""
    encoder = WordEndEncoder.from_file(vocabulary_file(WORD_VOCABULARY, tokenizer_dir))
    return tokenize_and_split(documents, encoder, END_OF_DOCUMENT_ID, PackingConfig())


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    return fit_toxicity(
        read_documents(spark, source), read_training_labels(spark, source)
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licenses, their spans, the most restrictive class and the sentence identifiers."""
    return scan_licenses(read_documents(spark, source)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        "license_class",
        _format_spans(F.col("licenses"), "license").alias("spans"),
        F.array_join("license_sentences", ",").alias("sentence_ids"),
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token IDs and decoded bytes."""

    def hash_token_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype(TOKEN_TYPE)).hexdigest()
                for row in ids
            ],
            "string",
        )

    tokenizer = byte_bpe.ByteLevelBpe.from_file(
        vocabulary_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_documents(spark, source), tokenizer, offsets=False)
    return byte_bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        batch_udf(spark, hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's placement and token ID checksum."""
    pieces = build_training_pieces(read_documents(spark, source), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
        PackingConfig(),
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the known-pattern spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read_documents(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*SECRET_PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the holdout labels."""
    scored = train_toxicity_model(spark, source).score(read_documents(spark, source))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def pseudonymized_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogate spans."""
    return replace_personal_data(
        read_documents(spark, source), get_surrogate_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("surrogates").cast("long").alias("n_replaced"),
        _format_spans(F.col("surrogates"), "kind").alias("spans"),
    )


def shard_manifest(
    spark: SparkSession, source: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after resharding to `num_shards + 1`."""
    text = F.coalesce("text", F.lit(""))
    entries = read_documents(spark, source).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(entries, num_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", num_shards + 1)
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component and degree, using 5-word shingles and a Jaccard threshold of 0.75."""
    return link_near_duplicates(read_documents(spark, source))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count metrics, quality score and filter decision.

    The trusted corpus consists of documents labeled high quality, excluding the holdout set.
    """
    documents = read_documents(spark, source)
    trusted_ids = materialize(
        read_training_labels(spark, source).filter("quality = 1").select("doc_id")
    )
    log_ratios = fit_log_ratios(
        documents.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi"),
        documents,
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(documents, log_ratios).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the document to keep."""
    return find_exact_duplicates(read_documents(spark, source))


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format an array of spans as comma-separated "label:start:end" entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )

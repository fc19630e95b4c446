"""Pseudonymize PII with keyed surrogates that are consistent across a corpus.

Surrogates are derived deterministically from the key, so tasks need no shared lookup table. A corpus-wide check
rejects any candidate that collides with a real value or with another entity's surrogate. Only the few entities
that needed a retry are joined back to their texts.
"""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pii_entities import (
    IDENTIFIER_PREFILTER,
    PERSON_PREFILTER,
    Mention,
    find_mentions,
)
from tillhouse.llm.rows import is_broadcastable, unique_column_name, sanitized_text
from tillhouse.llm.runtime import batch_udf, iter_matching_texts
from tillhouse.llm.surrogates import (
    MAX_ATTEMPTS,
    PERMUTED_KINDS,
    generate_surrogate,
    match_formatting,
)
from tillhouse.operators.joins import skew_join
from tillhouse.sources.folders import Folder, materialize

PII_PREFILTER = f"{IDENTIFIER_PREFILTER}|{PERSON_PREFILTER}"
ENTITIES_TYPE = pa.list_(
    pa.struct({"number": pa.int32(), "kind": pa.string(), "value": pa.string()})
)
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "surrogates": SPANS_TYPE})


def replace_personal_data(
    documents: DataFrame, key: bytes, spans: str | None = "surrogates"
) -> DataFrame:
    """Replace PII in `text` and record each surrogate's kind and output offsets in the column named by `spans`.

    Covers names, dates of birth, street, email, IP and MAC addresses, and phone, card, IBAN and social security
    numbers. An entity maps to the same surrogate across rows and formats, and distinct entities map to distinct
    surrogates. Texts are scanned in full regardless of length. Text without PII, including null or empty text,
    is unchanged. Only `text` is read, so duplicate rows are preserved and there are no constraints on other
    columns, including IDs. Empty input returns no rows.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text_hash_col, retries_col, result_col = (
        unique_column_name(documents, prefix)
        for prefix in ("_locator", "_redraws", "_rewritten")
    )
    retries = _find_retries_by_text(documents, key)
    retries_by_text = retries.groupBy(F.col("locator").alias(text_hash_col)).agg(
        F.collect_list(F.struct("number", "attempt")).alias(retries_col)
    )
    retries_by_text = (
        F.broadcast(retries_by_text) if is_broadcastable(retries) else retries_by_text
    )
    rewrite_udf = batch_udf(
        documents.sparkSession, partial(_rewrite_texts, key=key), REWRITE_RESULT_TYPE
    )
    rewritten = (
        skew_join(
            documents.withColumn(text_hash_col, F.xxhash64("text")),
            retries_by_text,
            [text_hash_col],
        )
        .withColumn(result_col, rewrite_udf(sanitized_text(), retries_col))
        .withColumn("text", F.coalesce(F.col(result_col)["text"], "text"))
    )
    if spans:
        rewritten = rewritten.withColumn(spans, F.col(result_col)["surrogates"])
    return rewritten.drop(text_hash_col, retries_col, result_col)


def resolve_surrogate_collisions(
    entities: DataFrame, key: bytes, temp_dir: str
) -> DataFrame:
    """Return the entities whose first surrogate collides, with the `attempt` number to use instead.

    `entities` must hold distinct (`kind`, `value`) pairs. Each round generates a candidate for every unresolved
    entity. If several get the same unused surrogate, it is assigned to the one with the smallest `value`.
    """

    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempt: int
    ) -> pa.Array:
        pairs = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [generate_surrogate(key, kind, value, attempt) for kind, value in pairs],
            pa.string(),
        )

    reserved = entities.withColumnRenamed("value", "surrogate")
    unresolved = entities
    rejected_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        surrogate = batch_udf(
            entities.sparkSession,
            partial(generate_candidates, attempt=attempt),
            "string",
        )("kind", "value")
        available = unresolved.withColumn("surrogate", surrogate).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned = materialize(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value")),
            temp_dir,
        )
        reserved = reserved.unionByName(assigned.drop("value"))
        unresolved = materialize(
            unresolved.join(assigned, ["kind", "value"], "left_anti"), temp_dir
        )
        rejected_dfs.append(unresolved)
        if unresolved.isEmpty():
            break
    return (
        reduce(DataFrame.union, rejected_dfs)
        .groupBy("kind", "value")
        .agg(F.count("*").alias("attempt"))
    )


def _find_retries_by_text(documents: DataFrame, key: bytes) -> DataFrame:
    """Find the entities in each text that need a retry. Temporary tables holding raw PII are deleted on return."""
    spark = documents.sparkSession
    entities = batch_udf(spark, _extract_entities, ENTITIES_TYPE)(sanitized_text())
    with Folder.temporary(spark) as temp_dir:
        text_entities = materialize(
            documents.select(F.xxhash64("text").alias("locator"), F.inline(entities)),
            temp_dir,
        )
        distinct_entities = materialize(
            text_entities.select("kind", "value").distinct(), temp_dir
        )
        retries = skew_join(
            text_entities,
            resolve_surrogate_collisions(distinct_entities, key, temp_dir),
            ["kind", "value"],
            "inner",
        )
        return materialize(retries.select("locator", "number", "attempt").distinct())


def _index_entities(mentions: list[Mention]) -> dict[tuple[str, str], int]:
    """Index the entities whose surrogates can collide, in order of first mention."""
    entities = dict.fromkeys(
        (mention.kind, mention.value)
        for mention in mentions
        if mention.kind not in PERMUTED_KINDS
    )
    return {entity: entity_idx for entity_idx, entity in enumerate(entities)}


def _extract_entities(texts: pa.Array) -> pa.Array:
    results = [None] * len(texts)
    for row_idx, text in iter_matching_texts(texts, PII_PREFILTER):
        results[row_idx] = [
            (entity_idx, *entity)
            for entity, entity_idx in _index_entities(find_mentions(text)).items()
        ]
    return pa.array(results, ENTITIES_TYPE)


def _rewrite_texts(texts: pa.Array, redraws: pa.Array, key: bytes) -> pa.Array:
    results = [(None, [])] * len(texts)
    for row_idx, text in iter_matching_texts(texts, PII_PREFILTER):
        if mentions := find_mentions(text):
            attempts = {
                retry["number"]: retry["attempt"]
                for retry in redraws[row_idx].as_py() or []
            }
            results[row_idx] = _replace_mentions(text, mentions, attempts, key)
    return pa.array(results, REWRITE_RESULT_TYPE)


def _replace_mentions(
    text: str, mentions: list[Mention], attempts: dict[int, int], key: bytes
) -> tuple[str, list[tuple]]:
    entity_indices = _index_entities(mentions)
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for start, end, kind, value in mentions:
        attempt = attempts.get(entity_indices.get((kind, value)), 0)
        surrogate = match_formatting(
            text[start:end], kind, generate_surrogate(key, kind, value, attempt)
        )
        parts += [text[input_pos:start], surrogate]
        output_pos += start - input_pos + len(surrogate)
        spans.append((kind, output_pos - len(surrogate), output_pos))
        input_pos = end
    return "".join([*parts, text[input_pos:]]), spans

"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training learns a lexicon from the labels, so it works for any whitespace-delimited language. Examples are
split into folds, and each is featurized with an out-of-fold lexicon. This avoids target leakage, so the trees
see the lexicon as it will behave on unseen texts. One fold is held out from tree training for calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import broadcast_if_small, unique_column_name, sanitized_text
from tillhouse.llm.runtime import batch_udf, to_list_array, configure_session
from tillhouse.llm.toxicity_features import (
    FEATURES,
    TIERS,
    Lexicon,
    dense_features,
    term_votes,
)
from tillhouse.sources.folders import Folder, materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000
FOLDS = 4
MIN_TOXIC_TEXTS_PER_TERM = 2
GBT_PARAMS = {"maxIter": 24, "maxDepth": 3, "maxBins": 128, "seed": 1}
# Minimum leaf size as a fraction of the minority class, so a few mislabeled examples cannot form their own leaf.
MIN_LEAF_FRACTION = 0.15
# Isotonic calibration is a step function. Blending in a little of the raw score preserves ranking within a step.
RAW_SCORE_WEIGHT = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. With single-class training data, `trees` is None and every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that a text is toxic, and `predicted`: 1 if `score` >= `threshold`, else 0.

        The text is the only input. Rows are scored independently and without truncation, so there is no shuffle
        and identical texts get the same score. Null text is treated as empty.
        """
        if self.trees is None:
            scored = documents.withColumn("score", F.lit(self.base_rate))
        else:
            features_col, raw_col, score_col = (
                unique_column_name(documents, prefix)
                for prefix in ("_features", "_raw", "_score")
            )
            featurized = documents.withColumn(
                features_col, _features(documents, [self.lexicon], F.lit(0))
            )
            calibration = (
                self.calibration.copy()
                .setFeaturesCol(raw_col)
                .setPredictionCol(score_col)
            )
            scored = calibration.transform(
                _with_raw_score(featurized, self.trees, features_col, raw_col)
            )
            blended = F.col(score_col) + RAW_SCORE_WEIGHT * (
                F.col(raw_col) - F.col(score_col)
            )
            scored = scored.withColumn("score", blended).drop(
                features_col, raw_col, score_col
            )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns unchanged."""
        wrapped = documents.select("text", F.struct("*").alias("row"))
        return self.score(wrapped, threshold).filter("predicted = 0").select("row.*")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the full text of at most `max_examples` documents, sampled by a hash of `doc_id`.

    `labels` has `doc_id` and `toxic` (0 or 1). Labels with nulls or no matching document are ignored. Identical
    texts are deduplicated into one example, which is toxic if any of its labels is.
    """
    spark = documents.sparkSession
    with Folder.temporary(spark) as temp_dir:
        doc_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sampled_labels = materialize(
            doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples), temp_dir
        )
        texts = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        examples = texts.groupBy(sanitized_text().alias("text")).agg(
            F.max("toxic").cast("int").alias("label")
        )
        examples = materialize(
            examples.withColumn("fold", F.pmod(F.xxhash64("text"), FOLDS)), temp_dir
        )

        train_label = F.when(F.col("fold") > 0, F.col("label"))
        base_rate, n_classes = examples.agg(
            F.avg("label"), F.count_distinct(train_label)
        ).first()
        if n_classes < 2:
            return ToxicityModel(base_rate or 0.0)
        *out_of_fold_lexicons, lexicon = _fit_lexicons(examples, base_rate)
        featurized = examples.withColumn(
            "features", _features(examples, out_of_fold_lexicons, F.col("fold"))
        )
        featurized = materialize(
            featurized.select(
                "features", "label", "fold", F.xxhash64("text").alias("id")
            ),
            temp_dir,
        )
        # The capped sample's features are only a few megabytes; a single sorted partition makes the fit deterministic.
        featurized = featurized.coalesce(1).sortWithinPartitions("id")
        min_weight_fraction = MIN_LEAF_FRACTION * min(base_rate, 1 - base_rate)
        trees = GBTClassifier(
            **GBT_PARAMS, minWeightFractionPerNode=min_weight_fraction
        ).fit(featurized.filter("fold > 0"))
        return ToxicityModel(
            base_rate, lexicon, trees, _calibrate(trees, featurized.filter("fold = 0"))
        )


def _fit_lexicons(examples: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds.

    A term's weight measures how far the Wilson lower confidence bound of its vote-weighted toxic rate exceeds
    the base rate.
    """
    configure_session(examples.sparkSession)
    out_of_fold_votes = [
        F.when(F.col("fold") != fold, F.col("vote")) for fold in range(FOLDS + 1)
    ]
    vote_totals = (
        F.struct(
            F.sum(vote).alias("texts"), F.sum(vote * F.col("label")).alias("toxic")
        )
        for vote in out_of_fold_votes
    )
    wilson_lower_bound = F.expr(
        "(toxic + 2 - 2 * sqrt(toxic * (texts - toxic) / texts + 1)) / (texts + 4)"
    )
    terms = (
        examples.mapInArrow(
            term_votes, "length int, term string, label int, fold long, vote double"
        )
        .filter("length(term) >= greatest(length, 1)")
        .groupBy("length", "term")
        .agg(F.array(*vote_totals).alias("tallies"))
        .select("length", "term", F.posexplode("tallies").alias("fold", "tally"))
        .select("length", "term", "fold", "tally.*")
        .withColumn("weight", (wilson_lower_bound - base_rate) / (1 - base_rate))
        .filter(
            (F.col("toxic") >= MIN_TOXIC_TEXTS_PER_TERM)
            & (F.col("weight") >= min(TIERS.values()))
        )
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term", "length", "fold")
        .limit(MAX_TERMS * (FOLDS + 1))
        .toArrow()
    )
    return [
        Lexicon(terms.filter(pc.field("fold") == fold)) for fold in range(FOLDS + 1)
    ]


def _features(df: DataFrame, lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    """Compute the feature vector for each row's text, using the lexicon at `lexicon_index`."""
    broadcast_lexicons = df.sparkSession.sparkContext.broadcast(lexicons)

    def featurize_batch(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for index in lexicon_indices.unique().to_pylist():
            mask = lexicon_indices.to_numpy() == index
            matrix[mask] = dense_features(
                texts.filter(mask), broadcast_lexicons.value[index]
            )
        return to_list_array(matrix.ravel(), np.full(len(texts), len(FEATURES)))

    return array_to_vector(
        batch_udf(df.sparkSession, featurize_batch, "array<double>")(
            sanitized_text(), lexicon_index
        )
    )


def _with_raw_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, raw_col: str
) -> DataFrame:
    trees = (
        trees.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(raw_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return trees.transform(df).withColumn(raw_col, vector_to_array(F.col(raw_col))[1])


def _calibrate(
    trees: GBTClassificationModel, examples: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic map from raw scores to probabilities. Two endpoints keep it defined where data is sparse."""
    endpoints = examples.sparkSession.sql("VALUES (0D, 0), (1D, 1)")
    scored = _with_raw_score(examples, trees, "features", "raw").select("raw", "label")
    return IsotonicRegression(featuresCol="raw").fit(scored.union(endpoints))

"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Features use a built-in English lexicon and a lexicon learned from the labelled examples. To avoid
target leakage, training features are computed out of fold: the examples are split into folds, and
each fold is featurized with the lexicon learned from the other folds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import to_list_array, distinct_pairs, lengths_to_row_indices
from musterbook.llm.runtime import (
    hash_bucket,
    get_partition_count,
    prepare_workers,
    sanitize_utf8,
    sample_by_hash,
    workspace,
)
from musterbook.llm.toxicity_features import (
    TIER_THRESHOLDS,
    TokenizedBatch,
    extract_dense_features,
)
from musterbook.llm.words import Words, hash_windows, window_starts
from musterbook.scratch import materialize, materialize_counted

MAX_EXAMPLES = 30_000
MAX_TERMS = 20_000
TOXICITY_THRESHOLD = 0.3
NUM_FOLDS = 5

_CALIBRATION_FOLD = 0
_EXAMPLES_PER_PARTITION = 1000
_EXAMPLES_PER_TREE_TASK = 10_000
_MIN_EXAMPLES_PER_LEAF = 20
# Equal to the squared error of one completely misclassified example.
_MIN_SPLIT_GAIN = 4
# Number of standard errors by which a term's toxic rate is discounted.
_WILSON_Z_SCORE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the `lexicon` (term to strength), the `trees` and their `calibration`.

    If the training data lacks either class, no trees are fitted and every text scores `base_rate`:
    the fraction of toxic examples, or 0 if there were no examples.
    """

    base_rate: float
    lexicon: Mapping[str, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that `text` as a whole is toxic.

        Only `text` is used, and null is treated as empty. Rows are scored independently, without a
        shuffle. An existing `score` column is replaced; all other columns are preserved.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        prepare_workers(docs.sparkSession)
        features = array_to_vector(_build_feature_column([self.lexicon], F.lit(0)))
        featurized = docs.drop("score").select(
            F.struct("*").alias("row"), features.alias("features")
        )
        scored = self.calibration.transform(
            _with_uncalibrated_score(self.trees, featurized)
        )
        return scored.select("row.*", "score")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with the input columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("document")))
        return scored.filter(F.col("score") < threshold).select("document.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    trees: int = 20,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Samples at most `max_examples` labelled ids by hash and limits the lexicon to `max_terms` terms.
    Null ids and null labels are skipped. Conflicting labels resolve to 1, and duplicate ids resolve
    to the lexicographically smallest text. Other columns are ignored.
    """
    with workspace(prepare_workers(docs.sparkSession)):
        examples = materialize(_build_training_examples(docs, labels, max_examples))
        fold_counts = np.zeros((NUM_FOLDS, 2), int)
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            fold_counts[fold, label] = count
        base_rate = float(fold_counts[:, 1].sum() / max(1, fold_counts.sum()))
        if not 0 < base_rate < 1:
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, lexicon = _fit_lexicons(
            examples, fold_counts, base_rate, max_terms
        )
        featurized = materialize(
            examples.select(
                "fold",
                "label",
                _build_feature_column(out_of_fold_lexicons, F.col("fold")).alias(
                    "values"
                ),
            )
        )
        featurized = featurized.coalesce(
            get_partition_count(int(fold_counts.sum()), _EXAMPLES_PER_TREE_TASK)
        )
        featurized = featurized.withColumn("features", array_to_vector("values"))
        can_hold_out_fold = bool(
            np.delete(fold_counts, _CALIBRATION_FOLD, axis=0).sum(axis=0).all()
        )
        is_holdout = (F.col("fold") == _CALIBRATION_FOLD) & F.lit(can_hold_out_fold)
        gbt_model = _build_gbt_classifier(trees, int(fold_counts.sum())).fit(
            featurized.filter(~is_holdout)
        )
        calibration = _fit_calibration(
            _with_uncalibrated_score(gbt_model, featurized.filter(is_holdout))
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text`, `label` and `fold`, dropping near-duplicates that would inflate term strengths."""

    @F.arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        """Return each text's minimum word 8-gram hash, which near-duplicates are likely to share."""
        words = Words(texts)
        hashes = hash_windows(words.hashes(), 8)[window_starts(words.counts, 8)].view(
            np.int64
        )
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes, lengths_to_row_indices(np.maximum(words.counts - 7, 0)), hashes
        )
        return pa.array(min_hashes, mask=words.counts < 8)

    label = F.col("toxic").cast("int")
    valid_labels, label_count = materialize_counted(
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sampled_labels = sample_by_hash(
        valid_labels, 2 * max_examples / max(label_count, 1), "doc_id"
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        docs.select("doc_id", sanitize_utf8("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("family", F.coalesce(compute_minhash("text"), F.xxhash64("text")))
        .groupBy("family", "label")
        .agg(F.min_by("text", "doc_id").alias("text"))
        .select("text", "label", hash_bucket(NUM_FOLDS, "family").alias("fold"))
    )


def _fit_lexicons(
    examples: DataFrame, fold_counts: np.ndarray, base_rate: float, max_terms: int
) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    bucket = hash_bucket(
        get_partition_count(
            int(fold_counts.sum()), NUM_FOLDS * _EXAMPLES_PER_PARTITION
        ),
        "text",
    )
    term_counts = (
        examples.withColumn("part", bucket)
        .groupBy("fold", "part")
        .applyInArrow(_count_terms, "term string, fold long, toxic long, uses long")
    )

    def out_of_fold_strength(fold: int) -> Column:
        toxic_count, total_count = (
            F.sum(F.when(F.col("fold") != fold, F.col(name)))
            for name in ("toxic", "uses")
        )
        return (_wilson_lower_bound(toxic_count, total_count) - base_rate) / (
            1 - base_rate
        )

    min_strength = min(TIER_THRESHOLDS.values())
    top_terms = (
        term_counts.groupBy("term")
        .agg(
            F.array(*map(out_of_fold_strength, range(NUM_FOLDS + 1))).alias("strengths")
        )
        .filter(F.array_max("strengths") >= min_strength)
        .orderBy(F.col("strengths")[NUM_FOLDS].desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        {
            term: strengths[fold]
            for term, strengths in top_terms
            if (strengths[fold] or 0) >= min_strength
        }
        for fold in range(NUM_FOLDS + 1)
    ]


def _count_terms(examples: pa.Table) -> pa.Table:
    """Count each term's occurrences in one fold, in total (`uses`) and in toxic texts (`toxic`).

    Within a text, a word is counted once and a stem once per distinct word that contains it.
    """
    batch = TokenizedBatch(examples["text"])
    labels = examples["label"].to_numpy()
    text_ids, spelling_ids = distinct_pairs(
        lengths_to_row_indices(batch.words.counts), batch.spelling
    )
    tables = []
    for terms in batch.terms():
        encoded = terms.dictionary_encode(null_encoding="encode")
        term_ids = encoded.indices.to_numpy()[spelling_ids]
        num_terms = len(encoded.dictionary)
        counts = {
            "term": encoded.dictionary,
            "fold": pa.repeat(examples["fold"][0], num_terms),
            "toxic": np.bincount(term_ids[labels[text_ids] == 1], minlength=num_terms),
            "uses": np.bincount(term_ids, minlength=num_terms),
        }
        tables.append(pa.table(counts).drop_null())
    return pa.concat_tables(tables)


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval for `positives / total`."""
    margin = _WILSON_Z_SCORE * F.sqrt(
        positives * (total - positives) / total + _WILSON_Z_SCORE**2 / 4
    )
    return (positives + _WILSON_Z_SCORE**2 / 2 - margin) / (total + _WILSON_Z_SCORE**2)


def _build_feature_column(
    lexicons: Sequence[Mapping[str, float]], lexicon_index: Column
) -> Column:
    """Build the feature array for `text`, using the lexicon at each row's `lexicon_index`."""
    num_features = len(extract_dense_features(pa.array([""]), {}))

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        values = np.zeros((len(texts), num_features))
        for index, lexicon in enumerate(lexicons):
            mask = lexicon_indices.to_numpy() == index
            features = extract_dense_features(texts.filter(mask), lexicon)
            values[mask] = np.column_stack(list(features.values()))
        return to_list_array(values.ravel(), np.arange(len(texts) + 1) * num_features)

    return featurize(sanitize_utf8("text"), lexicon_index)


def _build_gbt_classifier(trees: int, examples: int) -> GBTClassifier:
    """Build the classifier. `minInfoGain` prevents overfitting to toxic texts with no lexicon hits."""
    return GBTClassifier(
        maxIter=trees,
        stepSize=0.2,
        maxDepth=3,
        maxBins=128,
        minInstancesPerNode=min(
            _MIN_EXAMPLES_PER_LEAF,
            get_partition_count(examples, _MIN_EXAMPLES_PER_LEAF),
        ),
        minInfoGain=_MIN_SPLIT_GAIN / max(examples, _MIN_EXAMPLES_PER_LEAF),
        checkpointInterval=-1,
        seed=1,
    )


def _with_uncalibrated_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("vote", vector_to_array("probability")[1])


def _fit_calibration(predictions: DataFrame) -> IsotonicRegressionModel:
    """Regress labels on uncalibrated scores. Points on y = x act as a prior where data is sparse."""
    prior = predictions.sparkSession.range(0, 11, 1, 1).select(
        F.col("id") / 10, F.col("id") / 10
    )
    points = predictions.select("vote", "label").union(prior)
    return IsotonicRegression(featuresCol="vote", predictionCol="score").fit(points)

"""Language identification using sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample using follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al.,
2013). In each epoch, every shard trains from the same shared state and the resulting states are
averaged. Scores are calibrated into probabilities by temperature scaling on a held-out set.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.arrays import to_list_array, to_matrix, to_struct_array, row_sums
from musterbook.llm.char_ngrams import NUM_FEATURES, count_ngrams, tf_idf
from musterbook.llm.runtime import (
    hash_bucket,
    get_partition_count,
    prepare_workers,
    sanitize_utf8,
    sample_by_hash,
    with_struct_fields,
    workspace,
)
from musterbook.operators.ranking import top_n_per_group
from musterbook.scratch import materialize_counted

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 3000
# The training state is broadcast and takes 2 MB per language.
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.5

_EXAMPLES_PER_SHARD = 2000
_CALIBRATION_STRIDE = 10
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. The optimiser tracks `z` and `n` per feature and language."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return weights minimising the regularised cumulative loss; exactly 0 if `|z| <= l1`."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place with a single training example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        error = np.exp(_log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.rate
        state[:, features] = z + gradient - sigma * weights, updated_n


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one weight per feature and language, regardless of training set size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language of the full `text` (`lang_pred`) and its probability (`score`).

        Null texts and texts without letters get `und` with a score of 0, as do all texts if the
        model has no languages. Ties are broken alphabetically. Rows are scored independently,
        without a shuffle. Existing `lang_pred` and `score` columns are overwritten and all other
        columns are preserved.
        """
        return with_struct_fields(
            docs, self._prediction(docs.sparkSession), ["lang_pred", "score"]
        )

    def drop_unidentified(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Filter to rows whose text contains a letter and scores at least `min_confidence`.

        If the model has no languages, every text that contains a letter passes.
        """
        prediction = self._prediction(docs.sparkSession)
        is_confident = prediction["score"] >= (min_confidence if self.languages else 0)
        return docs.filter(prediction["has_letter"] & is_confident)

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated per-language logits and whether it contains a letter."""
        scores = [np.zeros((0, len(self.languages)))]
        has_letter = [np.zeros(0, bool)]
        for counts in count_ngrams(texts):
            features, values, offsets = tf_idf(counts, self.idf)
            scores.append(
                row_sums(self.weights.take(features, axis=0) * values[:, None], offsets)
            )
            has_letter.append(np.diff(offsets) > 0)
        return np.concatenate(scores), np.concatenate(has_letter)

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_model = prepare_workers(spark).sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, has_letter boolean")
        def predict(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            logits, has_letter = model.logits(texts)
            probs = (
                np.exp(_log_softmax(logits / model.temperature)) * has_letter[:, None]
            )
            probs = np.column_stack([np.zeros(len(texts)), probs])
            predictions = pa.array([UNDETERMINED, *model.languages]).take(
                probs.argmax(axis=1)
            )
            return to_struct_array(
                lang_pred=predictions, score=probs.max(axis=1), has_letter=has_letter
            )

        return predict(sanitize_utf8("text"))


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, skipping rows with a null `lang` or no letters.

    The weights are trained on at most `examples_per_language` documents per language, sampled by
    a hash of `doc_id` and `text`. Exact duplicates are removed from the sample. Other columns are
    ignored.
    """
    labelled_df = docs.select("doc_id", sanitize_utf8("text"), "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    if not lang_counts:
        return LanguageModel(
            (),
            np.ones(NUM_FEATURES, np.float32),
            np.zeros((NUM_FEATURES, 0), np.float32),
        )

    with workspace(prepare_workers(docs.sparkSession)):
        idf = _compute_idf(labelled_df, sum(lang_counts.values()))
        sample_df, sample_size = materialize_counted(
            _sample_per_language(labelled_df, lang_counts, examples_per_language)
        )
        is_holdout = F.col("place") % _CALIBRATION_STRIDE == 0
        shard = hash_bucket(
            get_partition_count(sample_size, _EXAMPLES_PER_SHARD), "text"
        )
        train_df = sample_df.filter(~is_holdout).withColumn("shard", shard)
        state = np.zeros((2, NUM_FEATURES, len(lang_counts)), np.float32)
        for _ in range(ftrl.epochs):
            state = _train_epoch(
                train_df,
                get_partition_count(sample_size, _EXAMPLES_PER_SHARD),
                idf,
                state,
                ftrl,
            )
        model = LanguageModel(tuple(lang_counts), idf, ftrl.weights(*state))
        return replace(
            model, temperature=_fit_temperature(model, sample_df.filter(is_holdout))
        )


def _compute_idf(docs: DataFrame, total: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for counts in count_ngrams(batch["text"]):
                np.add.at(frequencies, counts.features, 1)
        feature_ids = np.flatnonzero(frequencies)
        yield pa.record_batch(
            {"feature": feature_ids, "documents": frequencies[feature_ids]}
        )

    doc_counts = (
        docs.select("text")
        .mapInArrow(count_doc_frequencies, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[doc_counts["feature"].to_numpy()] = doc_counts["documents"].to_numpy()
    return (1 + np.log((1 + total) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Return a deduplicated, stratified sample of at most `max_examples` rows per language.

    The columns are `text`, `label` (language index), `lot` (pseudorandom sort key) and `place`
    (rank within the language).
    """
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
    fractions = F.lit([max_examples / count for count in lang_counts.values()])
    sample_df = (
        sample_by_hash(
            labelled_df, F.get(fractions, label.cast("int")), "doc_id", "text"
        )
        .select(
            "text",
            label.alias("label"),
            F.xxhash64(F.lit("order"), "text").alias("lot"),
        )
        .distinct()
    )
    return top_n_per_group(sample_df, ["label"], ["lot"], max_examples)


def _train_epoch(
    train_df: DataFrame,
    num_shards: int,
    idf: np.ndarray,
    state: np.ndarray,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Train each shard for one epoch starting from `state` and return the averaged state."""
    broadcast_params = train_df.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        idf, initial_state = broadcast_params.value
        shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
        local_state = initial_state.copy()
        labels = iter(shard["label"].to_pylist())
        for counts in count_ngrams(shard["text"]):
            features, values, offsets = tf_idf(counts, idf)
            for start, end in zip(offsets, offsets[1:]):
                ftrl.learn(
                    local_state, features[start:end], values[start:end], next(labels)
                )
        deltas = (local_state - initial_state).ravel()
        changed_indices = np.flatnonzero(deltas)
        return pa.table({"cell": changed_indices, "change": deltas[changed_indices]})

    summed_deltas = (
        train_df.groupBy("shard")
        .applyInArrow(train_shard, "cell long, change float")
        .groupBy("cell")
        .agg(F.sum("change").alias("change"))
        .toArrow()
    )
    broadcast_params.unpersist()
    state = state.copy()
    state.ravel()[summed_deltas["cell"].to_numpy()] += (
        summed_deltas["change"].to_numpy() / num_shards
    )
    return state


def _fit_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Return the temperature that minimises log loss, or 1 if `holdout_df` is empty.

    Label smoothing equivalent to one example prevents a perfectly classified sample from driving
    the temperature to 0.
    """
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        logits, _ = broadcast_model.value.logits(texts)
        return to_list_array(
            logits.ravel(), np.arange(len(texts) + 1) * logits.shape[1]
        )

    scored = holdout_df.select(
        "label", compute_logits("text").alias("logits")
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = to_matrix(scored["logits"])
    label_smoothing = 1 / (len(scored) + 2)
    targets = np.eye(logits.shape[1])[scored["label"].to_numpy()]
    targets = targets * (1 - label_smoothing) + label_smoothing / logits.shape[1]
    return float(
        max(_TEMPERATURES, key=lambda t: (targets * _log_softmax(logits / t)).sum())
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)

"""Language identification by a sparse, calibrated logistic regression on character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.documents import unwrap_documents
from tillhouse.llm.ftrl import Ftrl, log_softmax
from tillhouse.llm.ngrams import NUM_FEATURES, TfIdf
from tillhouse.llm.tasks import BATCH_BYTES, map_batches, map_groups, apply_text_udf
from tillhouse.session import MaterializedSteps

UNDETERMINED = "und"

# The model uses 1 MB per language, or twice that during training.
MAX_LANGUAGES = 256

_SHARD_EXAMPLES = 1000
_SHARD_BYTES = 32 * 1024 * 1024
_MINIBATCH_SIZE = 16
_CALIBRATION_FRACTION = 0.2
# Languages with fewer examples need them all for training, so none are held out.
_MIN_CALIBRATION_EXAMPLES = 20
_TEMPERATURES = np.geomspace(1 / 32, 32, 241)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    tf_idf: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of uncalibrated logits per text and a mask of texts containing a letter."""
        features, values = self.tf_idf.vectors(texts)
        logits = [
            features.totals(row[features.values] * values, float)
            for row in self.weights
        ]
        return np.transpose(logits), features.lengths > 0

    def predict(self, texts: RaggedArray) -> pa.Array:
        labels = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            logits, has_letters = self.logits(texts)
            probs = np.exp(log_softmax(logits[has_letters] / self.temperature))
            labels[has_letters], scores[has_letters] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predicted_langs = np.array([*self.languages, UNDETERMINED], object)[labels]
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = 2500,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on rows with non-null ``text`` and ``lang``, ignoring other columns.

    Document frequencies are computed over all labelled rows. The classifier is fitted on a
    deduplicated, hash-based sample of full texts, stratified to target ``examples_per_language``
    rows per language. Each epoch trains on shards of the sample in parallel and averages their
    optimiser states. 20% of the sample is held out for temperature calibration.

    If there are no labelled rows, the model has no languages and always predicts ``und``.
    """
    labelled_df = docs.select("text", "lang").dropna()
    counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    tf_idf = TfIdf.fit(labelled_df)
    state = ftrl.initial_state(NUM_FEATURES, len(counts))
    if not counts:
        return LanguageModel((), tf_idf, ftrl.weights(state).T)

    with MaterializedSteps() as steps:
        sample_df = steps.store(
            _sample_examples(labelled_df, counts, examples_per_language)
        )
        shard_estimates = (
            count("*") / _SHARD_EXAMPLES,
            F.sum(octet_length("text")) / _SHARD_BYTES,
        )
        shard = pmod(
            "draw", lit(sample_df.agg(ceil(greatest(*shard_estimates))).first()[0] or 1)
        )
        train_df = sample_df.where(~col("kept_back")).withColumn("shard", shard)
        for _ in range(epochs):
            state = _train_epoch(train_df, tf_idf, ftrl, state)
        model = LanguageModel(tuple(counts), tf_idf, ftrl.weights(state).T.copy())
        return replace(
            model, temperature=_fit_temperature(sample_df.where("kept_back"), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and its probability as ``score``.

    Null texts and texts without letters get ``und`` with a score of 0. Ties are broken by language
    sort order. Existing ``lang_pred`` and ``score`` columns are overwritten; no other column is
    read or changed. Duplicate rows get the same prediction, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double>"
    prediction = apply_text_udf(
        docs, lambda texts: broadcast_model.value.predict(texts), return_type
    )
    df = docs.select(struct("*").alias("doc"), prediction.alias("found"))
    return unwrap_documents(
        df, lang_pred=col("found.lang_pred"), score=col("found.score")
    )


def _sample_examples(
    labelled_df: DataFrame, counts: dict[str, int], examples_per_language: int
) -> DataFrame:
    label = array_position(lit(list(counts)), col("lang")).cast("int") - 1
    df = labelled_df.select(
        col("text").cast("binary"), label.alias("label"), xxhash64("text").alias("draw")
    )
    lang_count = lit(list(counts.values()))[col("label")]
    rate = least(lit(1.0), examples_per_language / lang_count)
    scaled_hash = col("draw") / 2.0**64 + 0.5
    is_holdout = (lang_count >= _MIN_CALIBRATION_EXAMPLES) & (
        scaled_hash < _CALIBRATION_FRACTION * rate
    )
    return df.where(scaled_hash <= rate).distinct().withColumn("kept_back", is_holdout)


def _labelled_batches(
    texts: pa.Array, labels: pa.Array
) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    labels = labels.to_numpy()
    for batch in RaggedArray.of_binary(texts).batches(BATCH_BYTES, _MINIBATCH_SIZE):
        yield batch, labels[: len(batch)]
        labels = labels[len(batch) :]


def _train_epoch(
    train_df: DataFrame, tf_idf: TfIdf, ftrl: Ftrl, state: np.ndarray
) -> np.ndarray:
    """Train for one epoch, averaging each state entry over the shards that updated it."""
    broadcast_state = train_df.sparkSession.sparkContext.broadcast((tf_idf, state))

    def train_shard(shard: pa.Table) -> Iterator[tuple]:
        tf_idf, old_state = broadcast_state.value
        new_state = old_state.copy()
        for texts, labels in _labelled_batches(
            shard["text"].combine_chunks(), shard["label"]
        ):
            features, values = tf_idf.vectors(texts)
            active_features, columns = np.unique(features.values, return_inverse=True)
            vectors = np.zeros((len(texts), len(active_features)), np.float32)
            vectors[features.owners(), columns] = values
            new_state[active_features] = ftrl.stepped(
                new_state[active_features], vectors, labels
            )
        yield np.flatnonzero(new_state != old_state), new_state[new_state != old_state]

    updates_df = map_groups(
        train_df, "shard", train_shard, "cell long, value float", ["draw", "label"]
    )
    flat_indices, values = updates_df.groupBy("cell").avg("value").toArrow().columns
    broadcast_state.unpersist()
    state = state.copy()
    state.flat[flat_indices.to_numpy()] = values.to_numpy()
    return state


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the softmax temperature that minimises log loss on the holdout set.

    As in Platt scaling, labels are smoothed according to the number of examples. Otherwise, a
    model with perfect holdout accuracy would become overconfident.
    """
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(model)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sums = np.zeros((3, len(_TEMPERATURES)))
            for texts, labels in _labelled_batches(batch["text"], batch["label"]):
                loss = -log_softmax(
                    broadcast_model.value.logits(texts)[0]
                    / _TEMPERATURES[:, None, None]
                )
                sums[0] += len(texts)
                sums[1] += loss[:, np.arange(len(texts)), labels].sum(axis=1)
                sums[2] += loss.mean(axis=2).sum(axis=1)
            yield _TEMPERATURES, *sums

    schema = "temperature double, count double, labelled double, uniform double"
    smoothing = 1 / (F.sum("count") + 2)
    best = (
        map_batches(holdout_df, compute_losses, schema)
        .groupBy("temperature")
        .agg(
            ((1 - smoothing) * F.sum("labelled") + smoothing * F.sum("uniform")).alias(
                "loss"
            )
        )
        .orderBy("loss", "temperature")
        .first()
    )
    return best.temperature if best else 1.0

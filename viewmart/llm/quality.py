"""Select high-quality documents by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted: one on the *target* set of documents labelled high quality, and one on
the *raw* corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the
log weights and taking the top k keys gives a weighted sample of k documents without replacement.
"""

from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from viewmart.llm.arrays import hash_to_buckets, mix64, find_runs
from viewmart.llm.counting import count_features, sample_labels
from viewmart.llm.texts import (
    Texts,
    Tokens,
    select_id_and_text,
    is_space,
    row_key,
    iter_text_slices,
)
from viewmart.operators.ordering import with_row_index
from viewmart.workspace import materialize

BUCKET_BITS = 14
# Log weights of longer texts are normalized to this number of features, so that document length alone does not
# bias the selection.
PASSAGE_FEATURES = 384
# Maximum number of labelled documents used to fit the target model and choose the sample size.
MAX_LABELS = 100_000

# Byte mapping for word shapes: lowercase and non-ASCII to "a", uppercase to "A", digits to "0", the rest unchanged.
_WORD_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_WORD_SHAPE_TABLE[ord("a") : ord("z") + 1] = _WORD_SHAPE_TABLE[128:] = ord("a")
_WORD_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_WORD_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents that resemble those with a ``quality`` of 1 in ``labels``.

    The target model is fitted on the positives among at most ``max_labels`` labelled documents, and the raw model
    on all documents. By default, ``k`` is chosen to best separate positive from negative labels; if either class
    is missing, all documents are selected.

    Returns one row per input row: ``doc_id``, ``log_weight``, the Gumbel-perturbed ``key`` and a ``kept`` flag.
    Texts that are null or have no words get a log weight of 0. Rows with the same id and text share a key, and ties
    with the k-th key are kept. The result is deterministic for a given seed.
    """
    _, scored, threshold = _gumbel_top_k(docs, labels, k, max_labels, seed)
    return scored.withColumn("kept", col("key") >= threshold)


def filter_quality_documents(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``resample_by_quality`` with all their columns, without shuffling any text."""
    log_weight, _, threshold = _gumbel_top_k(docs, labels, k, max_labels, seed)
    return docs.filter(log_weight + _gumbel_noise(seed) >= threshold)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw corpus probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @staticmethod
    def fit(docs: DataFrame, is_target: Column) -> "ImportanceModel":
        """Fit both models in one pass over ``docs``. The target is smoothed towards the raw model."""
        rows = docs.select("text", when(is_target, 1).otherwise(0).alias("label"))
        count_table = count_features(
            rows, lambda texts: _extract_features(texts)[0], 1 << BUCKET_BITS
        ).toArrow()
        counts = np.zeros((2, 1 << BUCKET_BITS))
        counts[
            count_table["label"].cast(pa.int64()).to_numpy(),
            count_table["bucket"].to_numpy(),
        ] = count_table["n"].to_numpy()
        raw = counts.sum(axis=0) + 1
        raw /= raw.sum()
        target = counts[1] + len(raw) * raw
        return ImportanceModel(np.log(target / target.sum() / raw))

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        """Return the log importance weight of each text."""
        weights = np.zeros(len(texts))
        for batch in iter_text_slices(texts):
            buckets, rows = _extract_features(texts[batch])
            n_texts = batch.stop - batch.start
            length_norm = (
                np.bincount(rows, minlength=n_texts) / PASSAGE_FEATURES
            ).clip(min=1)
            weights[batch] = (
                np.bincount(rows, self.log_ratios[buckets], n_texts) / length_norm
            )
        return weights

    def log_weight(self, spark: SparkSession, text: Column) -> Column:
        """Broadcast the model and apply ``log_weights`` to ``text`` as an Arrow UDF."""
        model = spark.sparkContext.broadcast(self)
        return arrow_udf(
            lambda texts: pa.array(model.value.log_weights(texts)), "double"
        )(text.cast("string"))


def _gumbel_top_k(
    docs: DataFrame, labels: DataFrame, k: int | None, max_labels: int, seed: int
) -> tuple[Column, DataFrame, float]:
    """Return the log weight expression, a DataFrame of per-row log weights and keys, and the k-th largest key."""
    label_sample = sample_labels(labels, "quality", max_labels)
    model = ImportanceModel.fit(
        select_id_and_text(docs).join(label_sample, "doc_id", "left"), col("label") == 1
    )
    log_weight = model.log_weight(docs.sparkSession, col("text"))
    weighted = select_id_and_text(
        docs, log_weight.alias("log_weight"), _gumbel_noise(seed).alias("noise")
    )
    scored = materialize(
        weighted.select(
            "doc_id", "log_weight", (col("log_weight") + col("noise")).alias("key")
        )
    )
    if k is None:
        k = scored.filter(
            col("key") > _find_best_threshold(scored, label_sample)
        ).count()
    ranked = with_row_index(scored.select("key"), [desc("key")])
    [(threshold,)] = ranked.filter(col("position") < k).agg(F.min("key")).collect()
    return log_weight, scored, inf if threshold is None else threshold


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(row_key(), lit(seed)), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _find_best_threshold(scored: DataFrame, label_sample: DataFrame) -> float:
    """Return the lowest midpoint between adjacent keys that minimizes misclassified labels, or -inf to keep all."""
    labelled = (
        scored.join(label_sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("key").alias("key"))
    )
    table = labelled.toArrow().sort_by("key")
    keys = table["key"].to_numpy()
    is_positive = table["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return -inf
    splits, _ = find_runs(keys)
    error_deltas = np.cumsum(np.append(0, np.where(is_positive, 1, -1)))
    best_split = splits[error_deltas[splits].argmin()]
    return float(keys[best_split - 1] + keys[best_split]) / 2 if best_split else -inf


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of each unigram, bigram and word-shape bigram.

    A word identical to the previous one is replaced with a repeat sentinel shared by all words.
    """
    texts = Texts.of(column, before=b" ", after=b" ")
    starts, lengths = texts.spans(~is_space(texts.data))
    words, rows = texts.tokens(starts, lengths)
    first, next_to_last, last = (
        _WORD_SHAPE_TABLE[texts.data[pos]]
        for pos in (starts, starts + lengths - 2, starts + lengths - 1)
    )
    shapes = mix64(first << 16 | next_to_last << 8 | last)
    repeat_indices = (
        np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1])) + 1
    )
    words[repeat_indices], shapes[repeat_indices] = 1, 2
    features = Tokens.joined(
        [
            Tokens(words, rows),
            Tokens(words, rows).ngrams(2),
            Tokens(shapes, rows).ngrams(2),
        ]
    )
    return hash_to_buckets(features.hashes, BUCKET_BITS), features.rows

"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot product of
their vectors. An insult combined with the name of a group can therefore score higher than the two do separately.
Terms are words and their byte prefixes, which let the model generalize to other forms of a word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, struct, try_divide, when

from viewmart.llm.arrays import (
    hash_to_buckets,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_segment_ids,
)
from viewmart.llm.counting import count_features, sample_labels
from viewmart.llm.texts import (
    Texts,
    Tokens,
    sliding_uint64,
    select_id_and_text,
    is_alphanumeric,
    map_texts,
    split_batches,
)

BUCKET_BITS = 22
STEM_BYTES = (3, 4, 5, 6, 7, 8)
# Size limits for the training set and the vocabulary.
MAX_LABELS = 30_000
MAX_INFORMATIVE_TERMS = 1024
N_COMMON_TERMS = 16

# A term is informative if its G statistic against the label exceeds this critical value (p = 0.001).
_MIN_G_STATISTIC = 10.83
_STEPS, _STEP_SIZE = 300, 0.05
_WEIGHT_DECAY, _FACTOR_DECAY = 0.05, 10.0


class DocumentTermMatrix(NamedTuple):
    """A sparse matrix in COO format with ``count`` rows, one per text, and one column per term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    count: int


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine with a ``bias``, per-term ``weights`` and latent ``factors`` of shape (rank, terms)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @staticmethod
    def fit(
        features: DocumentTermMatrix, labels: np.ndarray, n_terms: int, rank: int
    ) -> "FactorizationMachine":
        """Minimize the L2-regularized logistic loss with Adam, then adjust the bias to a balanced class prior.

        The penalty on a term's weight grows with the smaller of its two per-class document frequencies. Otherwise
        common words would act as a proxy for the bias, and enough of them would outweigh an insult.
        """
        parameters = np.append(
            np.zeros(1 + n_terms),
            np.random.default_rng(0).normal(0, 0.05, rank * n_terms),
        )
        min_class_freq = np.minimum(
            *(
                np.bincount(features.terms, labels[features.rows] == y, n_terms)
                for y in (0, 1)
            )
        )
        decay = np.concatenate(
            [
                [0.01],
                _WEIGHT_DECAY + min_class_freq / 10,
                np.full(rank * n_terms, _FACTOR_DECAY),
            ]
        )
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)

        def build_model() -> FactorizationMachine:
            [bias], weights, factors = np.split(parameters, [1, 1 + n_terms])
            return FactorizationMachine(bias, weights, factors.reshape(rank, n_terms))

        for step in range(1, _STEPS + 1):
            gradient = build_model()._gradient(features, labels) + decay * parameters
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient**2 - moment2)
            parameters -= (
                _STEP_SIZE
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
            )
        parameters[0] += np.log((len(labels) - labels.sum() + 1) / (labels.sum() + 1))
        return build_model()

    def probabilities(self, features: DocumentTermMatrix) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        return self._forward(features)[0]

    def _forward(
        self, features: DocumentTermMatrix
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and each text's latent vector sum, whose square holds all pairwise interactions."""
        rows, terms, values, n_docs = features
        factor_sums = [
            np.bincount(rows, factor[terms] * values, n_docs) for factor in self.factors
        ]
        per_term = (
            self.weights[terms] * values
            - (self.factors**2).sum(axis=0)[terms] * values**2 / 2
        )
        logits = (
            self.bias
            + np.bincount(rows, per_term, n_docs)
            + sum(total**2 for total in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def _gradient(self, features: DocumentTermMatrix, labels: np.ndarray) -> np.ndarray:
        rows, terms, values, _ = features
        probabilities, factor_sums = self._forward(features)
        errors = probabilities - labels
        n_terms = len(self.weights)
        weighted_errors = errors[rows] * values
        self_interaction = np.bincount(terms, weighted_errors * values, n_terms)
        factor_gradients = [
            np.bincount(terms, weighted_errors * total[rows], n_terms)
            - factor * self_interaction
            for factor, total in zip(self.factors, factor_sums, strict=True)
        ]
        return np.concatenate(
            [
                [errors.sum()],
                np.bincount(terms, weighted_errors, n_terms),
                *factor_gradients,
            ]
        )


@dataclass(frozen=True)
class Vocabulary:
    """The hash ``buckets`` of the terms used as model features."""

    buckets: np.ndarray

    def examples(self, texts: pa.Array) -> DocumentTermMatrix:
        """Vectorize texts as term counts, capped at 3 and rescaled to a maximum of 2.

        Counts are not normalized by text length, so a few toxic words are not diluted in a long text.
        """
        buckets, rows = _extract_terms(texts)
        terms = self._numbers[buckets]
        packed_keys, counts = np.unique(
            rows[terms >= 0] << 16 | terms[terms >= 0], return_counts=True
        )
        return DocumentTermMatrix(
            packed_keys >> 16,
            packed_keys & 0xFFFF,
            np.minimum(counts, 3) / 1.5,
            len(texts),
        )

    @cached_property
    def _numbers(self) -> np.ndarray:
        term_ids = np.full(1 << BUCKET_BITS, -1, np.int16)
        term_ids[self.buckets] = np.arange(len(self.buckets))
        return term_ids


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the vocabulary that defines its features."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    @staticmethod
    def fit(
        docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, rank: int = 4
    ) -> "ToxicityModel":
        """Train a model to predict ``labels.toxic`` from the full text of at most ``max_labels`` labelled documents.

        Feature selection and vectorization run in Spark; only the sparse matrix is collected to the driver. Null
        labels are ignored, and rows are deduplicated by id. A ``rank`` of 0 gives a linear model.
        """
        labelled = select_id_and_text(docs).join(
            sample_labels(labels, "toxic", max_labels), "doc_id"
        )
        vocabulary = _select_vocabulary(labelled)
        table = _vectorize_documents(labelled, vocabulary).toArrow().sort_by("doc_id")
        (terms, lengths), (values, _) = flatten_lists(table["terms"]), flatten_lists(
            table["values"]
        )
        features = DocumentTermMatrix(
            lengths_to_segment_ids(lengths), terms, values, len(table)
        )
        model = FactorizationMachine.fit(
            features, table["label"].to_numpy(), len(vocabulary.buckets), rank
        )
        return ToxicityModel(vocabulary, model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the toxicity probability of its full text.

        A null or empty text is scored from the bias alone. A model fitted without labels scores 0.5.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> dict:
            return {
                "score": model.value.machine.probabilities(
                    model.value.vocabulary.examples(texts)
                )
            }

        return map_texts(docs, score_batch, "score double")


def _extract_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of each alphanumeric token and its stems, lowercasing ASCII letters."""
    texts = Texts.of(column, after=b" ").lower()
    starts, lengths = texts.spans(is_alphanumeric(texts.data))
    words = texts.tokens(starts, lengths)
    prefixes = sliding_uint64(texts.data)[starts]
    parts = [words]
    for size in STEM_BYTES:
        [eligible] = np.nonzero(lengths >= size)
        parts.append(
            Tokens(mix64(prefixes[eligible] << 64 - 8 * size), words.rows[eligible])
        )
    terms = Tokens.joined(parts)
    return hash_to_buckets(terms.hashes, BUCKET_BITS), terms.rows


def _distinct_terms_per_text(column: pa.Array) -> np.ndarray:
    buckets, rows = _extract_terms(column)
    packed_keys = np.sort(rows << BUCKET_BITS | buckets)
    return packed_keys[np.diff(packed_keys, prepend=-1) > 0] & (1 << BUCKET_BITS) - 1


def _select_vocabulary(labelled: DataFrame) -> Vocabulary:
    """Select the most informative terms by G-test, plus the most frequent, which may only matter in interactions."""
    n_docs = {0: 0, 1: 0} | dict(labelled.groupBy("label").count().collect())
    counts = count_features(labelled, _distinct_terms_per_text, 1 << BUCKET_BITS)
    n_toxic = F.sum(when(col("label") == "1", col("n")).otherwise(0))
    terms = counts.groupBy("bucket").agg(
        n_toxic.alias("toxic"), (F.sum("n") - n_toxic).alias("clean")
    )

    with_term = _log_likelihood(col("toxic"), col("clean"))
    without_term = _log_likelihood(n_docs[1] - col("toxic"), n_docs[0] - col("clean"))
    g_stat = 2 * (
        with_term + without_term - _log_likelihood(lit(n_docs[1]), lit(n_docs[0]))
    )
    informative = (
        terms.filter(g_stat > _MIN_G_STATISTIC)
        .orderBy(g_stat.desc(), "bucket")
        .limit(MAX_INFORMATIVE_TERMS)
    )
    common = terms.orderBy((col("toxic") + col("clean")).desc(), "bucket").limit(
        N_COMMON_TERMS
    )
    return Vocabulary(
        np.unique(informative.union(common).toArrow()["bucket"].to_numpy())
    )


def _log_likelihood(*counts: Column) -> Column:
    """Compute the log-likelihood of the label counts under their empirical distribution."""
    return sum(
        when(count > 0, count * log(try_divide(count, sum(counts)))).otherwise(0)
        for count in counts
    )


def _vectorize_documents(labelled: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per ``doc_id`` with its ``label`` and sparse feature vector (``terms`` and ``values``)."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, terms, values, n_docs = vocabulary.examples(batch["text"])
            lengths = np.bincount(rows, minlength=n_docs)
            features = {
                "terms": to_list_array(terms, lengths),
                "values": to_list_array(values, lengths),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **features}
            )

    vectors = labelled.mapInArrow(
        vectorize_batches,
        "doc_id long, label int, terms array<long>, values array<double>",
    )
    deduplicated = vectors.groupBy("doc_id", "label").agg(
        F.max(struct("terms", "values")).alias("found")
    )
    return deduplicated.select("doc_id", "label", "found.*")

"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewmart.llm.arrays import lengths_to_offsets
from viewmart.llm.counting import count_features
from viewmart.llm.texts import map_texts, to_python_strings

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 16
# Limits the size of the model, which is collected to the driver and broadcast: 256 KiB per language.
MAX_LANGUAGES = 512

_SMOOTHING = 0.1
_SPACE = ord(" ")
# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model with a log prior per language and a language-by-bucket matrix of log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @staticmethod
    def fit(docs: DataFrame) -> "LanguageClassifier":
        """Train on the full ``text`` of every row with a non-null ``lang``. Duplicate rows count each time."""
        labeled_df = docs.select(
            col("lang").cast("string").alias("label"), "text"
        ).filter("label IS NOT NULL")
        doc_counts = dict(
            sorted(labeled_df.groupBy("label").count().take(MAX_LANGUAGES + 1))
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

        feature_counts = count_features(
            labeled_df,
            lambda texts: _hash_ngrams(_normalize_code_points(texts)[0]).ravel(),
            1 << BUCKET_BITS,
        ).toArrow()
        counts = np.zeros((len(doc_counts), 1 << BUCKET_BITS))
        language_indices = pc.index_in(
            feature_counts["label"], pa.array(doc_counts.keys(), pa.string())
        ).to_numpy()
        counts[language_indices, feature_counts["bucket"].to_numpy()] = feature_counts[
            "n"
        ].to_numpy()

        # Ignore bucket 0 (n-grams with no letters) and buckets unseen in training, as neither is informative.
        is_informative = counts.any(axis=0)
        is_informative[0] = False
        smoothed = counts[:, is_informative] + _SMOOTHING
        log_probabilities = np.zeros(counts.shape, np.float32)
        log_probabilities[:, is_informative] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return LanguageClassifier(
            list(doc_counts), np.log(list(doc_counts.values())), log_probabilities
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language (``lang_pred``) and posterior probability (``score``).

        Texts that are null or contain no letters get ``und`` with a score of 0, as does every text if the model
        has no languages. Ties go to the language that sorts first by code point.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs,
            lambda texts: broadcast_model.value._classify(texts),
            "lang_pred string, score double",
        )

    def _classify(self, texts: pa.Array) -> dict:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            code_points, starts = _normalize_code_points(texts)
            buckets = _hash_ngrams(code_points)
            has_letter = np.logical_or.reduceat(code_points != _SPACE, starts)
            position_log_probs = (
                log_probs.take(buckets).sum(axis=0)
                for log_probs in self.log_probabilities
            )
            log_likelihoods = [
                np.add.reduceat(log_probs, starts, dtype=float)
                for log_probs in position_log_probs
            ]
            log_joint = (np.column_stack(log_likelihoods) + self.log_priors)[has_letter]
            label_indices[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": labels.take(label_indices), "score": scores}


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters), np.uint32
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points and each text's start offset. Space padding stops n-grams spanning texts."""
    padding = " " * (LONGEST_NGRAM - 1)
    padded = [f"{padding}{text}{padding}" for text in to_python_strings(texts)]
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    return (
        _build_case_fold_table().take(code_points),
        lengths_to_offsets(np.fromiter(map(len, padded), np.int64))[:-1],
    )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket at each position, one row per n-gram length. N-grams with no letters get bucket 0."""
    n_positions = len(code_points) - LONGEST_NGRAM + 1
    buckets = np.empty((LONGEST_NGRAM, n_positions), np.int64)
    hashes = np.zeros(n_positions, np.uint32)
    has_letter = np.zeros(n_positions, bool)
    for offset, row in enumerate(buckets):
        hashes ^= hashes >> 15
        hashes += code_points[offset : offset + n_positions]
        hashes *= _HASH_MULTIPLIER
        has_letter |= code_points[offset : offset + n_positions] != _SPACE
        row[:] = (hashes >> 32 - BUCKET_BITS) * has_letter
    return buckets

"""Word shingle sets and their pairwise Jaccard distances."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from viewmart.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from viewmart.llm.texts import Tokens, tokenize_lowercase, iter_text_slices

_SHINGLES_PER_BATCH = 4096


class ShingleSets(NamedTuple):
    """Shingle sets stored as concatenated 64-bit ``hashes``, sorted within each set, and the set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: pa.Array | pa.ChunkedArray, n_words: int) -> "ShingleSets":
        """Build the set of ``n_words``-word shingles for each text, lowercasing ASCII letters.

        A text with fewer words yields a single shingle containing all of them. A text with no words yields none.
        """
        hashes = [np.empty(0, np.uint64)]
        sizes = [np.empty(0, np.int64)]
        for rows in iter_text_slices(texts):
            words = tokenize_lowercase(texts[rows])
            word_counts = np.bincount(words.rows, minlength=rows.stop - rows.start)
            pad_rows = lengths_to_segment_ids(
                np.where(word_counts > 0, np.maximum(n_words - word_counts, 0), 0)
            )
            pad_offsets = lengths_to_offsets(word_counts)[pad_rows + 1]
            padded = Tokens(
                np.insert(words.hashes, pad_offsets, 0),
                np.insert(words.rows, pad_offsets, pad_rows),
            )
            shingles = padded.ngrams(n_words).distinct()
            hashes.append(shingles.hashes)
            sizes.append(np.bincount(shingles.rows, minlength=len(word_counts)))
        return ShingleSets(np.concatenate(hashes), np.concatenate(sizes))

    def overlaps(self, other: "ShingleSets") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and ``other``."""
        codes, uniques = pd.factorize(np.concatenate([self.hashes, other.hashes]))
        self_codes, other_codes = np.split(codes, [len(self.hashes)])
        in_both = (np.bincount(self_codes, minlength=len(uniques)) > 0) & (
            np.bincount(other_codes, minlength=len(uniques)) > 0
        )
        columns = np.where(in_both, in_both.cumsum() - 1, -1)
        matrices = [
            _IncidenceMatrix(columns[self_codes], self.sizes),
            _IncidenceMatrix(columns[other_codes], other.sizes),
        ]

        intersection = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        n_columns = int(in_both.sum())
        for start in range(0, n_columns, _SHINGLES_PER_BATCH):
            left, right = (
                matrix.dense(start, min(start + _SHINGLES_PER_BATCH, n_columns))
                for matrix in matrices
            )
            intersection += (left @ right.T).astype(np.int64)
        return intersection, self.sizes[:, None] + other.sizes - intersection

    def distances(self, other: "ShingleSets") -> np.ndarray:
        """Return the pairwise Jaccard distances between these sets and ``other``. All sets must be non-empty."""
        intersection, union = self.overlaps(other)
        return 1 - intersection / union


class _IncidenceMatrix:
    """A sparse binary matrix with one row per set that supports dense slices of column ranges."""

    def __init__(self, columns: np.ndarray, sizes: np.ndarray):
        order = np.argsort(columns)
        self._rows = lengths_to_segment_ids(sizes)[order]
        self._columns = columns[order]
        self._height = len(sizes)

    def dense(self, start: int, end: int) -> np.ndarray:
        entries = slice(*self._columns.searchsorted([start, end]))
        matrix = np.zeros((self._height, end - start), np.float32)
        matrix[self._rows[entries], self._columns[entries] - start] = 1
        return matrix

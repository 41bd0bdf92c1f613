"""Vectorized tokenization and hashing of text batches stored as a single numpy byte array."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, xxhash64

from viewmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
    combine_chunks,
)
from viewmart.llm.memory import releasing_memory
from viewmart.workspace import ship_package

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in slices of this size to keep temporary arrays cache-friendly.
SLICE_BYTES = 256 << 10
# Per-row overhead added to the text size, so that many empty texts cannot produce an oversized slice.
ROW_BYTES = 32

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Tokens(NamedTuple):
    """The 64-bit ``hashes`` of a batch's tokens, in order, with each token's source row index in ``rows``."""

    hashes: np.ndarray
    rows: np.ndarray

    def ngrams(self, n: int) -> "Tokens":
        """Return the hashed n-grams, excluding those that cross a text boundary."""
        count = max(len(self.rows) - n + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, n):
            hashes = hashes * GOLDEN_RATIO_64 + self.hashes[offset : offset + count]
        is_same_row = self.rows[:count] == self.rows[n - 1 :]
        return Tokens(mix64(hashes[is_same_row]), self.rows[:count][is_same_row])

    def distinct(self) -> "Tokens":
        """Deduplicate the tokens within each text and sort them by hash. ``rows`` must be ascending."""
        hashes = self.hashes.copy()
        for row_hashes in np.split(hashes, np.flatnonzero(np.diff(self.rows)) + 1):
            row_hashes.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (self.rows[1:] != self.rows[:-1])
        return Tokens(hashes[is_first], self.rows[is_first])

    @staticmethod
    def joined(parts: Iterable["Tokens"]) -> "Tokens":
        """Concatenate the tokens of all ``parts``."""
        return Tokens(*map(np.concatenate, zip(*parts, strict=True)))


class Texts(NamedTuple):
    """A UTF-8 ``data`` buffer in which text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(
        column: pa.Array | pa.ChunkedArray, before: bytes = b"", after: bytes = b""
    ) -> "Texts":
        """Load a string or binary column, wrapping each value in ``before`` and ``after``. Treat nulls as empty."""
        values = combine_chunks(column).cast(pa.binary()).fill_null(b"")
        if before or after:
            values = pc.binary_join_element_wise(before, values, after, b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(values) + 1, 4 * values.offset
        ).astype(np.int64)
        return Texts(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(
            self.data | (between(self.data, "A", "Z").view(np.uint8) * np.uint8(32)),
            self.offsets,
        )

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each true run in ``mask``, which must be false at each text's last byte."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return boundaries[::2], boundaries[1::2] - boundaries[::2]

    def tokens(self, starts: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Hash the given spans eight bytes at a time. ``starts`` must be ascending."""
        windows = sliding_uint64(self.data)
        hashes = mix64(
            windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        [long_spans] = np.nonzero(lengths > 8)
        n_extra = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra)
        chunk_offsets = 8 * concat_ranges(1, n_extra)
        chunks = (
            windows[starts[span_ids] + chunk_offsets]
            & _BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            lengths_to_offsets(n_extra)[:-1],
        )
        return Tokens(
            hashes,
            lengths_to_segment_ids(np.diff(np.searchsorted(starts, self.offsets))),
        )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return (
        between(data | np.uint8(32), "a", "z") | between(data, "0", "9") | (data >= 128)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def tokenize_lowercase(column: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenize texts into matches of ``WORD_PATTERN``, lowercasing ASCII letters."""
    texts = Texts.of(column, after=b" ").lower()
    return texts.tokens(*texts.spans(~is_space(texts.data)))


def word_count(text: Column) -> Column:
    """Count the matches of ``WORD_PATTERN``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` bytes of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def to_python_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 bytes become U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in column.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to their standard types, plus any ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def row_key() -> Column:
    """Hash id and text into a key that distinguishes rows and avoids skew, even with null or duplicate ids."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string")).alias(
        "row_key"
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], dict],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of texts without a shuffle, returning ``doc_id`` and the ``result_schema`` columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, slice_bytes):
            with releasing_memory(batch):
                result = func(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **result})

    ship_package(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        process_batches, f"doc_id long, {result_schema}"
    )

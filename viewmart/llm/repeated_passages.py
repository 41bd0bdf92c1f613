"""Exact substring deduplication: use suffix arrays to remove passages that also occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine, so the corpus is sharded by content. Each *window*
of ``min_bytes`` bytes has an *anchor*, or minimizer: the minimum hash over its shorter, fixed-length substrings.
Identical windows have the same anchor, and consecutive windows that share one form a *fragment*. Fragments are
sharded by anchor, and a suffix array on each shard sorts identical windows together. A first pass shuffles only the
anchors, to prune fragments whose anchor occurs in no other document.

Hashes are used only for routing. Every match is verified by comparing bytes.
"""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, struct, substring
from pyspark.sql.types import StructType

from viewmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from viewmart.llm.packs import (
    SHUFFLE_BLOCK_SCHEMA,
    DocumentPartitions,
    Post,
    get_sortable_ids,
)
from viewmart.llm.suffix_array import build_suffix_array
from viewmart.llm.texts import Texts, sliding_uint64

# A hot anchor with many distinct fragments would overload one task, so its windows are sharded individually.
# Distinct fragments are hash-sampled at a rate of 1 / CROWDED_VARIANTS, and each sample marks its anchor as hot.
CROWDED_VARIANTS = 8192
# Target text size per suffix array. Building one takes about 100 times this much memory.
SUFFIX_ARRAY_BYTES = 256 << 10

_WINDOWS_PER_BATCH = 1 << 17
_FRAGMENTS_PER_BATCH = 1 << 18
_PRIVATE, _SHARED, _CROWDED = range(3)
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 length), ``n_removed`` (duplicate byte count),
    ``spans`` (maximal ``[start, end)`` duplicate ranges) and ``kept`` (remaining bytes). Matches never cross
    document boundaries and are evaluated against the original input. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and null ids sort last. A text can be any size that fits a task.
    """
    return _deduplicate_passages(docs, min_bytes, whole_characters=False)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the ``repeated_passages`` from each ``text``, along with any UTF-8 characters they partially cover.

    All rows are retained, even if their text becomes empty. Null text stays null; other columns are unchanged.
    """
    row_template = (
        struct("*")
        .withField("text", substring(col("text").cast("string"), 0, 0))
        .alias("row")
    )
    deduped = _deduplicate_passages(
        docs, min_bytes, row_template, whole_characters=True
    )
    text = concat("row.text", col("kept").cast("string"))
    return deduped.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _deduplicate_passages(
    docs: DataFrame, min_bytes: int, *passthrough: Column, whole_characters: bool
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    partitions = DocumentPartitions(docs, *passthrough)
    router = partitions.post
    passthrough_schema = partitions.carried
    search = _RepeatedPassageSearch(
        router,
        min_bytes,
        CROWDED_VARIANTS,
        whole_characters,
        tuple(passthrough_schema.names),
    )

    statuses = router.answer(
        partitions.ask(search.list_anchors), search.rate_anchors, np.uint32, np.uint8
    )
    fragments = partitions.receive(
        statuses, search.send_fragments, SHUFFLE_BLOCK_SCHEMA
    )
    duplicates = router.answer(
        fragments, search.find_repeats, *search.fragment_types, thin_out=search.close
    )
    return partitions.receive(
        duplicates,
        search.cut,
        StructType([*StructType.fromDDL(_RESULT_SCHEMA), *passthrough_schema]),
    )


class _Fragments(NamedTuple):
    """Columnar fragment metadata: start offsets in the partition, window counts, anchors and hot-anchor flags."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    marks_crowd: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Fragments":
        return _Fragments(*(column[indexer] for column in self))


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The search steps in execution order, alternating between document partitions and shards.

    Throughout, ``holders`` contains the document id of each fragment.
    """

    post: Post
    window: int
    crowded_variants: int
    whole_characters: bool
    carried: tuple[str, ...]

    def list_anchors(self, partition: pa.Table) -> tuple[np.ndarray, ...]:
        """Emit each distinct anchor in a partition with its local status: private to one row, shared or hot."""
        texts = Texts.of(partition["text"])
        starts, _, anchors, is_hot = self._fragments(texts)
        run_starts, _ = find_runs(anchors)
        end_of_first_row = texts.offsets[
            texts.offsets.searchsorted(np.minimum.reduceat(starts, run_starts), "right")
        ]
        is_shared = np.maximum.reduceat(starts, run_starts) >= end_of_first_row
        statuses = np.select(
            [np.logical_or.reduceat(is_hot, run_starts), is_shared],
            [_CROWDED, _SHARED],
            _PRIVATE,
        )
        return (
            self.post.shard_of(anchors[run_starts]),
            _truncate_hashes(anchors[run_starts]),
            statuses.astype(np.uint8),
        )

    def rate_anchors(self, senders, anchors, statuses) -> tuple[np.ndarray, np.ndarray]:
        """Respond to each record with its anchor's status aggregated across all partitions."""
        codes, _ = pd.factorize(anchors)
        global_statuses = np.where(np.bincount(codes) > 1, _SHARED, _PRIVATE).astype(
            np.uint8
        )
        np.maximum.at(global_statuses, codes, statuses)
        return senders, global_statuses[codes]

    def send_fragments(
        self, place: int, partition: pa.Table, blocks: pa.Table
    ) -> pa.Table:
        """Send whole fragments for shared anchors and single windows for hot anchors. Known duplicates stay local."""
        texts = Texts.of(partition["text"])
        ids = get_sortable_ids(partition)
        fragments = self._fragments(texts)
        run_starts, counts = find_runs(fragments.anchors)
        [statuses] = self.post.replies(
            blocks, self.post.shard_of(fragments.anchors[run_starts]), np.uint8
        )
        statuses = statuses.repeat(counts)
        fragments = fragments.take(statuses != _PRIVATE)
        is_hot = statuses[statuses != _PRIVATE] == _CROWDED

        sliding_view = sliding_window_view(
            np.append(texts.data, np.zeros(self._width, np.uint8)), self._width
        )
        output_blocks = [
            self.post.send(
                place,
                np.empty(0),
                *(np.empty(0, dtype) for dtype in self.fragment_types),
            )
        ]
        for batch in slice_by_size(
            np.where(is_hot, fragments.windows, 1), _FRAGMENTS_PER_BATCH
        ):
            chunks, parent_indices = _split(
                fragments.take(batch), np.where(is_hot[batch], 1, self._most_windows)
            )
            content = sliding_view[chunks.starts]
            content *= (
                np.arange(self._width) < (chunks.windows + self.window - 1)[:, None]
            )
            is_hot_window = is_hot[batch][parent_indices]
            chunks.anchors[is_hot_window] = _hash_rows(content[is_hot_window])
            holders = ids[texts.offsets.searchsorted(chunks.starts, "right") - 1]
            columns = (
                _truncate_hashes(chunks.anchors),
                holders,
                *chunks[:2],
                np.ones(len(holders)),
                _rows_to_scalars(content),
            )
            is_pending, *columns = self.close(
                *map(np.asarray, columns, self.fragment_types)
            )
            output_blocks.append(
                self.post.send(
                    place,
                    np.where(is_pending, self.post.shard_of(chunks.anchors), place),
                    *columns,
                )
            )
        return pa.concat_tables(output_blocks)

    def close(
        self, anchors, holders, starts, n_windows, is_pending, content
    ) -> tuple[np.ndarray, ...]:
        """Among identical fragments, leave only those with the smallest document id pending.

        Returns the pending mask followed by the record columns. The other fragments are duplicates regardless of
        the rest of the corpus, so they need no payload and can be handled on any shard. This prevents heavily
        duplicated text from causing skew.
        """
        content = content.view(np.uint8).reshape(-1, self._width)
        _, group_ids, min_doc_ids = _deduplicate_fragments(
            anchors, holders, n_windows * is_pending, content
        )
        is_pending = is_pending & (holders == min_doc_ids[group_ids])
        return (
            is_pending,
            anchors * is_pending,
            holders,
            starts,
            n_windows,
            is_pending,
            _rows_to_scalars(content * is_pending[:, None]),
        )

    def find_repeats(
        self, senders, anchors, holders, starts, n_windows, is_pending, content
    ) -> tuple[np.ndarray, ...]:
        """For each fragment with duplicate windows, respond with its start offset and a bitmask of those windows."""
        is_duplicate = np.arange(self._most_windows) < n_windows[:, None]
        content = content.view(np.uint8).reshape(-1, self._width)
        anchor_order = np.flatnonzero(is_pending)[np.argsort(anchors[is_pending])]
        _, counts = find_runs(anchors[anchor_order])
        bounds = lengths_to_offsets(counts)
        for batch in slice_by_size(counts * self._width, SUFFIX_ARRAY_BYTES):
            rows = anchor_order[bounds[batch.start] : bounds[batch.stop]]
            unique_indices, group_ids, min_doc_ids = _deduplicate_fragments(
                anchors[rows], holders[rows], n_windows[rows], content[rows]
            )
            window_min_ids = self._first_holders(
                content[rows[unique_indices]],
                n_windows[rows[unique_indices]].astype(np.int64),
                min_doc_ids,
            )
            is_duplicate[rows] &= window_min_ids[group_ids] < holders[rows, None]
        has_duplicates = is_duplicate.any(axis=1)
        return (
            senders[has_duplicates],
            starts[has_duplicates],
            _rows_to_scalars(np.packbits(is_duplicate[has_duplicates], axis=1)),
        )

    def cut(self, _: int, partition: pa.Table, blocks: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from a partition's texts."""
        texts = Texts.of(partition["text"])
        mask_bytes = ceil(self._most_windows / 8)
        _, starts, masks = self.post.open(blocks, np.uint32, f"V{mask_bytes}")
        is_duplicate = np.unpackbits(
            masks.view(np.uint8).reshape(-1, mask_bytes),
            axis=1,
            count=self._most_windows,
        )
        is_original = np.ones(len(texts.data) + self.window - 1, bool)
        for offset, fragment_mask in enumerate(is_duplicate.T):
            is_original[starts[fragment_mask > 0] + (offset + self.window - 1)] = False
        keep_mask = _sliding_minimum(is_original, self.window)
        if self.whole_characters:
            _drop_split_characters(texts, keep_mask)

        rows, span_starts, span_ends = _find_removed_spans(texts, keep_mask)
        n_removed = np.bincount(rows, span_ends - span_starts, len(partition)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
        result = {
            "doc_id": partition["doc_id"],
            "n_bytes": texts.lengths,
            "n_removed": n_removed,
            "spans": to_list_array(spans, np.bincount(rows, minlength=len(partition))),
            "kept": Texts(
                texts.data[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
            ).to_arrow(),
        }
        return pa.table(result | {name: partition[name] for name in self.carried})

    @property
    def fragment_types(self) -> tuple:
        """The dtypes of a fragment record: anchor, document id, start offset, window count, pending flag and bytes."""
        return (
            np.uint32,
            np.int64,
            np.uint32,
            np.min_scalar_type(self._most_windows),
            bool,
            f"V{self._width}",
        )

    @property
    def _anchor_bytes(self) -> int:
        return min(32, ceil(self.window / 2))

    @property
    def _most_windows(self) -> int:
        return self.window - self._anchor_bytes + 1

    @property
    def _width(self) -> int:
        return 8 * ceil((self.window + self._most_windows - 1) / 8)

    def _fragments(self, texts: Texts) -> _Fragments:
        """Group the windows of all texts into fragments, sorted by anchor."""
        n_windows = np.maximum(texts.lengths - self.window + 1, 0)
        segment_lengths = np.column_stack(
            [n_windows, texts.lengths - n_windows]
        ).ravel()
        # The 1-based row number of each byte, or 0 if no window starts there.
        rows = (
            np.outer(np.arange(1, len(n_windows) + 1), [1, 0])
            .astype(np.int32)
            .ravel()
            .repeat(segment_lengths)
        )
        batches = [
            _Fragments(
                *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, bool))
            )
        ]
        for base in range(0, len(texts.data) - self.window + 1, _WINDOWS_PER_BATCH):
            hashes = _hash_windows(
                texts.data[base : base + _WINDOWS_PER_BATCH + self.window - 1],
                self._anchor_bytes,
            )
            minimizers = _sliding_minimum(hashes, self._most_windows)
            starts, run_lengths = find_runs(
                minimizers, rows[base : base + len(minimizers)]
            )
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), hashes.cumsum()])
            fingerprints = mix64(
                prefix_sums[starts + run_lengths + self._most_windows - 1]
                - prefix_sums[starts]
            )
            batch = _Fragments(
                base + starts,
                run_lengths,
                mix64(minimizers[starts]),
                fingerprints % self.crowded_variants == 0,
            )
            batch = batch.take(rows[batch.starts] > 0)
            batches.append(
                _split(batch, np.full(len(batch.starts), self._most_windows))[0]
            )
        fragments = _Fragments(*map(np.concatenate, zip(*batches, strict=True)))
        return fragments.take(np.argsort(fragments.anchors))

    def _first_holders(
        self, content: np.ndarray, n_windows: np.ndarray, holders: np.ndarray
    ) -> np.ndarray:
        """For each window of each fragment, return the minimum document id among the fragments containing it."""
        lengths = n_windows + self.window - 1
        text = content[np.arange(self._width) < lengths[:, None]]
        suffixes = build_suffix_array(text)
        is_window_start = np.zeros(len(text), bool)
        is_window_start[concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)] = (
            True
        )
        suffixes = suffixes[is_window_start[suffixes]]

        fragment_ids = lengths_to_segment_ids(lengths)[suffixes]
        run_starts, counts = find_runs(
            _rows_to_scalars(sliding_window_view(text, self.window)[suffixes])
        )
        min_doc_ids = np.zeros((len(content), self._most_windows), np.int64)
        window_offsets = suffixes - lengths_to_offsets(lengths)[fragment_ids]
        min_doc_ids[fragment_ids, window_offsets] = np.minimum.reduceat(
            holders[fragment_ids], run_starts
        ).repeat(counts)
        return min_doc_ids


def _split(
    fragments: _Fragments, max_windows: np.ndarray
) -> tuple[_Fragments, np.ndarray]:
    """Split fragments into chunks of at most ``max_windows`` windows. Also return each chunk's parent index."""
    counts = -(-fragments.windows // max_windows)
    parent_indices = lengths_to_segment_ids(counts)
    (starts, n_windows, *rest), limits = (
        fragments.take(parent_indices),
        max_windows[parent_indices],
    )
    offsets = concat_ranges(0, counts) * limits
    return (
        _Fragments(starts + offsets, np.minimum(n_windows - offsets, limits), *rest),
        parent_indices,
    )


def _deduplicate_fragments(
    anchors, holders, n_windows, content
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group identical fragments.

    Returns one representative index per group, each fragment's group id, and each group's minimum document id.
    """
    order = np.argsort(anchors.astype(np.uint64) << 32 | _hash_rows(content) >> 32)
    run_starts, counts = find_runs(_rows_to_scalars(content[order]), n_windows[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = lengths_to_segment_ids(counts)
    return order[run_starts], group_ids, np.minimum.reduceat(holders[order], run_starts)


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` bytes."""
    words64 = sliding_uint64(data) << 8 * max(8 - length, 0)
    words64 ^= words64 >> 32
    words64 *= GOLDEN_RATIO_64
    words64 ^= words64 >> 29
    count = len(data) - length + 1
    hashes = words64[:count].copy()
    for offset in range(8, length, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += words64[min(offset, length - 8) :][:count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _truncate_hashes(anchors: np.ndarray) -> np.ndarray:
    """Keep the upper 32 bits of each hash, enough to make anchor collisions within a shard rare."""
    return (anchors >> 32).astype(np.uint32)


def _hash_rows(content: np.ndarray) -> np.ndarray:
    words64 = content.view(np.uint64)
    return mix64(words64 + mix64(np.arange(words64.shape[1], dtype=np.uint64))).sum(
        axis=1
    )


def _rows_to_scalars(rows: np.ndarray) -> np.ndarray:
    """View each row of a byte matrix as a single NumPy void scalar."""
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()


def _drop_split_characters(texts: Texts, keep_mask: np.ndarray) -> None:
    """Clear partially removed UTF-8 characters from ``keep_mask`` in place. Each has up to three continuation bytes."""
    is_continuation = texts.data & 0xC0 == 0x80
    is_continuation[texts.offsets[texts.offsets < len(is_continuation)]] = False
    [continuation_indices] = np.nonzero(is_continuation)
    for _ in range(3):
        split_indices = continuation_indices[
            keep_mask[continuation_indices] != keep_mask[continuation_indices - 1]
        ]
        keep_mask[split_indices] = keep_mask[split_indices - 1] = False


def _find_removed_spans(
    texts: Texts, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and row-relative start and end offsets of each maximal run of removed bytes."""
    boundaries = np.union1d(find_runs(keep_mask)[0], texts.offsets)
    is_removed = ~keep_mask[boundaries[:-1]]
    starts = boundaries[:-1][is_removed]
    ends = boundaries[1:][is_removed]
    rows = texts.offsets.searchsorted(starts, "right") - 1
    return rows, starts - texts.offsets[rows], ends - texts.offsets[rows]

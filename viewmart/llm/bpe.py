"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

A regex pre-tokenizes each text into *pieces*. Within a piece, the adjacent token pair whose concatenated bytes
have the lowest rank is merged, leftmost first, until no mergeable pair remains.

All distinct pieces in a batch share one linked list. A ``RankQueue`` holds the positions of their pairs in one
bucket per rank, and each bucket is merged in one vectorized step. The cost per byte therefore does not grow with
piece length, even for a megabyte of text without whitespace.
"""

import os
from base64 import b64decode
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from viewmart.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_size,
    combine_chunks,
)
from viewmart.llm.memory import release_memory
from viewmart.llm.texts import Texts, map_texts, to_python_strings, iter_text_slices
from viewmart.workspace import ship_package

# Matches English contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per batch. Larger batches re-encode the same piece less often but use more memory.
BATCH_BYTES = 6 << 20

_IDS_PER_BATCH = 1 << 19


class RankQueue:
    """A bucket priority queue of positions, keyed by rank.

    A hierarchical bitmap marks the non-empty buckets, with each higher level marking the non-zero 64-bit words
    below it, so finding the lowest rank takes one find-first-set per level.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts, counts = find_runs(ranks)
        for rank, start, end in zip(
            ranks[starts].tolist(),
            starts.tolist(),
            (starts + counts).tolist(),
            strict=True,
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for words in self._levels:
                    index, bit = divmod(index, 64)
                    words[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index //= 64
            words[index] &= words[index] - 1
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Tokenizer:
    """A BPE tokenizer that uses each token's rank as its id. The vocabulary must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.pattern = regex.compile(pattern)
        # Sentinel above every valid id, used as the piece separator and as the rank of an unmergeable pair.
        self.none = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.none)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = sorted(
            (ranks[a], ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        left_ids, right_ids, merged_ids = np.array(
            [*merges, (self.none,) * 3], np.int64
        ).T
        self._pairs = left_ids << 32 | right_ids
        self._pair_ranks = merged_ids.astype(np.int32)
        # Flags the tokens that can be merged into a token with a lower rank than their own.
        self.can_overtake = np.zeros(self.none + 1, bool)
        self.can_overtake[
            np.concatenate(
                [left_ids[merged_ids < left_ids], right_ids[merged_ids < right_ids]]
            )
        ] = True

    @staticmethod
    def load(
        name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a vocabulary with one base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return Tokenizer(ranks, pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null text is treated as empty."""
        pieces, counts = self._split(texts)
        release_memory(texts)
        piece_ids = self._encode_pieces(pieces.dictionary)
        release_memory(texts)
        ids = piece_ids.take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(np.array(counts, np.int64))), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, preserving nulls."""
        chunks = [pa.array([], pa.binary())]
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        for rows in slice_by_size(lengths, _IDS_PER_BATCH):
            joined = pc.binary_join(
                to_list_array(self.tokens.take(ids[rows].flatten()), lengths[rows]), b""
            )
            chunks.append(pc.if_else(ids[rows].is_valid(), joined, None))
        return pa.concat_arrays(chunks)

    def pair_ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``none`` if it cannot be merged."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self.none
        )

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
        """Pre-tokenize texts, returning the dictionary-encoded pieces and the piece count of each text."""
        chunks, counts = [], []
        for rows in iter_text_slices(texts):
            matches = [
                self.pattern.findall(text) for text in to_python_strings(texts[rows])
            ]
            chunks.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
            counts += map(len, matches)
        return (
            combine_chunks(pa.chunked_array(chunks, pa.string()))
            .cast(pa.binary())
            .dictionary_encode(),
            counts,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary maps directly to its id, even if no merges produce it."""
        texts = Texts.of(pieces, after=b" ")
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        starts = texts.offsets[:-1]
        is_token = vocab_ids >= 0
        ids = self.byte_ids[texts.data]
        ids[is_token.repeat(texts.lengths)] = ids[texts.offsets[1:] - 1] = self.none
        ids[starts[is_token]] = vocab_ids[is_token]
        _BpeMerger(self, ids, starts).run()
        [token_positions] = np.nonzero(ids != self.none)
        return to_list_array(
            ids[token_positions], np.diff(token_positions.searchsorted(texts.offsets))
        )


class _BpeMerger:
    """Applies BPE merges to ``ids`` in place, replacing consumed tokens with ``none``. Each piece ends in ``none``."""

    def __init__(self, tokenizer: Tokenizer, ids: np.ndarray, piece_starts: np.ndarray):
        self.tokenizer = tokenizer
        self.ids = ids
        self.piece_starts = piece_starts
        self.before = np.arange(-1, len(ids) - 1)
        self.after = np.arange(1, len(ids) + 1)
        self.ranks = np.full(len(ids), tokenizer.none, np.int32)
        self.queue = RankQueue(tokenizer.none)
        for start in range(0, len(ids), _IDS_PER_BATCH):
            self._rank_pairs(
                start
                + np.flatnonzero(ids[start : start + _IDS_PER_BATCH] != tokenizer.none)
            )

    def run(self) -> None:
        while self.queue:
            rank, positions = self.queue.pop()
            # Drop stale entries, where either token has been merged since the pair was enqueued.
            positions = positions[self.ranks[positions] == rank]
            if len(positions) > 1:
                positions = self._due_now(rank, np.sort(positions))
            if len(positions):
                self._merge(rank, positions)

    def _due_now(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the pairs of this rank that sequential left-to-right BPE would merge before any other rank.

        In a run such as ``aaaa``, every second pair overlaps the previous merge and is skipped. If a merge creates
        a lower-rank pair, the later pairs in that piece are requeued.
        """
        ready = positions
        if (overlaps := self.after[positions[:-1]] == positions[1:]).any():
            ready = positions[
                concat_ranges(0, find_runs(np.append(0, (~overlaps).cumsum()))[1]) % 2
                == 0
            ]
        if not self.tokenizer.can_overtake[rank]:
            return ready

        merged_ids = np.full(len(ready), rank)
        next_positions = self.after[self.after[ready]]
        left_ids = np.where(
            np.append(False, next_positions[:-1] == ready[1:]),
            rank,
            self.ids[self.before[ready]],
        )
        min_ranks = np.minimum(
            self.tokenizer.pair_ranks(left_ids, merged_ids),
            self.tokenizer.pair_ranks(merged_ids, self.ids[next_positions]),
        )
        if min_ranks.min() > rank:
            return ready
        preempting = np.append(-1, ready[min_ranks < rank])
        piece_starts = self.piece_starts[
            self.piece_starts.searchsorted(positions, "right") - 1
        ]
        deferred = positions[
            preempting[preempting.searchsorted(positions) - 1] >= piece_starts
        ]
        self.queue.push(self.ranks[deferred], deferred)
        return np.setdiff1d(ready, deferred, assume_unique=True)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.ids[positions] = rank
        self.ids[right_positions] = self.ranks[right_positions] = self.tokenizer.none
        self.after[positions], self.before[next_positions] = next_positions, positions
        prev_positions = self.before[positions]
        self._rank_pairs(
            np.concatenate(
                [
                    prev_positions[:1],
                    prev_positions[1:][prev_positions[1:] != positions[:-1]],
                    positions,
                ]
            )
        )

    def _rank_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self.ids[positions] != self.tokenizer.none]
        self.ranks[positions] = ranks = self.tokenizer.pair_ranks(
            self.ids[positions], self.ids[self.after[positions]]
        )
        is_mergeable = ranks != self.tokenizer.none
        self.queue.push(ranks[is_mergeable], positions[is_mergeable])


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without special tokens or a shuffle.

    Null or empty text yields an empty list. Rows are not deduplicated.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_texts(
        docs,
        lambda texts: {"ids": tokenizer_bc.value.encode(texts)},
        "ids array<int>",
        BATCH_BYTES,
    )


def decode_token_ids(
    spark: SparkSession, tokenizer: Tokenizer, ids: Column | str
) -> Column:
    """Decode a column of token ids to bytes, preserving nulls."""
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    return arrow_udf(lambda id_lists: tokenizer_bc.value.decode(id_lists), "binary")(
        ids
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the output of ``encode_documents`` plus two columns computed in the same pass over each batch.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, the format that training jobs
    memory-map. ``decoded`` holds the bytes that the ids decode to.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> dict:
        ids = tokenizer_bc.value.encode(texts)
        values, lengths = flatten_lists(ids)
        packed = Texts(
            values.astype("<i4", copy=False).view(np.uint8),
            4 * lengths_to_offsets(lengths),
        )
        return {
            "ids": ids,
            "packed": packed.to_arrow(),
            "decoded": tokenizer_bc.value.decode(ids),
        }

    return map_texts(
        docs, round_trip, "ids array<int>, packed binary, decoded binary", BATCH_BYTES
    )

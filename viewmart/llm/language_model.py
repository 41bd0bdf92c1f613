"""Document scoring with a byte-level PPM model and a word unigram baseline.

Prediction by partial matching (Cleary and Witten, 1984; method C of Moffat, 1990) encodes a byte using the longest
context in which it occurred during training. It *escapes* from each longer context, with an escape count equal to
the number of distinct symbols there, and those symbols are then *excluded* from the shorter contexts.

Neither model is pruned or collected. The context trie, keyed from the most recent byte backwards, is partitioned
into branches by its first two levels, and documents look up their code lengths through ``DocumentPartitions``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from viewmart.llm.arrays import mix64, lengths_to_segment_ids, concat_ranges
from viewmart.llm.packs import SHUFFLE_BLOCK_SCHEMA, DocumentPartitions, Post
from viewmart.llm.texts import (
    Texts,
    Tokens,
    sliding_uint64,
    tokenize_lowercase,
    iter_text_slices,
)
from viewmart.workspace import materialize_and_release

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
BOUNDARY_MARKER = b"\xff"

# A key is either an n-gram (context bytes plus the next symbol, as a little-endian integer) or a word hash with
# this bit set. The bit on its own is the end-of-text token.
_WORD_FLAG = np.uint64(1 << 63)
_SCORE_TOTALS_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, log_counts double, types double, score double"


def score_documents(docs: DataFrame, is_training: Column, order: int = 4) -> DataFrame:
    """Score every document with models trained on the rows where ``is_training`` is true. A to Z are lowercased.

    Returns one row per input row, with ``doc_id``, ``is_training`` and:

    - ``score``: log10 probability of its bytes and end-of-text symbol under PPM with ``order``-byte contexts;
    - ``n_tokens``: its word count plus one end token; ``n_known``: how many of those occur in training;
    - ``train_tokens``: the total token count of the training rows;
    - ``base_score``: log10 probability of its tokens under a unigram model with add-one smoothing and one extra
      type for all out-of-vocabulary words. Words are identified by 63-bit hashes.

    Null text is treated as empty, so only its end is scored. Rows where ``is_training`` is null are excluded from
    training; duplicate rows count each time. With no training rows, all bytes are equally likely.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    partitions = DocumentPartitions(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    )
    shuffle = partitions.post
    scorer = _Scoring(partitions.post, order)

    requests = materialize_and_release(partitions.ask(scorer.list_keys))
    ngram_counts = shuffle.deliver(requests).applyInArrow(
        lambda shuffle_blocks: scorer.count_grams(shuffle_blocks), "gram long, n long"
    )
    shards = shuffle.deliver(requests).cogroup(
        _compute_ngram_log_probs(materialize_and_release(ngram_counts), scorer).groupBy(
            "place"
        )
    )
    responses = shards.applyInArrow(
        lambda key, shuffle_blocks, log_probs: scorer.reply(
            key, shuffle_blocks, log_probs
        ),
        SHUFFLE_BLOCK_SCHEMA,
    )
    totals_df = materialize_and_release(
        partitions.receive(responses, scorer.add_up, _SCORE_TOTALS_SCHEMA)
    )

    [(n_tokens, vocab_size)] = (
        totals_df.where("is_training")
        .agg(F.sum("n_tokens"), F.sum("types"))
        .fillna(0)
        .collect()
    )
    return totals_df.select(
        "doc_id",
        "is_training",
        "n_tokens",
        "n_known",
        lit(n_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * log10(n_tokens + round(vocab_size) + 1)
        ).alias("base_score"),
        "score",
    )


def log_probabilities(ngrams: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Return the PPM log10 probability of each n-gram's symbol given its context, estimated from ``counts``."""
    log_probs = np.zeros(len(ngrams))
    is_unresolved = np.ones(len(ngrams), bool)
    excluded_total = np.zeros(len(ngrams))
    n_excluded = np.zeros(len(ngrams))
    higher_order_nodes = is_higher_order_edge = None
    for depth in range(order, -1, -1):
        paths = ngrams >> 8 * (order - depth)
        _, first_indices, edges = np.unique(
            paths, return_index=True, return_inverse=True
        )
        nodes, _ = pd.factorize(paths & ((1 << 8 * depth) - 1))
        symbol_counts = np.bincount(edges, counts)[edges]
        # Mark one n-gram for each symbol observed at a node.
        is_edge = np.zeros(len(ngrams), bool)
        is_edge[first_indices] = symbol_counts[first_indices] > 0
        n_distinct = np.bincount(nodes, is_edge)[nodes]
        if higher_order_nodes is not None:
            excluded_total = np.bincount(
                higher_order_nodes, symbol_counts * is_higher_order_edge
            )[higher_order_nodes]

        escape_counts = n_distinct - n_excluded
        total = np.bincount(nodes, counts)[nodes] - excluded_total
        needs_update = is_unresolved & (escape_counts > 0)
        log_probs[needs_update] += np.log10(
            np.where(symbol_counts > 0, symbol_counts, escape_counts)[needs_update]
            / (total + escape_counts)[needs_update]
        )
        is_unresolved &= symbol_counts == 0
        higher_order_nodes = nodes
        is_higher_order_edge = is_edge
        n_excluded = n_distinct
    log_probs[is_unresolved] -= np.log10(256 - n_excluded[is_unresolved])
    return log_probs


def _compute_ngram_log_probs(ngram_counts: DataFrame, scorer: "_Scoring") -> DataFrame:
    """Compute each n-gram's log probability and shard id (``place``). Only the bigram counts are broadcast."""
    bigram = shiftright("gram", 8 * (scorer.order - 1)).alias("pair")
    bigrams = ngram_counts.groupBy(bigram).agg(F.sum("n").alias("n")).toArrow()
    bigram_counts = np.bincount(
        bigrams["pair"].to_numpy(), bigrams["n"].to_numpy(), 256 * 256
    ).reshape(256, 256)
    broadcast_counts = ngram_counts.sparkSession.sparkContext.broadcast(bigram_counts)
    branch = shiftright("gram", 8 * (scorer.order - 2)).bitwiseAND(0xFFFF)
    return (
        ngram_counts.withColumn("branch", branch)
        .groupBy("branch")
        .applyInArrow(
            lambda rows: scorer.code_branch(rows, broadcast_counts.value),
            "place long, gram long, log_p double",
        )
    )


@dataclass(frozen=True)
class _Scoring:
    """Executor-side steps of ``score_documents``, in execution order."""

    post: Post
    order: int

    def list_keys(self, partition: pa.Table) -> tuple[np.ndarray, ...]:
        """List a partition's distinct n-grams and words, with their counts in its training rows."""
        keys, counts = self._count(partition)
        return self._shard_of(keys), keys, counts.astype(np.uint32)

    def count_grams(self, shuffle_blocks: pa.Table) -> pa.Table:
        _, keys, counts = self.post.open(shuffle_blocks, np.uint64, np.uint32)
        codes, ngrams = pd.factorize(keys[keys < _WORD_FLAG])
        return pa.table(
            {
                "gram": ngrams.view(np.int64),
                "n": np.bincount(codes, counts[keys < _WORD_FLAG]).astype(np.int64),
            }
        )

    def code_branch(self, rows: pa.Table, bigram_counts: np.ndarray) -> pa.Table:
        """Compute log probabilities for one branch's n-grams. ``bigram_counts`` covers the whole trie.

        The rest of the trie affects only the two shortest contexts, so it can be represented by two synthetic
        branches: one with the same most recent byte, and one with a different byte.
        """
        ngrams = rows["gram"].to_numpy()
        counts = rows["n"].to_numpy()
        branch = rows["branch"][0].as_py()
        branch_counts = np.bincount(ngrams >> 8 * self.order, counts, 256)
        order1_counts = bigram_counts[:, branch >> 8]
        synthetic_ngrams = [
            (np.arange(256) << 16 | branch ^ flip_mask) << 8 * (self.order - 2)
            for flip_mask in (1, 256)
        ]
        all_counts = np.concatenate(
            [
                counts,
                order1_counts - branch_counts,
                bigram_counts.sum(axis=1) - order1_counts,
            ]
        )
        log_probs = log_probabilities(
            np.concatenate([ngrams, *synthetic_ngrams]), all_counts, self.order
        )[: len(ngrams)]
        shard_ids = self._shard_of(ngrams.view(np.uint64)).astype(np.int64)
        return pa.table({"place": shard_ids, "gram": ngrams, "log_p": log_probs})

    def reply(
        self, key: tuple, shuffle_blocks: pa.Table, log_probs: pa.Table
    ) -> pa.Table:
        """Return the log probability of each requested n-gram and the training count of each requested word."""
        partition_ids, keys, counts = self.post.open(
            shuffle_blocks, np.uint64, np.uint32
        )
        codes, unique_keys = pd.factorize(keys)
        values = np.bincount(codes, counts)
        values[
            pd.Index(unique_keys).get_indexer(
                log_probs["gram"].to_numpy().view(np.uint64)
            )
        ] = log_probs["log_p"].to_numpy()
        return self.post.send(key[0].as_py(), partition_ids, values[codes])

    def add_up(self, _: int, partition: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        """Aggregate responses by document. Over training rows, ``types`` (1 / count) sums to the vocabulary size."""
        keys, _ = self._count(partition)
        [values], key_index = self.post.replies(
            shuffle_blocks, self._shard_of(keys), np.float64
        ), pd.Index(keys)
        tables = []
        for batch, ngrams, words in self._slices(partition):
            counts = values[key_index.get_indexer(words.hashes)]
            totals = {
                "n_tokens": np.bincount(words.rows),
                "n_known": np.bincount(words.rows[counts > 0], minlength=len(batch)),
                "log_counts": np.bincount(words.rows, np.log10(counts + 1)),
                "types": np.bincount(words.rows, 1 / counts.clip(min=1)),
                "score": np.bincount(
                    ngrams.rows, values[key_index.get_indexer(ngrams.hashes)]
                ),
            }
            tables.append(
                pa.table(
                    {
                        "doc_id": batch["doc_id"],
                        "is_training": batch["is_training"],
                        **totals,
                    }
                )
            )
        return pa.concat_tables(tables).combine_chunks()

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return self.post.shard_of(mix64(keys))

    def _count(self, partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a partition's distinct keys in ascending order, and their counts in its training rows."""
        partial_counts = []
        for is_training in (True, False):
            for _, ngrams, words in self._slices(
                partition.filter(partition["is_training"].to_numpy() == is_training)
            ):
                keys, counts = np.unique(
                    np.concatenate([ngrams.hashes, words.hashes]), return_counts=True
                )
                partial_counts.append((keys, counts * is_training))
        keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        codes, keys = pd.factorize(keys, sort=True)
        return keys, np.bincount(codes, counts)

    def _slices(self, partition: pa.Table) -> Iterator[tuple[pa.Table, Tokens, Tokens]]:
        """Yield small batches of rows with their n-grams and words."""
        for row_slice in iter_text_slices(partition["text"]):
            batch = partition[row_slice]
            texts = Texts.of(
                batch["text"], BOUNDARY_MARKER * self.order, BOUNDARY_MARKER
            ).lower()
            cross_boundary_indices = concat_ranges(
                texts.offsets[1:] - self.order, np.full(len(batch), self.order)
            )
            ngrams = np.delete(
                sliding_uint64(texts.data) & ((1 << 8 * (self.order + 1)) - 1),
                cross_boundary_indices,
            )
            end_tokens = Tokens(np.zeros(len(batch), np.uint64), np.arange(len(batch)))
            words = Tokens.joined([tokenize_lowercase(batch["text"]), end_tokens])
            yield batch, Tokens(
                ngrams, lengths_to_segment_ids(texts.lengths - self.order)
            ), Tokens(words.hashes | _WORD_FLAG, words.rows)

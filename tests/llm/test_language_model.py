import random
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_bytes,
    generate_text,
    split_words,
)
from viewmart.llm.language_model import log_probabilities, score_documents
from viewmart.llm.queries import read_corpus_table, language_model_scores


def brute_force_scores(rows: list[tuple], is_training, order: int) -> list[tuple]:
    def get_context_symbol_pairs(text):
        padded = b"\xff" * order + lower_bytes(text) + b"\xff"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    trie = defaultdict(Counter)
    unigram_counts = Counter()
    for text in (text for doc_id, text in rows if is_training(doc_id)):
        unigram_counts.update([*split_words(text), None])
        for context, symbol in get_context_symbol_pairs(text):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1

    def compute_ppm_log_prob(context, symbol):
        escape_log_prob, excluded = 0.0, set()
        for start in range(order + 1):
            symbol_counts = {
                candidate: n
                for candidate, n in trie[context[start:]].items()
                if candidate not in excluded
            }
            total = sum(symbol_counts.values()) + len(symbol_counts)
            if symbol in symbol_counts:
                return escape_log_prob + log10(symbol_counts[symbol] / total)
            escape_log_prob += log10(len(symbol_counts) / total) if symbol_counts else 0
            excluded |= symbol_counts.keys()
        return escape_log_prob - log10(256 - len(excluded))

    result, n_tokens = [], unigram_counts.total()
    for doc_id, text in rows:
        token_counts = [unigram_counts[token] for token in [*split_words(text), None]]
        unigram_score = sum(
            log10((n + 1) / (n_tokens + len(unigram_counts) + 1)) for n in token_counts
        )
        ppm_score = sum(
            compute_ppm_log_prob(*pair) for pair in get_context_symbol_pairs(text)
        )
        result.append(
            (
                doc_id,
                is_training(doc_id),
                len(token_counts),
                sum(n > 0 for n in token_counts),
                n_tokens,
                unigram_score,
                ppm_score,
            )
        )
    return result


@pytest.mark.parametrize("order", [2, 4, 6])
def test_scores_match_reference_trie(spark, order):
    rng = random.Random(5)
    rows = [
        *enumerate(generate_text(rng, rng.randrange(120)).title() for _ in range(40)),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
    )
    assert_rows_equal(
        score_documents(make_documents_df(spark, rows), col("doc_id") % 3 != 0, order),
        expected,
    )


@pytest.mark.parametrize("context", [b"abr", b"xra", b"xxa", b"xxx"])
def test_symbol_probabilities_sum_to_one_per_context(context):
    text = b"abracadabra abrupt"
    ngrams = [text[i : i + 4] for i in range(len(text) - 3)] + [
        context + bytes([symbol]) for symbol in range(256)
    ]
    counts = np.array([1] * (len(text) - 3) + [0] * 256)
    log_p = log_probabilities(
        np.array([int.from_bytes(ngram, "little") for ngram in ngrams]), counts, 3
    )
    assert (10 ** log_p[-256:]).sum() == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "no training"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    assert_rows_equal(
        score_documents(make_documents_df(spark, rows), lit(False)),
        brute_force_scores(rows, lambda _: False, 4),
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = (
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_scores(
        rows, lambda doc_id: crc32(str(doc_id).encode()) % 7 != 2, 4
    )
    scores = language_model_scores(spark, sf_dir)
    assert_rows_equal(
        scores,
        [(doc_id, not is_training, *rest) for doc_id, is_training, *rest in expected],
    )

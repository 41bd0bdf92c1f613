import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from viewmart.llm import packs, repeated_passages
from viewmart.llm.queries import read_corpus_table, passage_dedup
from viewmart.llm.suffix_array import build_suffix_array


def brute_force_passage_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_passage = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - min_bytes + 1):
            min_rank_by_passage.setdefault(data[start : start + min_bytes], rank)
    result = []
    for (doc_id, _), (rank, data) in zip(rows, texts, strict=True):
        is_removed = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if min_rank_by_passage[data[start : start + min_bytes]] < rank:
                is_removed[start : start + min_bytes] = [True] * min_bytes
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        retained_bytes = bytes(
            byte for byte, removed in zip(data, is_removed, strict=True) if not removed
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(is_removed),
                [(run[0], run[-1] + 1) for run in runs],
                retained_bytes,
            )
        )
    return result


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, 20)} {passage[rng.randrange(30) :]} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [
        replace_random_words(rng, original, edits) for edits in (0, 0, 1, 5, 20, 60)
    ]
    texts += [
        passage[:49],
        passage[:50],
        passage[:25],
        passage[25:60],
        "ab" * 400,
        "ba" * 30,
    ]
    texts.append(generate_text(rng, 60_000) + passage)
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def assert_sorts_suffixes(text: bytes) -> None:
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=400
    )
)
def test_suffix_array_sorts_arbitrary_text(chunks):
    assert_sorts_suffixes(b"".join(chunks))


def test_suffix_array_sorts_repetitive_and_long_texts():
    previous, fibonacci = b"a", b"ab"
    for _ in range(14):
        previous, fibonacci = fibonacci, fibonacci + previous
    words = generate_text(random.Random(0), 2000).encode()
    for text in (
        fibonacci,
        b"a" * 700 + b"b",
        b"b" * 700 + b"a",
        bytes(range(256)) * 3,
        words,
    ):
        assert_sorts_suffixes(text)


@pytest.mark.parametrize("min_bytes", [1, 7, 50, 120])
def test_repeated_passages_match_brute_force(spark, min_bytes):
    result_df = repeated_passages.repeated_passages(
        make_documents_df(spark, make_corpus()), min_bytes
    )
    assert_rows_equal(result_df, brute_force_passage_dedup(make_corpus(), min_bytes))


def test_hot_anchors_and_multi_stage_shuffle_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED_VARIANTS", 3)
    monkeypatch.setattr(packs, "PACK_BYTES", 16_000)
    monkeypatch.setattr(packs, "FAN_OUT", 3)
    assert_rows_equal(
        repeated_passages.repeated_passages(make_documents_df(spark, make_corpus())),
        brute_force_passage_dedup(make_corpus(), 50),
    )


def test_removal_preserves_rows_columns_and_utf8_boundaries(spark):
    # In UTF-8, é and ĩ share their last byte, and ü and ö share their first byte.
    rows = [
        (1, "é0123456789ü"),
        (2, "aĩ0123456789öz"),
        (3, None),
        (4, "0123456789"),
        (5, ""),
    ]
    result_df = repeated_passages.remove_repeated_passages(
        make_documents_df(spark, rows), min_bytes=10
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        result_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(1, "é0123456789ü"), (2, "az"), (3, None), (4, ""), (5, "")]
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_rows_equal(
        repeated_passages.repeated_passages(make_documents_df(spark, rows)),
        brute_force_passage_dedup(rows, 50),
    )


def test_passage_dedup_query_on_sample_data(spark, data_root):
    folder = str(data_root / "sf0.001")
    expected = brute_force_passage_dedup(
        read_corpus_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect(),
        50,
    )
    digests = [
        (*counts, len(spans), sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in expected
    ]
    assert_rows_equal(passage_dedup(spark, folder), digests)

import random
import sys
import unicodedata
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from viewmart.llm.bpe import (
    SPLIT_PATTERN,
    RankQueue,
    Tokenizer,
    decode_token_ids,
    encode_documents,
)
from viewmart.llm.queries import VOCABULARY_FILE, read_corpus_table, token_digests


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(VOCABULARY_FILE)


def make_tiktoken_encoder(tokenizer: Tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(tokenizer: Tokenizer, texts: list[str]) -> None:
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    encode = make_tiktoken_encoder(tokenizer)
    assert [
        text
        for text, actual_ids in zip(texts, ids.to_pylist(), strict=True)
        if actual_ids != encode(text)
    ] == []
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_rank_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64]), np.arange(4))
    assert sorted(queue.pop()[1]) == [1, 3]
    queue.push(np.array([0, 63]), np.array([7, 8]))
    assert [queue.pop()[0] for _ in range(4)] == [0, 63, 4096, 299_999]
    assert not queue


def test_matches_tiktoken_on_edge_cases_and_long_pieces(tokenizer):
    rng = random.Random(9)
    long_pieces = [
        "a" * 5001,
        " " * 3000 + "x",
        "=-" * 2000,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "漢字" * 900,
    ]
    edge_cases = [
        "",
        "I'll've 'S  \n\n x\t",
        "<|endoftext|>",
        "\x1c\x1f \x85\xa0\u2003a",
    ]
    assert_matches_tiktoken(tokenizer, edge_cases + long_pieces)


def test_matches_tiktoken_on_all_assigned_unicode_characters(tokenizer):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    assert_matches_tiktoken(tokenizer, [f"a{c}'s  {c}1" for c in characters])


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("aab ", max_size=60)),
)
def test_matches_tiktoken_with_arbitrary_merge_ranks(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    tokenizer = Tokenizer({token: rank for rank, token in enumerate(vocabulary)})
    assert_matches_tiktoken(tokenizer, [*texts, "a" * 23, "ab" * 12])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_rows_round_trip(spark, tokenizer, rows):
    encoded_df = encode_documents(make_documents_df(spark, rows), tokenizer)
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        encoded_df.select("doc_id", decode_token_ids(spark, tokenizer, "ids")), expected
    )


def test_token_digests_match_tiktoken_on_sample_data(spark, data_root, tokenizer):
    sf_dir = str(data_root / "sf0.01")
    encode = make_tiktoken_encoder(tokenizer)
    expected = []
    for doc_id, text in (
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(token_digests(spark, sf_dir), expected)

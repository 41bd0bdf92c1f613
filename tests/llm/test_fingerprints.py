import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from viewmart.llm.fingerprints import (
    MerkleTree,
    compare_versions,
    fingerprint_documents,
)

TEXTS = st.text("aé. \n", max_size=30)


def chars_outside_spans(text: str, spans: list[tuple[int, int]]) -> list[str]:
    return sorted(
        c
        for index, c in enumerate(text)
        if not any(start <= index < end for start, end in spans)
    )


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS)
def test_fingerprints_detect_equality_and_diff_covers_all_changes(prefix, a, b):
    tree_a = MerkleTree(prefix + a)
    tree_b = MerkleTree(prefix + b)
    diff = tree_a.compare(tree_b)
    assert (tree_a.fingerprint == tree_b.fingerprint) == (a == b)
    assert chars_outside_spans(prefix + a, diff.removed) == chars_outside_spans(
        prefix + b, diff.added
    )
    assert 0 <= diff.likeness == tree_b.compare(tree_a).likeness <= 1
    assert tree_a.compare(tree_a)[1:] == (1, [], [])


def test_diff_locates_edit_in_long_text():
    prefix = generate_text(random.Random(10), 30_000) + "\n"
    suffix = generate_text(random.Random(11), 30_000)
    original = MerkleTree(f"{prefix}Kept. Old one. {suffix}")
    diff = original.compare(MerkleTree(f"{prefix}Kept. The new one. {suffix}"))
    assert diff.removed == [(len(prefix) + 6, len(prefix) + 15)]
    assert diff.added == [(len(prefix) + 6, len(prefix) + 19)]


def test_fingerprint_documents_handles_edge_case_rows(spark):
    expected = [
        (doc_id, MerkleTree(text or "").fingerprint) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS)), expected
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_compare_versions_diffs_text_columns(spark):
    docs = make_documents_df(
        spark,
        [(1, "One. Two.", "One. Six."), (2, None, ""), (3, "Gone.", None)],
        ", later string",
    )
    diff_df = docs.select(
        "doc_id",
        compare_versions(spark, col("text"), later=col("later")).alias("trees"),
    )
    expected = [
        (1, 10 / 18, [(5, 9)], [(5, 9)]),
        (2, 1.0, [], []),
        (3, 0.0, [(0, 5)], []),
    ]
    assert_rows_equal(
        diff_df.select("doc_id", "trees.later.*").drop("fingerprint"), expected
    )

"""Tests for skewed corpora where duplicates of one row (same id and text) make up a large share of the data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from viewmart.llm import mixing, packs
from viewmart.llm.jaccard import drop_near_duplicates
from viewmart.llm.language_model import score_documents
from viewmart.llm.mixing import mix_sources, plan_mix
from viewmart.llm.repeated_passages import remove_repeated_passages

rng = random.Random(9)
UNIQUE_ROWS = [(n, generate_text(rng, 30)) for n in range(60)]
SKEWED_ROWS = [*UNIQUE_ROWS, *[UNIQUE_ROWS[7]] * 159, *[(None, None)] * 160]


@pytest.fixture(autouse=True)
def small_piles(monkeypatch):
    monkeypatch.setattr(packs, "PILE_SHARE", 1000 / packs.PACK_BYTES)
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 16)


def test_duplicate_rows_are_spread_across_partitions(spark):
    partitions = packs.DocumentPartitions(make_documents_df(spark, SKEWED_ROWS))
    sizes = [
        message.records
        for message in partitions.ask(
            lambda partition: [np.zeros(len(partition), int)]
        ).collect()
    ]
    assert sum(sizes) == len(SKEWED_ROWS)
    assert max(sizes) < 1.5 * len(SKEWED_ROWS) / partitions.post.places


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "operator",
    [remove_repeated_passages, lambda docs: score_documents(docs, lit(True))],
)
def test_skew_handling_does_not_change_results(spark, monkeypatch, operator):
    rows = [
        (*row, [("shelf", n % 3)])
        for n, row in enumerate(
            SKEWED_ROWS + EDGE_CASE_ROWS + [(99, UNIQUE_ROWS[7][1] + " more")] * 20
        )
    ]
    docs = make_documents_df(spark, rows, ", tags map<string, int>")
    rebalanced_rows = operator(docs).collect()
    monkeypatch.setattr(packs, "PILE_SHARE", 1)
    assert_rows_equal(rebalanced_rows, operator(docs))


@pytest.mark.usefixtures("at_scale")
def test_deduplication_keeps_one_row_per_duplicate_group(spark):
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, SKEWED_ROWS))
    assert_rows_equal(
        deduplicated_df,
        [(*row, *CONFLICTING_COLUMNS) for row in [*UNIQUE_ROWS, (None, None)]],
    )


@pytest.mark.usefixtures("at_scale")
def test_mixing_includes_every_duplicate_row(spark):
    docs = make_documents_df(
        spark, [(*row, "web") for row in SKEWED_ROWS], ", source string"
    )
    plan = plan_mix(docs, [1], budget=2).select("doc_id", "copies")
    assert_rows_equal(
        plan, [(doc_id, 2 if text else 0) for doc_id, text in SKEWED_ROWS]
    )
    assert_rows_equal(
        mix_sources(docs, [1], budget=2).select("doc_id", "text"),
        [row for row in SKEWED_ROWS if row[1]] * 2,
    )

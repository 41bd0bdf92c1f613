import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    split_words,
)
from viewmart.llm import mixing
from viewmart.llm.queries import source_mix


def make_corpus() -> list[tuple]:
    rng = random.Random(4)
    sources = rng.choices(
        ["hot", "a", "B", "é", None, ""], [40, 20, 2, 10, 10, 5], k=900
    )
    rows = [
        (n, "w " * rng.randrange(1, 200), source) for n, source in enumerate(sources)
    ]
    return [*rows, *[(*row, "odd") for row in EDGE_CASE_ROWS], (950, None, "wordless")]


def assert_near_targets(plan) -> None:
    for _, rows in plan.groupby(["source_size", "target"]):
        assert (
            abs((rows["size"] * rows["copies"]).sum() - rows["target"].iloc[0])
            <= rows["size"].max() / 2 + 1e-6
        )
        non_empty = rows[rows["size"] > 0]
        assert (
            (non_empty["copies"] - non_empty["target"] / non_empty["source_size"]).abs()
            < 1
        ).all()
    assert plan["copies"].between(0, 2).all()


def test_pivotal_rounding_preserves_expected_values_and_total():
    rng = np.random.default_rng(0)
    probabilities = [0.1, 0.5, 0.9, 0.3, 0.0, 0.7]
    sizes = [90, 5, 40, 40, 8, 1]
    rounded = np.array(
        [
            mixing.pivotal_rounding(probabilities, sizes, rng.random(6))
            for _ in range(20_000)
        ]
    )
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.015)
    assert rounded @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert (rounded % 1 > 0).sum(axis=1).max() == 1


def test_redistributes_excess_budget_from_capped_sources(spark):
    # With a 1,650-word budget, "A" is capped at 20 instead of 634, then the null source at 180 instead of 1,018.
    rows = [
        (1, "w " * 10, "A"),
        (2, "w " * 500, "a"),
        (3, "w " * 500, "b"),
        (4, "w " * 90, None),
    ]
    plan = mixing.plan_mix(
        make_documents_df(spark, rows, ", source string"), (5, 2, 1), budget=1.5
    )
    assert_rows_equal(
        plan.select("source", "target"),
        [("A", 20.0), ("a", 2900 / 3), ("b", 1450 / 3), (None, 180.0)],
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(1, "one two", "books"), (2, "three four", None), (3, "five six", "spam")]
    plan = mixing.plan_mix(
        make_documents_df(spark, rows, ", source string"), {"books": 2, None: 1}
    )
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(1, 4.0, 2), (2, 2.0, 1), (3, 0.0, 0)],
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 60)
    monkeypatch.setattr(mixing, "TREE_FAN_IN", 4)
    docs = make_documents_df(spark, make_corpus(), ", source string")
    plan = mixing.plan_mix(docs, (5, 2, 1), budget=1.5)
    assert_near_targets(plan.toPandas())
    assert_rows_equal(
        plan.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text, _ in make_corpus()],
    )

    mixed_df = mixing.mix_sources(docs.repartition(7), (5, 2, 1), budget=1.5)
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    planned_copies = Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_empty_corpus_returns_empty_plan(spark):
    assert (
        mixing.plan_mix(make_documents_df(spark, [], ", source string"), (1,)).collect()
        == []
    )


def test_source_mix_query_on_sample_data(spark, data_root):
    plan = source_mix(spark, str(data_root / "sf0.01")).toPandas()
    assert_near_targets(plan)
    assert plan["taken"].sum() == pytest.approx(1.5 * plan["size"].sum(), rel=0.01)

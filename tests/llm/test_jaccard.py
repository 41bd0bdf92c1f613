import random
from fractions import Fraction
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count, count_distinct

from tests.helpers import assert_rows_equal, make_df, task_metrics
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from viewmart.llm import voronoi_join
from viewmart.llm.jaccard import drop_near_duplicates, jaccard_groups
from viewmart.llm.queries import read_corpus_table, near_duplicate_texts

NODES_SCHEMA = "region string, node string, copies long, n_shingles long, text string, earlier array<long>"


def get_shingles(text: str | None) -> set:
    words = split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_jaccard_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = brute_force_components(
        ids,
        lambda a, b: shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b]),
    )
    return [
        (doc_id, len(shingles), *group)
        for doc_id, shingles, group in zip(ids, shingle_sets, groups, strict=True)
    ]


def make_corpus() -> list[tuple]:
    """Build a near-duplicate cluster, a transitive chain with disjoint ends, a shared passage and threshold pairs."""
    rng = random.Random(2)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 80)
    chain_words = generate_text(rng, 400).split()
    texts = [replace_random_words(rng, original, rng.randrange(7)) for _ in range(50)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 4)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(1, 40))}" for _ in range(30)
    ]
    texts += [generate_text(rng, rng.randrange(1, 90)) for _ in range(30)]
    for prefix, n_shingles in [("a", 75), ("a", 100), ("b", 74), ("b", 99)]:
        texts.append(" ".join(f"{prefix}{n}" for n in range(4 + n_shingles)))
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def make_templated_corpus(n_texts: int) -> list[tuple]:
    """Build texts of six shared passages each, so all overlap transitively, plus variants of every tenth text."""
    rng = random.Random(5)
    passages = [generate_text(rng, rng.randrange(15, 25)) for _ in range(n_texts)]
    texts = [rng.sample(passages, 6) for _ in range(n_texts)]
    texts += [
        variant
        for text in texts[::10]
        for variant in (text[1:], text[:-1], [*text, "end"], ["start", *text])
    ]
    return list(enumerate(map(" ".join, texts)))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(voronoi_join, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(voronoi_join, "PIVOT_CANDIDATES", 4)
    monkeypatch.setattr(voronoi_join, "MAX_SPLITS", 3)


@pytest.mark.usefixtures("small_blocks", "at_scale")
def test_jaccard_groups_match_brute_force_with_splitting_and_tiling(spark):
    assert_rows_equal(
        jaccard_groups(make_documents_df(spark, make_corpus())),
        brute_force_jaccard_groups(make_corpus()),
    )


@pytest.mark.usefixtures("small_blocks")
def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_corpus()
    representatives = {
        row
        for row, (doc_id, _, group_id, _) in zip(
            rows, brute_force_jaccard_groups(rows), strict=True
        )
        if doc_id == group_id
    }
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in representatives],
    )


@pytest.mark.usefixtures("small_blocks")
def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    original = generate_text(random.Random(3), 300)
    rows = [("all", f"copy {n}", 1, 297, f"{original} {n}", []) for n in range(200)]
    nodes = make_df(spark, NODES_SCHEMA, rows)
    result_df = voronoi_join.VoronoiJoin(5, Fraction(3, 4), count_links=True).findings(
        nodes
    )
    assert_rows_equal(
        result_df.groupBy("n_links").agg(count("*"), count_distinct("joins")),
        [(199, 200, 1)],
    )


@pytest.mark.usefixtures("small_blocks")
def test_shuffle_volume_scales_linearly_for_loose_cluster(spark):
    rng, shuffle_record_counts = random.Random(3), []
    original = generate_text(rng, 80)
    for size in (500, 2000):
        rows = [
            (
                "all",
                f"copy {n}",
                1,
                76,
                replace_random_words(rng, original, 1 + n % 2 * 2),
                [],
            )
            for n in range(size)
        ]
        nodes = make_df(spark, NODES_SCHEMA, rows)
        with task_metrics(spark) as tasks:
            result_rows = (
                voronoi_join.VoronoiJoin(5, Fraction(3, 5), count_links=False)
                .findings(nodes)
                .collect()
            )
        assert len({row.node for row in result_rows}) == size
        shuffle_record_counts.append(
            sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in tasks
            )
        )
    assert shuffle_record_counts[1] < 5 * shuffle_record_counts[0]


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("count_links", [True, False])
def test_templated_corpus_has_small_initial_regions_and_no_double_counted_links(
    spark, count_links
):
    rows = make_templated_corpus(400)
    join_class = voronoi_join.VoronoiJoin
    with patch.object(
        join_class, "findings", autospec=True, side_effect=join_class.findings
    ) as findings_spy:
        result_df = jaccard_groups(
            make_documents_df(spark, rows), count_links=count_links
        )
    assert_rows_equal(
        result_df,
        [row[: len(result_df.columns)] for row in brute_force_jaccard_groups(rows)],
    )
    _, nodes = findings_spy.call_args.args
    assert (
        max(size for _, size in nodes.groupBy("region").count().collect())
        < len(rows) / 10
    )
    assert not nodes.filter("size(earlier) > 0").isEmpty()


def test_ineffective_pivots_do_not_inflate_shuffle_volume(spark):
    rng = random.Random(6)
    rows = [
        ("all", f"text {n}", 1, 16, generate_text(rng, 20), []) for n in range(1000)
    ]
    with task_metrics(spark) as tasks:
        result_df = voronoi_join.VoronoiJoin(
            5, Fraction(3, 4), count_links=True
        ).findings(make_df(spark, NODES_SCHEMA, rows))
        assert result_df.filter("n_links > 0 OR node != joins").collect() == []
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < 5 * len(rows)


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_texts_exceeding_block_size(spark, monkeypatch, count_links):
    monkeypatch.setattr(voronoi_join, "BLOCK_SHINGLES", 4096)
    rng = random.Random(4)
    original = generate_text(rng, 20_000)
    rows = list(
        enumerate(
            replace_random_words(rng, original, n_edits) for n_edits in (0, 1, 400, 900)
        )
    )
    result_df = jaccard_groups(make_documents_df(spark, rows), count_links=count_links)
    assert_rows_equal(
        result_df,
        [row[: len(result_df.columns)] for row in brute_force_jaccard_groups(rows)],
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = (
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        near_duplicate_texts(spark, sf_dir),
        [row[:3] for row in brute_force_jaccard_groups(rows)],
    )

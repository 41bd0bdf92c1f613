import numpy as np
import pytest

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import brute_force_components
from viewmart.llm import embeddings
from viewmart.llm.queries import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<double>, node string"


def brute_force_embedding_groups(rows: list[tuple]) -> list[tuple]:
    def normalize(vector):
        values = np.array(vector or [0], float)
        if not np.isfinite(values).all() or not values.any():
            return np.empty(0)
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    groups = brute_force_components(
        ids,
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95,
    )
    return [
        (vec_id, n_links, group_id, vec_id == group_id)
        for vec_id, (group_id, n_links) in zip(ids, groups, strict=True)
    ]


def make_embedding_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(500, 6)) * [4, 3, 2, 1, 1, 1]
    dense_cluster = random_vectors[0] + rng.normal(size=(120, 6)) * 0.3
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, np.inf],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
    ]
    edge_cases += [[1e200, 1e200], [1e-200, 1e-200], [-1.0, -1.0]]
    rows = [
        (n, vector, "clash")
        for n, vector in enumerate(
            [*random_vectors.tolist(), *dense_cluster.tolist(), *edge_cases]
        )
    ]
    return [*rows, rows[7], rows[7], (None, rows[8][1], None), (None, None, None)]


@pytest.mark.parametrize("block_vectors", [60, 4096])
def test_embedding_groups_match_brute_force(spark, monkeypatch, block_vectors):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block_vectors)
    assert_rows_equal(
        embeddings.embedding_groups(make_df(spark, SCHEMA, make_embedding_rows())),
        brute_force_embedding_groups(make_embedding_rows()),
    )


def test_prunes_distant_block_pairs(spark):
    collinear_blocks = [(n, [0.0, n * 0.4], [0.0, n * 0.4 + 0.3]) for n in range(100)]
    bounding_boxes = make_df(
        spark, "block long, low array<double>, high array<double>", collinear_blocks
    )
    pairs = embeddings.GridJoin(0.95, np.eye(1)).near_blocks(bounding_boxes, 100)
    assert_rows_equal(
        pairs, [(a, b) for a in range(100) for b in (a, a + 1) if b < 100]
    )


def test_axis_pruning_skips_most_cross_block_pairs_but_keeps_pairs_at_threshold():
    rng, n = np.random.default_rng(1), 1500
    # Each vector in the second block is a vector from the first, rotated to exactly the similarity threshold.
    base_vectors, orthogonal_vectors = np.linalg.qr(
        rng.normal(size=(n, 24, 2))
    ).Q.transpose(2, 0, 1)
    match_indices = rng.permutation(n)
    unit_vectors = np.concatenate(
        [
            base_vectors,
            (0.95 * base_vectors + np.sqrt(1 - 0.95**2) * orthogonal_vectors)[
                match_indices
            ],
        ]
    )
    coordinates = np.column_stack([np.zeros(2 * n), unit_vectors])
    is_candidate = np.zeros((n, n), bool)
    for left, right in embeddings.GridJoin(0.95, np.eye(24)).candidates(
        coordinates, range(n), range(n, 2 * n)
    ):
        is_candidate[np.ix_(left, right - n)] = True
    assert is_candidate[match_indices, np.arange(n)].all()
    assert is_candidate.mean() < 0.1


def test_empty_input_returns_no_groups(spark):
    assert embeddings.embedding_groups(make_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    rows = spark.read.parquet(
        str(data_root / "sf0.001" / "embeddings.parquet")
    ).collect()
    assert_rows_equal(
        near_duplicate_embeddings(spark, str(data_root / "sf0.001")),
        brute_force_embedding_groups(rows),
    )

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.helpers import roc_auc, assert_rows_equal, make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from viewmart.llm import queries
from viewmart.llm.counting import sample_labels
from viewmart.llm.language_id import LanguageClassifier
from viewmart.llm.quality import filter_quality_documents, resample_by_quality
from viewmart.llm.toxicity import (
    DocumentTermMatrix,
    FactorizationMachine,
    ToxicityModel,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def run_with_ground_truth(spark, data_root, query, table: str):
    sf_dir = str(data_root / "sf0.1")
    return (
        query(spark, sf_dir)
        .join(queries.read_corpus_table(spark, sf_dir, table).drop("text"), "doc_id")
        .toPandas()
    )


def test_sample_labels_limits_size_and_deduplicates_by_id(spark):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0, 0), (1, 1, 0), (2, None, 0), (None, 1, 0), (3, 0, 0), (3, 0, 0)],
    )
    assert_rows_equal(sample_labels(labels, "quality", 10), [(1, 1), (3, 0)])
    assert (
        sample_labels(
            spark.range(5000).selectExpr("id AS doc_id", "1 AS toxic"), "toxic", 40
        ).count()
        == 40
    )


def test_language_classifier_accuracy_on_held_out_data(spark, data_root):
    held_out = run_with_ground_truth(
        spark, data_root, queries.language_predictions, "documents"
    ).query("held_out")
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98
    assert held_out["score"].between(0, 1).all()


def test_language_classifier_handles_edge_case_texts(spark):
    rng = random.Random(6)
    alphabets = {"el": "αβγδεζηθ", "la": "aeioulmnrst", None: "xyz"}
    rows = [
        (n, generate_text(rng, 50, alphabets[lang]), lang)
        for n, lang in enumerate(list(alphabets) * 5)
    ]
    model = LanguageClassifier.fit(
        make_documents_df(spark, [*rows, (99, None, "la")], ", lang string")
    )
    cases = [
        ("ΑΒΓ ΔΕ", "el"),
        ("12 !? 🙂", "und"),
        (None, "und"),
        ("", "und"),
        ("αβ " + "minus " * 100_000, "la"),
    ]
    predictions = model.predict(
        make_documents_df(
            spark, [(n, text) for n, (text, _) in enumerate(cases)] + EDGE_CASE_ROWS
        )
    ).collect()
    assert [row.lang_pred for row in predictions[:5]] == [lang for _, lang in cases]
    assert len(predictions) == 5 + len(EDGE_CASE_ROWS)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_language_classifier_handles_empty_training_set(spark):
    model = LanguageClassifier.fit(make_documents_df(spark, [], ", lang string"))
    assert_rows_equal(
        model.predict(make_documents_df(spark, [(1, "text")])), [(1, "und", 0.0)]
    )
    assert model.predict(make_documents_df(spark, [])).collect() == []


def test_toxicity_model_metrics_on_held_out_data(spark, data_root):
    held_out = run_with_ground_truth(
        spark, data_root, queries.toxicity_scores, "labels"
    ).query("held_out")
    is_toxic = held_out["toxic"] == 1
    assert roc_auc(held_out["score"], is_toxic) > 0.99
    assert held_out["predicted"][is_toxic].mean() > 0.95
    assert held_out["predicted"][~is_toxic].mean() < 0.005


def test_learning_term_interactions_requires_latent_factors(spark):
    # Synthetic XOR pattern: each adjective is toxic with one group and harmless with the other.
    pairs = [
        ("zorbish", "plinks", 1),
        ("zorbish", "quuxes", 0),
        ("fwee", "plinks", 0),
        ("fwee", "quuxes", 1),
    ]
    rng, examples = random.Random(7), pairs * 100
    docs = make_documents_df(
        spark,
        [
            (n, f"{a} {generate_text(rng, 3)} {b}")
            for n, (a, b, _) in enumerate(examples)
        ],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, None, toxic) for n, (*_, toxic) in enumerate(examples[:300])],
    )

    def evaluate_accuracy(rank: int) -> float:
        scores = (
            ToxicityModel.fit(docs, labels, rank=rank)
            .score(docs)
            .where("doc_id >= 300")
            .collect()
        )
        return np.mean(
            [(score > 0.5) == examples[doc_id][2] for doc_id, score in scores]
        )

    assert evaluate_accuracy(4) > 0.97
    assert evaluate_accuracy(0) < 0.8


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.2, rng.normal(size=4), rng.normal(size=(3, 4)))
    x = rng.random(4)
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] * x[i] * x[j]
        for i in range(4)
        for j in range(i)
    )
    [probability] = model.probabilities(
        DocumentTermMatrix(np.zeros(4, int), np.arange(4), x, 1)
    )
    assert probability == pytest.approx(
        1 / (1 + np.exp(-0.2 - model.weights @ x - interactions))
    )


def test_toxicity_model_handles_edge_case_rows_and_empty_training_set(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(9001, 1, 1), (9007, 1, 0), (9004, 1, None), (None, 1, 1), (77, 1, 1)],
    )
    scores = ToxicityModel.fit(docs, labels).score(docs).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scores
    )
    untrained_model = ToxicityModel.fit(make_documents_df(spark, []), labels.limit(0))
    assert_rows_equal(
        untrained_model.score(docs), [(doc_id, 0.5) for doc_id, _ in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_quality_resampling_keep_rates_on_held_out_data(spark, data_root, size):
    docs, labels = (
        queries.read_corpus_table(spark, str(data_root / size), name)
        for name in ("documents", "labels")
    )
    resampled_df = resample_by_quality(docs, labels.where("doc_id % 3 > 0"))
    held_out = resampled_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.02


def test_quality_resampling_uses_gumbel_top_k(spark):
    rng = random.Random(8)
    docs = make_documents_df(spark, [(n, generate_text(rng, 5)) for n in range(3000)])
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1, None) for n in range(500)])
    resampled_pdf = resample_by_quality(docs, labels, k=700).toPandas()
    assert set(resampled_pdf.index[resampled_pdf["kept"]]) == set(
        resampled_pdf["key"].nlargest(700).index
    )
    noise = resampled_pdf["key"] - resampled_pdf["log_weight"]
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.08
    )

    filtered_df = filter_quality_documents(docs.repartition(5), labels, k=700)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row.doc_id for row in filtered_df.collect()} == set(
        resampled_pdf["doc_id"][resampled_pdf["kept"]]
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_quality_resampling_keeps_all_documents_when_labels_are_empty(spark, rows):
    resampled_df = resample_by_quality(
        make_documents_df(spark, rows), make_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows_equal(
        resampled_df.drop("key"), [(doc_id, 0.0, True) for doc_id, _ in rows]
    )

import random
from hashlib import sha256

import corpus_pipeline
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from viewmart.workspace import materialize

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def write_corpus_folder(spark, path, rows: list[tuple], labels: list[tuple]) -> str:
    document_rows = [
        (doc_id, text, None, ("a", "b", None)[len(text or "") % 3], len(text or ""))
        for doc_id, text in rows
    ]
    make_documents_df(spark, document_rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(12)
    clean = [generate_text(rng, 200) for _ in range(150)]
    passage = generate_text(rng, 70)
    low_quality = [
        " $$$ ".join(generate_text(rng, 150).upper().split()) for _ in range(30)
    ]
    duplicates = [
        clean[0],
        replace_random_words(rng, clean[1], 2),
        f"{generate_text(rng, 150)} {passage}",
        f"{passage}#{generate_text(rng, 150)}",
    ]
    labels = [(n, int(n < 150)) for n in range(0, 180, 2)]
    folder = write_corpus_folder(
        spark,
        tmp_path,
        [*enumerate(clean + low_quality + duplicates), *EDGE_CASE_ROWS],
        labels,
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        outputs[name] = docs.collect()

    def get_texts(stage_name: str) -> dict[int, str]:
        return {
            row.doc_id: row.text
            for row in outputs[stage_name]
            if row.doc_id in range(200)
        }

    assert get_texts("quality").keys() == {*range(150), 180, 181, 182, 183}
    assert get_texts("near_duplicates").keys() == {*range(150), 182, 183}
    assert get_texts("repeated_passages") == get_texts("near_duplicates") | {
        183: duplicates[3].removeprefix(passage)
    }
    assert all(
        row.n_chars == len(row.text)
        for row in outputs["repeated_passages"]
        if row.text is not None
    )
    assert set(outputs["mix"]) <= set(outputs["repeated_passages"])
    assert len(outputs["mix"]) > len(outputs["repeated_passages"])
    digests = [
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in outputs["mix"]
    ]
    assert_rows_equal(
        [(row.doc_id, row.decoded_sha256) for row in outputs["tokenize"]], digests
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_folder(spark, tmp_path, [], [])
        ).collect()
        == []
    )

"""Pipeline from raw documents to the token IDs of a training mix: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
preserve their input columns. Each stage's output is materialized as Parquet in the shared directory, so losing
an executor only recomputes its partitions of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from viewmart.llm.bpe import Tokenizer, encode_and_decode
from viewmart.llm.jaccard import drop_near_duplicates
from viewmart.llm.mixing import mix_sources
from viewmart.llm.quality import filter_quality_documents
from viewmart.llm.queries import MIX_CONFIG, VOCABULARY_FILE, read_corpus_table
from viewmart.llm.repeated_passages import remove_repeated_passages
from viewmart.workspace import materialize_and_release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling. All are kept unless both label classes are present."""
    return filter_quality_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts that are null or have no words never match."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.75)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document and recompute ``n_chars``. Null texts stay null."""
    deduped_df = remove_repeated_passages(docs, min_bytes=50)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Upsampled rows keep their ID; texts with no words are dropped."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's SHA-256. Null text is treated as empty."""
    return encode_and_decode(docs, Tokenizer.load(VOCABULARY_FILE)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the documents in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs

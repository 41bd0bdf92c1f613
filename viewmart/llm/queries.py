"""Queries that run the corpus operators on the tables in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from viewmart.llm.bpe import Tokenizer, encode_and_decode
from viewmart.llm.embeddings import embedding_groups
from viewmart.llm.jaccard import jaccard_groups
from viewmart.llm.language_id import LanguageClassifier
from viewmart.llm.language_model import score_documents
from viewmart.llm.mixing import plan_mix
from viewmart.llm.quality import resample_by_quality
from viewmart.llm.repeated_passages import repeated_passages
from viewmart.llm.toxicity import ToxicityModel

# Assign source weights 5, 2 and 1 round-robin, with a budget of 1.5x the corpus and at most 2x upsampling per source.
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return statistics and a hash of the remaining text."""
    deduped = repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under PPM and unigram models trained on 6/7 of the corpus."""
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~_in_fold(2, of=7)
    )
    held_out = (~col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 3/4 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageClassifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight from the quality labels and flag those selected by resampling."""
    return resample_by_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"),
        n_words=5,
        threshold=0.75,
        count_links=False,
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings with a cosine similarity of at least 0.95."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), Tokenizer.load(VOCABULARY_FILE)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in ``fold`` out of ``of`` folds, based on the CRC32 of its id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

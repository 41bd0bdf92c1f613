"""Shared model training helpers: hashed feature counting and label sampling."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from viewmart.llm.texts import split_batches
from viewmart.workspace import materialize, ship_package


def count_features(
    df: DataFrame, featurize: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> DataFrame:
    """Count the hash buckets that ``featurize`` emits, per string ``label``. Returns ``label``, ``bucket`` and ``n``.

    Each task pre-aggregates into one array per label, so it shuffles at most one row per label and bucket,
    regardless of input size or feature skew.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in split_batches(batches):
            for label in batch["label"].unique():
                np.add.at(
                    counts[label.as_py()],
                    featurize(batch["text"].filter(pc.equal(batch["label"], label))),
                    1,
                )
        for label, totals in counts.items():
            [buckets] = np.nonzero(totals)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(buckets)),
                    "bucket": buckets,
                    "n": totals[buckets],
                }
            )

    ship_package(df.sparkSession)
    labelled = df.select(
        col("label").cast("string"), col("text").cast("string")
    ).filter("label IS NOT NULL")
    partial_counts = labelled.mapInArrow(
        count_partition, "label string, bucket long, n long"
    )
    return partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def sample_labels(labels: DataFrame, label_col: str, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` ids by hash, returning ``doc_id`` and a 0/1 ``label`` with a broadcast hint.

    Rows with a null id or label are dropped. An id with both labels resolves to 1.
    """
    binary_labels = labels.select(
        col("doc_id").cast("long"),
        (col(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    deduplicated = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    # Downsample first so that the final top-k task does not receive max_labels rows from every partition.
    fraction = min(1.0, (2 * max_labels + 100) / max(deduplicated.count(), 1))
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return broadcast(
        materialize(
            deduplicated.filter(sample_key <= fraction)
            .orderBy(sample_key, "doc_id")
            .limit(max_labels)
        )
    )

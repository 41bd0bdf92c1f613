"""Test how much memory a Python worker retains between batches, using synthetic texts."""

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col, lit

from viewmart.llm.texts import map_texts


def test_freed_memory_is_released_between_batches(spark):
    retained_blocks = []

    def measure_rss_and_fragment_heap(texts: pa.Array) -> dict:
        rss_bytes = (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            << 10
        )
        # The retained blocks fragment the C heap, preventing it from shrinking automatically.
        blocks = [b"x" * (50_000 + n) for n in range(4000)]
        retained_blocks.extend(blocks[99::100])
        return {"held": [rss_bytes] * len(texts)}

    docs = spark.range(2, numPartitions=1).select(
        col("id").alias("doc_id"), lit("a" * 2**20).alias("text")
    )
    first, second = map_texts(
        docs, measure_rss_and_fragment_heap, "held long"
    ).collect()
    assert second.held - first.held < 30 << 20

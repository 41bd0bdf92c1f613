"""Batched lookups of corpus-wide statistics for each word, shingle or passage in a document.

Exploding to one row per key would be many times larger than the corpus, and hot keys would cause skew. Instead,
documents are grouped into *partitions* of a few megabytes. Each partition pre-aggregates its keys and sends each
one once to the *shard* it hashes to. The shard combines the key's records from all partitions and responds. Records
with the same route are batched into a single row of compressed columns, called a *shuffle block*.

Each step is a regular Spark group-by that depends only on the rows in its group, so tasks are safe to retry.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from viewmart.llm.arrays import find_runs
from viewmart.llm.memory import releasing_memory
from viewmart.llm.texts import ROW_BYTES, select_id_and_text, row_key
from viewmart.operators.skew import Lookup
from viewmart.workspace import materialize, ship_package

# Target text size per partition. A task needs about 30 times this much memory.
PACK_BYTES = 8 << 20
# Duplicate rows (same id and text) count as a hot key if their total size exceeds this fraction of a partition.
PILE_SHARE = 1 / 8
# Maximum number of shuffle blocks that one partition or shard emits.
FAN_OUT = 1024

# A transformation from one columnar batch of records to another.
Step = Callable[..., Sequence[np.ndarray]]

SHUFFLE_BLOCK_SCHEMA = (
    "place long, records long, columns array<binary>, widths array<int>"
)
_SHUFFLE_BLOCK_TYPES = {
    "place": pa.int64(),
    "records": pa.int64(),
    "columns": pa.list_(pa.binary()),
    "widths": pa.list_(pa.int32()),
}


@dataclass(frozen=True)
class Post:
    """Routes records between ``places`` document partitions and the same number of shards.

    When there are too many partitions for an all-to-all shuffle to fill its blocks, records are routed over
    multiple ``hops``. Each hop resolves one digit of the destination id, in base ``base``.
    """

    base: int
    hops: int

    @staticmethod
    def between(min_partitions: int) -> "Post":
        hops = 1
        while FAN_OUT**hops < min_partitions:
            hops += 1
        return Post(ceil(min_partitions ** (1 / hops)), hops)

    @property
    def places(self) -> int:
        return self.base**self.hops

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each unsigned key hash."""
        return (hashes % self.places).astype(self._place_type)

    def send(
        self, sender: int, destinations: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Serialize records into ``SHUFFLE_BLOCK_SCHEMA`` rows routed to their destinations."""
        route = [
            np.full(len(destinations), sender, self._place_type),
            destinations.astype(self._place_type),
        ]
        return self._parcels([*route, *columns], hop=1)

    def deliver(
        self, blocks: DataFrame, thin_out: Step | None = None, *types: DTypeLike
    ) -> GroupedData:
        """Route shuffle blocks through the remaining hops and group them by destination.

        At each intermediate hop, ``thin_out(*columns)`` returns a mask of records to forward, followed by the
        columns. The rest are delivered at that hop, so records sent by every partition need not overload one shard.
        """
        for hop in range(2, self.hops + 1):
            blocks = blocks.groupBy("place").applyInArrow(
                self._forwarder(hop, thin_out, types), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks.select("*").groupBy("place")

    def open(self, blocks: pa.Table, *types: DTypeLike) -> list[np.ndarray]:
        """Deserialize blocks into sender ids followed by the record columns, preserving order per sender."""
        types = (self._place_type, *types)
        if not len(blocks):
            return [np.empty(0, dtype) for dtype in types]
        senders, _, *columns = _deserialize_columns(blocks)
        return [
            column.view(dtype)
            for column, dtype in zip([senders, *columns], types, strict=True)
        ]

    def replies(
        self, blocks: pa.Table, request_shards: np.ndarray, *types: DTypeLike
    ) -> list[np.ndarray]:
        """Return the response columns in request order. Assumes one response per record sent to ``request_shards``."""
        senders, *columns = self.open(blocks, *types)
        indices = np.empty(len(request_shards), np.int64)
        indices[np.argsort(request_shards, kind="stable")] = np.argsort(
            senders, kind="stable"
        )
        return [column[indices] for column in columns]

    def answer(
        self,
        blocks: DataFrame,
        handler: Step,
        *types: DTypeLike,
        thin_out: Step | None = None,
    ) -> DataFrame:
        """Call ``handler(senders, *columns)`` on each shard and send the ``(destinations, *columns)`` it returns."""

        def process_shard(key: tuple, received: pa.Table) -> pa.Table:
            with releasing_memory(received):
                return self.send(key[0].as_py(), *handler(*self.open(received, *types)))

        return self.deliver(blocks, thin_out, *types).applyInArrow(
            process_shard, SHUFFLE_BLOCK_SCHEMA
        )

    @property
    def _place_type(self) -> np.dtype:
        return np.min_scalar_type(self.places)

    def _forwarder(
        self, hop: int, thin_out: Step | None, types: Sequence[DTypeLike]
    ) -> Callable:
        def forward(key: tuple, blocks: pa.Table) -> pa.Table:
            senders, destinations, *columns = _deserialize_columns(blocks)
            if thin_out:
                should_forward, *columns = thin_out(
                    *(
                        column.view(dtype)
                        for column, dtype in zip(columns, types, strict=True)
                    )
                )
                destinations = np.where(
                    should_forward, destinations.view(self._place_type), key[0].as_py()
                )
            return self._parcels([senders, destinations, *columns], hop)

        return forward

    def _parcels(self, columns: list[np.ndarray], hop: int) -> pa.Table:
        senders, destinations = (
            column.view(self._place_type) for column in columns[:2]
        )
        modulus = self.base**hop
        next_hops = senders // modulus * modulus + destinations % modulus
        order = np.argsort(next_hops, kind="stable")
        starts, counts = find_runs(next_hops[order])
        columns, codec = [column.take(order) for column in columns], pa.Codec("zstd", 1)
        data = {
            "place": next_hops[order[starts]].tolist(),
            "records": counts,
            "columns": [
                [
                    codec.compress(column[start:end].view(np.uint8), asbytes=True)
                    for column in columns
                ]
                for start, end in zip(starts, starts + counts, strict=True)
            ],
            "widths": [[column.itemsize for column in columns]] * len(starts),
        }
        return pa.table(data, pa.schema(_SHUFFLE_BLOCK_TYPES))


class DocumentPartitions:
    """Documents partitioned evenly, regardless of skew in sources, ids or duplicates.

    Each step receives a partition as a table of ``doc_id``, ``text``, ``row_key`` and the ``passthrough`` columns,
    sorted deterministically by id, nulls last. All steps in a query reuse one shuffle of the documents.
    """

    def __init__(self, docs: DataFrame, *passthrough: Column):
        spark = docs.sparkSession
        ship_package(spark)
        rows = select_id_and_text(docs, row_key(), *passthrough)
        n_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)
        is_hot_key = (count("*") > 1) & (n_bytes > PILE_SHARE * PACK_BYTES)
        key_stats = rows.groupBy("row_key").agg(
            n_bytes.alias("n_bytes"), is_hot_key.alias("is_pile")
        )
        [(total_bytes, has_hot_keys)] = key_stats.agg(
            F.sum("n_bytes"), bool_or("is_pile")
        ).collect()

        self.post = Post.between(
            max(
                spark.sparkContext.defaultParallelism,
                ceil((total_bytes or 0) / PACK_BYTES),
            )
        )
        partitioned = rows.withColumn("place", pmod("row_key", lit(self.post.places)))
        self._rows = (
            self._spread(partitioned, key_stats.filter("is_pile").select("row_key"))
            if has_hot_keys
            else partitioned
        )

    @property
    def carried(self) -> StructType:
        """The schema of the passthrough columns that each step receives."""
        return self._rows.drop("doc_id", "text", "row_key", "place").schema

    def ask(
        self, build_requests: Callable[[pa.Table], Sequence[np.ndarray]]
    ) -> DataFrame:
        """Call ``build_requests`` on each partition and send the ``(destinations, *columns)`` it returns."""
        router = self.post

        def process_partition(key: tuple, partition: pa.Table) -> pa.Table:
            partition = _sort_partition(partition)
            with releasing_memory(partition):
                return router.send(key[0].as_py(), *build_requests(partition))

        return self._groups().applyInArrow(process_partition, SHUFFLE_BLOCK_SCHEMA)

    def receive(
        self,
        blocks: DataFrame,
        handler: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each partition with its incoming blocks and apply ``handler(partition_id, partition, blocks)``."""

        def process_partition(
            key: tuple, partition: pa.Table, received: pa.Table
        ) -> pa.Table:
            partition = _sort_partition(partition)
            with releasing_memory(partition, received):
                return handler(key[0].as_py(), partition, received)

        return (
            self._groups()
            .cogroup(self.post.deliver(blocks))
            .applyInArrow(process_partition, schema)
        )

    def _groups(self) -> GroupedData:
        return self._rows.select("*").groupBy("place")

    def _spread(self, partitioned: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Redistribute hot keys by row number, since hashing cannot separate identical rows.

        The assignment is nondeterministic, so it is materialized to keep it stable across retries.
        """
        hot_key_lookup = Lookup(materialize(hot_keys), ["row_key"])
        partition_id = pmod(
            monotonically_increasing_id() + F.hash(spark_partition_id()),
            lit(self.post.places),
        )
        rebalanced = materialize(
            hot_key_lookup.join(partitioned, "left_semi").withColumn(
                "place", partition_id
            )
        )
        return (
            hot_key_lookup.join(partitioned, "left_anti")
            .unionByName(rebalanced)
            .select(*partitioned.columns)
        )


def get_sortable_ids(partition: pa.Table) -> np.ndarray:
    """Return a partition's document ids, replacing nulls with the maximum int64 so they sort last."""
    return partition["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _sort_partition(partition: pa.Table) -> pa.Table:
    return partition.sort_by(
        [("doc_id", "ascending"), ("row_key", "ascending")]
    ).combine_chunks()


def _deserialize_columns(blocks: pa.Table) -> list[np.ndarray]:
    codec = pa.Codec("zstd")
    counts = blocks["records"].to_pylist()
    payloads = blocks["columns"].to_pylist()
    columns = []
    for width, chunks in zip(
        blocks["widths"][0].as_py(), zip(*payloads, strict=True), strict=True
    ):
        raw = (
            codec.decompress(chunk, n * width, asbytes=True)
            for chunk, n in zip(chunks, counts, strict=True)
        )
        columns.append(np.frombuffer(b"".join(raw), f"V{width}"))
    return columns

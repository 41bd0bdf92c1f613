"""Near-duplicate document detection using the Jaccard similarity of word shingles.

``VoronoiJoin`` finds the links. Unrelated texts are all at distance 1 from each other, so pivots cannot separate
them. Instead of starting from a single region, the join starts from *candidate components* (``island``) that no
link can cross. These come from prefix filtering: two similar sets must share one of the rarest shingles of each,
so each document is connected to its *anchors* (``holders``), the first documents containing its rarest shingles.
Texts built from common passages can chain an entire corpus into one component. When it is cheaper to do so, a
component is therefore split into one region per anchor, and each document is replicated to the regions of all
its anchors.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
)

from viewmart.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from viewmart.llm.links import resolve_groups
from viewmart.llm.packs import DocumentPartitions, Post, get_sortable_ids
from viewmart.llm.shingles import ShingleSets
from viewmart.llm.texts import row_key
from viewmart.llm.voronoi_join import VoronoiJoin, worst_case_cost
from viewmart.operators.graph import connected_components
from viewmart.operators.skew import lookup_join
from viewmart.workspace import materialize, materialize_and_release

_PROFILE_SCHEMA = "doc_id long, row_key long, n_shingles long, node string, holders array<string>, text string"


def jaccard_groups(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.75, count_links: bool = True
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and, if ``count_links`` is set, ``n_links`` (links to other rows). The join is exact except for
    64-bit shingle hash collisions. Counting links compares all pairs in a loose cluster of near-duplicates,
    which grouping alone avoids.

    A text with fewer than ``n_words`` words is a single shingle. Texts that are null or have no words are never
    linked. Each row is a separate document, so duplicate rows link to each other. A null id is used as
    ``component_id`` only if the group has no other id.
    """
    grouped_df = _assign_groups(docs, n_words, threshold, count_links)
    groups = grouped_df.select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), "n_links"
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_groups`` group, preserving all columns.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    grouped_df = _assign_groups(docs, n_words, threshold, count_links=False)
    representatives = materialize(
        grouped_df.where(col("identity") == col("leader")).select("identity").distinct()
    )
    keyed_df = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), row_key()
    )
    retained_df = lookup_join(
        keyed_df.select("row", _row_identity()),
        representatives,
        ["identity"],
        "left_semi",
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return retained_df.withColumn("turn", row_number).where("turn = 1").select("row.*")


def _assign_groups(
    docs: DataFrame, n_words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity``, ``n_shingles``, ``n_links`` and its group ``leader``'s identity."""
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    partitions = DocumentPartitions(docs)
    finder = _RareShingleFinder(partitions.post, n_words, min_similarity)
    doc_freqs = partitions.post.answer(
        partitions.ask(finder.list_shingles),
        _count_document_frequencies,
        np.uint32,
        np.uint32,
        np.int64,
    )
    profiles = materialize_and_release(
        partitions.receive(doc_freqs, finder.profile, _PROFILE_SCHEMA)
    ).select("*", _row_identity())

    candidates_df = profiles.where(col("node").isNotNull())
    nodes = materialize_and_release(
        candidates_df.groupBy("node").agg(
            count("*").alias("copies"),
            F.min("identity").alias("first"),
            *[first(name).alias(name) for name in ("n_shingles", "holders", "text")],
        )
    )
    link_results = VoronoiJoin(n_words, min_similarity, count_links).findings(
        _assign_candidate_regions(nodes)
    )

    doc_columns = ["doc_id", "identity", "n_shingles"]
    linked_df = lookup_join(
        candidates_df.select(*doc_columns, "node"),
        resolve_groups(nodes, link_results),
        ["node"],
    )
    singletons_df = profiles.where(col("node").isNull()).select(
        *doc_columns, lit(0), "identity"
    )
    return linked_df.select(*doc_columns, "n_links", "leader").union(singletons_df)


def _row_identity() -> Column:
    """Build a composite key that identifies a row and sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("is_unnamed"), "doc_id", "row_key"
    ).alias("identity")


def _assign_candidate_regions(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``region``, with the ``earlier`` regions that also contain them."""
    primary_anchor = col("holders")[0]
    edges = nodes.select(primary_anchor.alias("a"), explode("holders").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "home")
    node_components = lookup_join(
        nodes.select("node", "n_shingles", "holders", primary_anchor.alias("home")),
        components,
        ["home"],
        "left",
    )

    # Position (`seat`) 0 assigns a node to its whole component; later positions assign it to its anchors' regions.
    component_id = coalesce("component", "home")
    exploded_regions = posexplode(array_prepend("holders", component_id)).alias(
        "seat", "region"
    )
    assignments = materialize(
        node_components.select(
            "node", "n_shingles", component_id.alias("island"), exploded_regions
        )
    )
    assignments = assignments.withColumn("is_parted", col("seat") > 0)
    layout_keys = ["island", "is_parted"]
    regions = assignments.groupBy(*layout_keys, "region").agg(
        count("*").alias("n_nodes"), worst_case_cost().alias("work")
    )
    regions = materialize(regions.where("n_nodes > 1"))
    cheapest_layouts = regions.groupBy("island").agg(
        min_by("is_parted", struct("work", "is_parted")).alias("is_parted")
    )
    selected_df = lookup_join(
        assignments,
        lookup_join(regions, cheapest_layouts, layout_keys, "left_semi"),
        [*layout_keys, "region"],
        "left_semi",
    )

    earlier_regions = (
        F.slice("holders", 1, greatest(col("seat") - 1, lit(0)))
        .cast("array<long>")
        .alias("earlier")
    )
    members = nodes.join(selected_df.select("node", "seat", "region"), "node")
    return materialize_and_release(
        members.select(
            "region", "node", "copies", "n_shingles", "text", earlier_regions
        )
    )


@dataclass(frozen=True)
class _RareShingleFinder:
    """Per-partition steps that find each document's rarest shingles."""

    post: Post
    n_words: int
    threshold: Fraction

    def list_shingles(self, partition: pa.Table) -> tuple[np.ndarray, ...]:
        """List a partition's distinct shingles, each with its document frequency and first document id.

        Within a shard, shingles are keyed by 32 bits. A collision inflates the frequency equally for every
        document containing either shingle, which can merge candidate components but never splits them.
        """
        sets = ShingleSets.of(partition["text"], self.n_words)
        codes, shingles = pd.factorize(sets.hashes)
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        doc_freqs = np.bincount(codes).astype(np.uint32)
        first_doc_ids = get_sortable_ids(partition).repeat(sets.sizes)[is_first]
        return (
            self.post.shard_of(shingles),
            (shingles >> 32).astype(np.uint32),
            doc_freqs,
            first_doc_ids,
        )

    def profile(
        self, _: int, partition: pa.Table, shuffle_blocks: pa.Table
    ) -> pa.Table:
        """Return one row per document, populating ``node``, ``holders`` and ``text`` only for link candidates."""
        sets = ShingleSets.of(partition["text"], self.n_words)
        codes, shingles = pd.factorize(sets.hashes)
        doc_freqs, first_doc_ids = self.post.replies(
            shuffle_blocks, self.post.shard_of(shingles), np.uint32, np.int64
        )

        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        prefix_lengths = sets.sizes - min_overlap + 1
        n_unshared = np.bincount(
            lengths_to_segment_ids(sets.sizes)[(doc_freqs == 1)[codes]],
            minlength=len(partition),
        )
        is_candidate = (sets.sizes > 0) & (n_unshared < prefix_lengths)

        nodes = [None] * len(partition)
        anchors = [None] * len(partition)
        offsets = lengths_to_offsets(sets.sizes)
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[row], offsets[row + 1])
            prefix_codes = codes[doc_slice][
                np.argsort(doc_freqs[codes[doc_slice]], kind="stable")[
                    n_unshared[row] : prefix_lengths[row]
                ]
            ]
            nodes[row] = blake2b(sets.hashes[doc_slice], digest_size=16).hexdigest()
            anchors[row] = [
                str(doc_id) for doc_id in np.unique(first_doc_ids[prefix_codes])
            ]
        profiles = {
            "doc_id": partition["doc_id"],
            "row_key": partition["row_key"],
            "n_shingles": sets.sizes,
            "node": pa.array(nodes, pa.string()),
            "holders": pa.array(anchors, pa.list_(pa.string())),
            "text": pc.if_else(is_candidate, partition["text"], None),
        }
        return pa.table(profiles)


def _count_document_frequencies(
    packs, shingles, n_holders, first_holders
) -> tuple[np.ndarray, ...]:
    """For each record, return its shingle's global document frequency and first document id (0 if unshared)."""
    codes, unique_shingles = pd.factorize(shingles)
    doc_freqs = (
        np.bincount(codes, n_holders)
        .clip(max=np.iinfo(np.uint32).max)
        .astype(np.uint32)
    )
    first_doc_ids = np.full(len(unique_shingles), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, codes, first_holders)
    return packs, doc_freqs[codes], np.where(doc_freqs > 1, first_doc_ids, 0)[codes]

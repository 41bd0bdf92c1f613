"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

To upsample a source by 1.3, each document is included once, plus a second time with probability 0.3. Independent
sampling would miss the target by many documents. Pivotal rounding instead moves probability between two documents
with fractional copy counts, preserving their combined expected word count, until one count is an integer. Each
block leaves at most one fractional document per source, and these residuals are resolved by a tree reduction.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from viewmart.llm.arrays import mix64, find_runs, combine_chunks
from viewmart.llm.texts import row_key, word_count
from viewmart.operators.ordering import with_row_index
from viewmart.operators.skew import lookup_join, get_shuffle_partitions
from viewmart.workspace import materialize, ship_package

# Documents rounded per block, and the number of blocks merged into one at each level of the tree reduction.
BLOCK_ROWS = 100_000
TREE_FAN_IN = 64

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget`` times the corpus word count.

    ``weights`` is either a mapping from ``source`` to weight (unlisted sources get 0), or a sequence assigned
    round-robin to the sources in code point order, nulls last. The budget is allocated by weight. Each target is
    capped at ``max_repeats`` times its source's word count, and the excess is redistributed to the other sources.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``copies``. Each source is within half a document of its target, and the result is deterministic
    for a given seed. Null is treated as a regular source. Texts that are null or have no words get zero copies.
    Rows with the same id, text and source are rounded as a single sampling unit.
    """
    rows = _explode_units(_round_copy_counts(docs, weights, budget, max_repeats, seed))
    return rows.select(
        "unit.doc_id", "unit.origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns."""
    copies = (
        _round_copy_counts(docs, weights, budget, max_repeats, seed)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    sampled = lookup_join(
        docs.select(struct("*").alias("row"), _sampling_unit_key()), copies, ["unit"]
    )
    return sampled.withColumn("turn", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _sampling_unit_key() -> Column:
    """Build the sampling unit's join key. Using a struct makes joins null-safe on id and source."""
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    return struct(
        row_key(), col("doc_id").cast("long").alias("doc_id"), source_key
    ).alias("unit")


def _explode_units(units: DataFrame) -> DataFrame:
    """Explode each unit into ``n_rows`` rows, splitting units larger than a block across tasks."""
    n_rows = col("n_rows")
    blocks = (
        units.filter(n_rows > BLOCK_ROWS)
        .withColumn("start", explode(sequence(lit(0), n_rows - 1, lit(BLOCK_ROWS))))
        .repartition(get_shuffle_partitions(units.sparkSession), "unit", "start")
        .withColumn("n_rows", least(n_rows - col("start"), lit(BLOCK_ROWS)))
    )
    bounded = units.filter(n_rows <= BLOCK_ROWS).unionByName(blocks.drop("start"))
    return bounded.withColumn("turn", explode(sequence(lit(1), n_rows)))


def _round_copy_counts(
    docs: DataFrame, weights: Weights, budget: float, max_repeats: float, seed: int
) -> DataFrame:
    if (
        min(
            budget,
            max_repeats,
            *(weights.values() if isinstance(weights, Mapping) else weights),
        )
        < 0
        or not weights
    ):
        raise ValueError(
            "Give some weights; neither they nor budget or max_repeats may be negative"
        )
    ship_package(docs.sparkSession)
    doc_sizes = docs.select(_sampling_unit_key(), word_count(col("text")).alias("size"))
    units = materialize(
        doc_sizes.groupBy("unit", "size").agg(count("*").alias("n_rows"))
    )
    units = units.withColumns(
        {"origin": col("unit.origin"), "words": col("size") * col("n_rows")}
    )
    sources = _with_source_weights(
        units.groupBy("origin").agg(F.sum("words").alias("source_size")), weights
    )

    pending = lookup_join(
        units, _with_targets(sources, budget, max_repeats), ["origin"]
    ).withColumns(
        {
            "copies": when(col("words") > 0, col("rate")).otherwise(0.0),
            "lot": xxhash64("unit", lit(seed)),
        }
    )
    n_blocks = TREE_FAN_IN * (units.count() // (TREE_FAN_IN * BLOCK_ROWS) + 1)
    merge_factor = 1
    resolved = []
    while True:
        # Subpartition merged blocks by source to keep the load per task bounded.
        block = floor(pmod("lot", lit(n_blocks)) / merge_factor) * merge_factor + pmod(
            xxhash64("origin"), lit(merge_factor)
        )
        blocks = pending.withColumns(
            {"block": block, "lot_now": xxhash64("lot", lit(merge_factor))}
        )
        rounded = materialize(
            blocks.groupBy("block").applyInArrow(_round_block, blocks.schema)
        )
        if merge_factor >= n_blocks:
            all_units = reduce(DataFrame.unionByName, resolved, rounded)
            return all_units.withColumn("copies", F.round("copies").cast("long"))
        is_integer = col("copies") == floor("copies")
        resolved.append(rounded.filter(is_integer))
        pending = rounded.filter(~is_integer)
        merge_factor = merge_factor * TREE_FAN_IN


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        map_args = [
            lit(x)
            for name, weight in weights.items()
            if name is not None
            for x in (name, float(weight))
        ]
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            create_map(*map_args)[source]
        )
        return materialize(
            sources.withColumn("weight", coalesce(weight.cast("double"), lit(0.0)))
        )
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        (col("position") % len(weights)).cast("int"),
    )
    return with_row_index(sources, [source.asc_nulls_last()]).withColumn(
        "weight", round_robin_weight
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Compute each source's word target and sampling rate, redistributing the excess from capped sources."""
    max_words = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words < words_per_weight * weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        [(next_estimate,)] = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).collect()
        if next_estimate is None or next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    target = least(max_words, words_per_weight * weight)
    rate = try_divide(target, "source_size")
    return sources.select(
        "origin", "source_size", target.alias("target"), rate.alias("rate")
    )


def _round_block(block: pa.Table) -> pa.Table:
    """Round all but at most one ``copies`` value per source, longest documents first to keep the residual small."""
    sources = (
        combine_chunks(block["origin"])
        .field("source")
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    word_counts = block["words"].to_numpy()
    hashes = block["lot_now"].to_numpy()
    order = np.lexsort((hashes, -word_counts, sources))
    draws = (mix64(hashes.view(np.uint64)) >> 11) / 2**53
    probs, copies = np.modf(block["copies"].to_numpy())
    for rows in np.split(order, find_runs(sources[order])[0][1:]):
        copies[rows] += pivotal_rounding(
            probs[rows].tolist(), word_counts[rows].tolist(), draws[rows].tolist()
        )
    return block.set_column(block.column_names.index("copies"), "copies", [copies])


def pivotal_rounding(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of ``probs`` to 0 or 1, given one uniform random draw per element.

    Preserves each element's expected value and the sum of the probabilities weighted by ``sizes``.
    """
    probs, pivot = list(probs), None
    for i, draw in enumerate(draws):
        if not 0 < probs[i] < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        gain = min((1 - probs[pivot]) * sizes[pivot], probs[i] * sizes[i])
        loss = min(probs[pivot] * sizes[pivot], (1 - probs[i]) * sizes[i])
        winner, loser = (pivot, i) if draw * (gain + loss) < loss else (i, pivot)
        mass = probs[pivot] * sizes[pivot] + probs[i] * sizes[i]
        probs[winner] = min(mass / sizes[winner], 1.0)
        probs[loser] = min(max(mass - sizes[winner], 0.0) / sizes[loser], 1.0)
        pivot = next((row for row in (winner, loser) if 0 < probs[row] < 1), None)
    return probs

"""Optimize a table's file layout for faster reads through compaction and Z-ordering. The data is unchanged."""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    lit,
    mode,
    monotonically_increasing_id,
    when,
)

from viewmart.functions.values import array_literal
from viewmart.sources.folders import ParquetFolder
from viewmart.sources.table import Table
from viewmart.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Batch limits that bound the shuffle size of each Spark job: 1 TB at the default file size.
STEP_FILES = 8192
STEP_PARTITIONS = 64
# Approximate maximum rows Z-ordered per task. Decompressed rows take many times their size on disk.
RUN_ROWS = 1_000_000

_MAX_RANK_BITS = 14
# Z-value bits beyond those needed to identify a file, used to sort rows within the file.
_EXTRA_Z_ORDER_BITS = 6
_SAMPLE_ROWS_PER_FILE = 128
_CLUSTERED_MARKER = "_clustered"


def file_ranges(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return per-file data skipping statistics: size, row count, and the ``min_`` and ``max_`` of ``columns``."""
    min_max_aggs = []
    for name in columns:
        min_max_aggs += [
            F.min(name).alias(f"min_{name}"),
            F.max(name).alias(f"max_{name}"),
        ]
    df = table.folder().scan([""], "file_path", "file_size")
    # String min/max makes Spark sort all rows, unless an aggregate such as mode forces object hash aggregation.
    file_size = mode("file_size").alias("file_size")
    return df.groupBy("file_path").agg(
        file_size, F.count("*").alias("row_count"), *min_max_aggs
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str | None]:
    """Compact small files into files of about ``target_bytes`` and return the rewritten partitions.

    A partition is skipped unless its file count can be at least halved. Files are coalesced without a
    shuffle. Partitions are replaced in batches, so an interrupted run keeps its completed partitions.
    """
    file_sizes = table.folder().files()
    targets = {
        partition: _target_file_count(sizes, target_bytes)
        for partition, sizes in file_sizes.items()
    }
    targets = {
        partition: files
        for partition, files in targets.items()
        if len(file_sizes[partition]) >= 2 * files
    }

    def coalesce_partitions(folder: ParquetFolder) -> list[DataFrame]:
        # Otherwise Spark runs a union of single-partition inputs as one task, which then sorts the whole table.
        folder = folder.with_settings({"spark.sql.unionOutputPartitioning": "false"})
        batches = _batch_partitions(targets, STEP_FILES)
        return [
            reduce(
                DataFrame.union,
                [folder.rows([p]).coalesce(files) for p, files in b.items()],
            )
            for b in batches
        ]

    if targets:
        table.rearrange(targets, coalesce_partitions)
    return list(targets)


def cluster(
    table: Table,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    batch_size: int = STEP_FILES,
) -> list[str | None]:
    """Z-order each partition by ``columns`` into files of about ``target_bytes``. Return the rewritten partitions.

    Each file then covers a narrow range of every clustering column, and a partition below the target size
    becomes one file. Partitions unchanged since they were last clustered with the same settings are skipped.

    All boundaries come from a single sample. Data is sorted in batches of about ``batch_size`` files: whole
    partitions, or ranges of the first column for an unpartitioned table. In an unpartitioned table, a file with
    more than ``RUN_ROWS`` rows consists of sorted runs concatenated in arbitrary order.
    """
    folder = table.folder()
    if missing_columns := set(columns) - set(folder.schema.names):
        raise ValueError(f"{table.path} has no columns {sorted(missing_columns)}")

    def build_marker(
        partition: str | None, sizes: Mapping[str, int]
    ) -> tuple[str, str]:
        digest = sha256(
            json.dumps([list(columns), target_bytes, sizes]).encode()
        ).hexdigest()
        return f"{folder.subfolder(partition)}/{_CLUSTERED_MARKER}", digest

    targets = {}
    for partition, sizes in folder.files().items():
        marker_path, digest = build_marker(partition, sizes)
        if folder.storage.read_text(marker_path) != digest:
            targets[partition] = _target_file_count(sizes, target_bytes)

    order = [name for name in columns if name != folder.partition_by]
    for batch in _batch_partitions(targets, batch_size):
        table.rearrange(
            batch,
            lambda source, files=batch: _z_order_partitions(
                source, files, order, batch_size
            ),
        )
        for partition, sizes in folder.files().items():
            if partition in batch:
                marker_path, digest = build_marker(partition, sizes)
                folder.storage.write(marker_path, digest.encode())
    return list(targets)


def with_z_value(
    rows: DataFrame, boundaries: Mapping[str, Column], bits: int, name: str
) -> DataFrame:
    """Add a Z-value that interleaves the bits of each column's rank, preserving locality in every column.

    ``boundaries`` maps each column to an array of the lower bounds of its ``2 ** bits`` buckets. A row's rank is
    its bucket index, found by a binary search that yields one bit per step. Nulls sort first.
    """
    rank_columns = {column: f"_rank_{column}" for column in boundaries}
    rows = rows.withColumns(
        {col_name: lit(0) for col_name in (name, *rank_columns.values())}
    )
    for bit in reversed(range(bits)):
        z_value, updated_ranks = col(name), {}
        for column, rank in rank_columns.items():
            midpoint = col(rank) + (1 << bit)
            in_upper_half = col(column) >= F.get(boundaries[column], midpoint)
            z_value = z_value * 2 + when(in_upper_half, 1).otherwise(0)
            updated_ranks[rank] = when(in_upper_half, midpoint).otherwise(col(rank))
        rows = rows.withColumns({name: z_value, **updated_ranks})
    return rows.drop(*rank_columns.values())


def _target_file_count(sizes: Mapping[str, int], target_bytes: int) -> int:
    return ceil(sum(sizes.values()) / target_bytes)


def _batch_partitions(files: Mapping, batch_size: int) -> Iterator[dict]:
    """Batch per-partition file counts, ending a batch at ``batch_size`` files or ``STEP_PARTITIONS`` partitions."""
    batch = {}
    for partition, count in files.items():
        batch[partition] = count
        if sum(batch.values()) >= batch_size or len(batch) == STEP_PARTITIONS:
            yield batch
            batch = {}
    if batch:
        yield batch


def _z_order_partitions(
    folder: ParquetFolder, files: Mapping, order: Sequence[str], batch_size: int
) -> list[DataFrame]:
    """Z-order partitions into roughly their target file counts, in batches of about ``batch_size`` files."""
    partitions = array_literal([partition or "" for partition in files], "string")
    partition_index = (
        array_position(partitions, coalesce(folder.partition().cast("string"), lit("")))
        - 1
    )
    df = folder.rows(files)
    counts = list(files.values())
    rows_per_file = max(df.count(), 1) / sum(counts)
    fraction = min(1.0, _SAMPLE_ROWS_PER_FILE / rows_per_file)
    # Partitioned writes sort each file's rows anyway, so splitting into sorted runs would save nothing.
    runs = 1 if folder.partition_by else ceil(rows_per_file / RUN_ROWS)
    df = df.withColumn("_partition", partition_index.cast("int"))
    sample = materialize(
        df.select("_partition", *order).sample(fraction=fraction, seed=0)
    )

    n_ranges = (
        ceil(sum(counts) / batch_size) if order and not folder.partition_by else 1
    )
    batches = []
    for in_range, weight in (
        _split_into_ranges(sample, order[0], n_ranges)
        if n_ranges > 1
        else [(lit(True), 1.0)]
    ):
        range_sample = _collect_sample(sample.filter(in_range), order)
        z_df, n_files = _cut_at_cells(
            df.filter(in_range),
            range_sample,
            order,
            [ceil(n * weight) for n in counts],
            runs,
        )
        # The writer would override any sort order that does not start with the partition column.
        sorted_df = z_df.sortWithinPartitions(
            *filter(None, [folder.partition_by]), "_z", *order
        )
        output_df = (
            sorted_df.repartitionById(n_files, "_file") if runs > 1 else sorted_df
        )
        batches.append(output_df.select(*folder.schema.names))
    return batches


def _split_into_ranges(
    sample: DataFrame, column: str, count: int
) -> list[tuple[Column, float]]:
    """Split a column into about ``count`` ranges and return each range's predicate and fraction of rows."""
    fraction = min(1.0, _SAMPLE_ROWS_PER_FILE * count / max(sample.count(), 1))
    subsample = _collect_sample(sample.sample(fraction=fraction, seed=1), [column])
    values = subsample.sort_by(column)[f"_text_{column}"].drop_null().to_pylist()
    # A value frequent enough to span several ranges gets a single range, starting at its first occurrence.
    split_indices = sorted(
        {values.index(value) for value in values[:: max(1, ceil(len(values) / count))]}
        - {0}
    )
    bounds = [
        lit(values[index]).cast(sample.schema[column].dataType)
        for index in split_indices
    ]
    lower_filters = [lit(True), *[col(column) >= bound for bound in bounds]]
    upper_filters = [
        *[(col(column) < bound) | col(column).isNull() for bound in bounds],
        lit(True),
    ]
    sizes = [
        end - start
        for start, end in pairwise(
            [len(values) - len(subsample), *split_indices, len(values)]
        )
    ]
    weights = [max(size, 1) / max(len(subsample), 1) for size in sizes]
    return [
        (lower & upper, weight)
        for lower, upper, weight in zip(
            lower_filters, upper_filters, weights, strict=True
        )
    ]


def _collect_sample(sample: DataFrame, columns: Sequence[str]) -> pa.Table:
    """Collect a sample to Arrow, adding a string copy of each of ``columns`` that Spark can cast back."""
    return sample.select(
        "*", *[col(name).cast("string").alias(f"_text_{name}") for name in columns]
    ).toArrow()


def _cut_at_cells(
    rows: DataFrame,
    sample: pa.Table,
    order: Sequence[str],
    files: Sequence[int],
    runs: int,
) -> tuple[DataFrame, int]:
    """Add ``_z`` and ``_file`` columns and repartition to about ``runs`` tasks per file.

    ``files`` is the approximate file count for each ``_partition``. Returns the DataFrame and the total file count.
    """
    bits = min(
        _MAX_RANK_BITS,
        max(
            1,
            min(max(files).bit_length() + _EXTRA_Z_ORDER_BITS, 30)
            // max(len(order), 1),
        ),
    )
    dtypes, boundaries, z_values = (
        dict(rows.dtypes),
        {},
        np.zeros(len(sample), np.int64),
    )
    for bit_offset, column in enumerate(reversed(order)):
        values = sample.sort_by(column)[f"_text_{column}"].drop_null()
        boundary_indices = (
            np.arange(2 ** bits if len(values) else 0) * len(values) // 2**bits
        )
        boundaries = {
            column: array_literal(
                values.take(boundary_indices).to_pylist(), dtypes[column]
            )
        } | boundaries
        ranks = (
            boundary_indices.searchsorted(pc.rank(sample[column], tiebreaker="max")) - 1
        )
        for bit in range(bits):
            z_values |= (
                np.where(sample[column].is_valid(), ranks, 0) >> bit & 1
            ) << bit * len(order) + bit_offset

    z_samples = [
        z_values[sample["_partition"].to_numpy() == index]
        for index in range(len(files))
    ]
    n_files, file_id = _assign_z_buckets(z_samples, bits * len(order), files)
    z_df = with_z_value(rows, boundaries, bits, "_z").withColumn(
        "_row", monotonically_increasing_id()
    )
    n_runs, run_id = _assign_z_buckets(
        z_samples, bits * len(order), [count * runs for count in files]
    )
    return z_df.withColumn("_file", file_id).repartitionById(n_runs, run_id), n_files


def _assign_z_buckets(
    z_samples: Sequence[np.ndarray], z_bits: int, counts: Sequence[int]
) -> tuple[int, Column]:
    """Bucket each partition by its sampled Z-values. Return the total bucket count and a bucket ID expression.

    ``counts`` is the approximate bucket count per partition. Each bucket lies within one cell, a range of ``_z``
    with a common bit prefix. The Z-order curve jumps between cells, so a file spanning two would cover wide value
    ranges. Dense cells are distributed round-robin over several buckets. A partition has no more cells than buckets.
    """
    shifts, cell_offsets, cell_buckets = [], [], []
    for z_values, count in zip(z_samples, counts, strict=True):
        cell_bits = min(count.bit_length() - 1, z_bits)
        shifts.append(z_bits - cell_bits)
        cell_offsets.append(len(cell_buckets))
        cell_sizes = np.bincount(z_values >> shifts[-1], minlength=2**cell_bits)
        cell_buckets += [
            max(1, round(count * size / max(len(z_values), 1))) for size in cell_sizes
        ]

    def get(values: Sequence[int], index: Column | str) -> Column:
        return F.get(array_literal(values, "int"), index)

    cell = get(cell_offsets, "_partition") + call_function(
        "shiftright", col("_z"), get(shifts, "_partition")
    )
    return sum(cell_buckets), get(np.cumsum([0, *cell_buckets]), cell) + (
        col("_row") % get(cell_buckets, cell)
    ).cast("int")

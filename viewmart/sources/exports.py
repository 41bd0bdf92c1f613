"""File exports for consumers outside this library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def export(
    df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    compression: str = "zstd",
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``df`` with Spark's standard writer, in any format the deployment supports.

    A partitioned export in ``overwrite`` mode replaces only the partitions present in ``df``.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.save(
        output_dir, format=file_format, mode=mode, compression=compression, **options
    )

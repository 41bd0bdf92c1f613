"""Read and write Parquet directories in Spark's Hive-style partition layout."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructType

from viewmart.sources.storage import Storage, literal

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Types whose values round-trip through a partition directory name.
_PARTITION_TYPES = (BooleanType, DateType, IntegralType)
_HIDDEN_FILE_PATTERN = re.compile(r"[_.].*")


@dataclass(frozen=True)
class ParquetFolder:
    """A directory of Parquet files sharing one ``schema``, optionally partitioned by ``partition_by``.

    A partition is identified by its value or by the string form used in its directory name. An unpartitioned
    directory is treated as a single partition, ``None``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    @cached_property
    def storage(self) -> Storage:
        return Storage(self.spark, self.path)

    def with_settings(self, settings: Mapping[str, str]) -> "ParquetFolder":
        """Return a copy bound to a cloned session, so ``settings`` apply only to DataFrames read from the copy."""
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        for key, value in settings.items():
            session.conf.set(key, value)
        return replace(self, spark=session)

    def partition(self) -> Column:
        """Return the partition column, or a null literal if unpartitioned."""
        return col(self.partition_by) if self.partition_by else lit(None).cast("int")

    def subfolder(self, partition) -> str:
        """Return a partition's directory, relative to ``path``."""
        partition_value = (
            _NULL_PARTITION if partition is None else str(partition).lower()
        )
        return f"{self.partition_by}={partition_value}" if self.partition_by else ""

    def files(self) -> dict[str | None, dict[str, int]]:
        """List data file names and sizes by partition, without opening the files."""
        files_by_partition = defaultdict(dict)
        for name, size in self.storage.files(skip=_HIDDEN_FILE_PATTERN).items():
            partition_value = name.rpartition("/")[0].partition("=")[2]
            files_by_partition[
                None if partition_value in ("", _NULL_PARTITION) else partition_value
            ][name] = size
        return dict(files_by_partition)

    def rows(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        subdirs = (
            [""] if partitions is None else sorted(set(map(self.subfolder, partitions)))
        )
        return self.scan(filter(self.storage.exists, subdirs))

    def scan(self, names: Iterable[str], *metadata_cols: str) -> DataFrame:
        """Read the given files or subdirectories, optionally with ``file_path`` and ``file_size`` metadata columns."""
        if paths := [literal(self.storage.path(name)) for name in names]:
            df = self.spark.read.load(
                paths, format="parquet", schema=self.schema, basePath=self.path
            )
        else:
            null_metadata = lit(None).cast(
                "struct<file_path: string, file_size: bigint>"
            )
            df = empty_frame(self.spark, self.schema).withColumn(
                "_metadata", null_metadata
            )
        return df.select(
            *self.schema.names, *[f"_metadata.{name}" for name in metadata_cols]
        )

    def check(self, df: DataFrame) -> None:
        """Validate that ``df`` matches the schema and that the partition column has a supported type."""
        expected = {field.name: field.dataType.simpleString() for field in self.schema}
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"{self.path} has the columns {expected}, not {dict(df.dtypes)}"
            )
        if self.partition_by and not isinstance(
            self.schema[self.partition_by].dataType, _PARTITION_TYPES
        ):
            raise TypeError(
                f"Partition by a date, integer or boolean column, not by {self.partition_by!r}"
            )

    def write(self, df: DataFrame, mode: str, **options) -> None:
        """Validate and write ``df`` with the given Spark save mode. Each task writes its own files."""
        self.check(df)
        writer = df.select(*self.schema.names).write.mode(mode).options(**options)
        writer.parquet(self.path, partitionBy=self.partition_by, compression="zstd")


def rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance ``df`` so that a small partition becomes one file and a large one is split across tasks.

    Otherwise, each task writes one file per partition it has rows for. Skipping the shuffle is cheaper
    when there are few partitions or the rows are already clustered by partition.
    """
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_struct(schema)
    ]
    return spark.range(0).select(*columns).limit(0)

"""Register stored tables in the Spark catalog for SQL users and dashboards."""

from viewmart.sources.table import Table


def publish(
    table: Table, database: str, name: str, database_location: str | None = None
) -> str:
    """Register ``table`` as the external table ``database.name`` without copying data, and return that name.

    The database and table are created if missing. Publish again after a refresh to sync new partitions. An existing
    external table with another location is repointed to this one. Names and locations are bound as parameters,
    never interpolated into the SQL, and storage credentials stay in the session configuration.
    """
    spark = table.spark
    full_name = f"{database}.{name}"
    folder = table.folder()
    params = {
        "database": database,
        "home": database_location,
        "name": full_name,
        "files": table.path,
    }
    location_clause = " LOCATION :home" if database_location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database){location_clause}", params
    )

    if spark.catalog.tableExists(full_name):
        details = {
            key: value
            for key, value, _ in spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name)", params
            ).collect()
        }
        if details.get("Type") != "EXTERNAL" or dict(
            spark.table(full_name).dtypes
        ) != dict(folder.rows([]).dtypes):
            raise ValueError(
                f"{full_name} exists, and is not an external table with the columns of {table.path}"
            )
        if Table(spark, details["Location"]).path != table.path:
            spark.sql("DROP TABLE IDENTIFIER(:name)", params)

    partition_clause = (
        f"PARTITIONED BY (`{folder.partition_by}`)" if folder.partition_by else ""
    )
    table_ddl = (
        f"({folder.schema.toNullable().toDDL()}) USING parquet {partition_clause}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl} LOCATION :files",
        params,
    )
    if folder.partition_by:
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", params)
    spark.catalog.refreshTable(full_name)
    return full_name

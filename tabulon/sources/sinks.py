"""Publishing results: session views and catalog tables.

Tables are external tables under the shared work folder. Every write goes to a fresh version
folder first. Only when it is complete does the catalog entry move there, so a failed write
leaves the table as it was. Earlier versions stay in place; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view (replacing any view of that name) and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def qualified(name: str, database: str = "default") -> str:
    """Fully qualified table name, so a session view of the same name cannot shadow it."""
    return f"spark_catalog.{database}.{name}"


def publish_table(df: DataFrame, name: str, path: str | None = None,
                  database: str = "default", partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Create a catalog table from ``df`` or replace its contents; return the stored table.

    The table is read back by its qualified name. ``path`` overrides the fresh version
    folder.
    """
    spark: SparkSession = df.sparkSession
    location = path or fresh_path(spark, f"tables/{database}.{name}")
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    table = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(qualified(name, database))


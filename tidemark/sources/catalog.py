"""Named catalog tables over Parquet folders.

The tables are external: the catalog holds a name and a folder. A table is replaced by writing a new folder
and pointing the name to it, so readers see the old rows or the new ones and never a part, and a job can
read a table while it writes its next state. Dropping such a table forgets the name and keeps the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.tables import write_parquet


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name IN ('Location', 'Type')").collect()
    return {r.col_name: r.data_type for r in rows}


def location(spark: SparkSession, name: str) -> str | None:
    """The folder that a named table reads, or None if there is no such table."""
    return _details(spark, name)["Location"] if spark.catalog.tableExists(name) else None


def forget(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop named tables that exist. A table that owns its files is refused, since they would be lost."""
    names = [n for n in names if spark.catalog.tableExists(n)]
    owned = [n for n in names if _details(spark, n)["Type"] != "EXTERNAL"]
    if owned:
        raise ValueError(f"these tables own their files and are not dropped: {', '.join(owned)}")
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def point_to(spark: SparkSession, name: str, path: str) -> None:
    """Make the table ``name`` read the folder ``path``, creating it if it does not exist."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_quoted(path)}")


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the folder ``path``, point the table ``name`` to it and return the table."""
    write_parquet(df, path, mode="overwrite")
    point_to(df.sparkSession, name, path)
    return df.sparkSession.table(name)


def create_if_absent(spark: SparkSession, name: str, schema: T.StructType, path: str, partition_by: str | None = None) -> None:
    """Create an empty table in the folder ``path`` unless the name exists."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partitioned} LOCATION {_quoted(path)}")


def replace_named_partition(df: DataFrame, name: str, column: str, value: int) -> None:
    """Write ``df`` as the whole of one partition of a named table, also when it has no rows."""
    spark = df.sparkSession
    write_parquet(df.drop(column), f"{location(spark, name)}/{column}={value}", mode="overwrite")
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{column}` = {value})")
    spark.catalog.refreshTable(name)

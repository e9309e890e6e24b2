"""Catalog tables: external tables over existing files and replaceable result tables.

An external (unmanaged) table only points at its files, so dropping it keeps
them. The result table is declared anew on every run, at a location of that run, and
filled by an insert, so a re-run leaves one table that holds only the new result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Declare ``name`` over the files at ``location``, in place of an earlier external table.

    A managed table of that name owns its files, so it is left alone and the call fails.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "MANAGED":
        spark.sql(f"DROP TABLE {name}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt}{opts} LOCATION '{location}'")
    return name


def declare_inputs(spark: SparkSession, prefix: str,
                   tables: dict[str, tuple[str, T.StructType]], fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> dict[str, str]:
    """External tables ``<prefix>_<name>`` for each (location, schema); returns their names."""
    return {name: external_table(spark, f"{prefix}_{name}", schema, location, fmt, options)
            for name, (location, schema) in tables.items()}


def replace_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                  fmt: str = "parquet") -> str:
    """Re-declare the result table at ``location``, a new folder; the earlier run's files stay."""
    return external_table(spark, name, schema, location, fmt)


def insert_select(df: DataFrame, table: str) -> None:
    """Insert rows into a table by column position."""
    df.write.insertInto(table)

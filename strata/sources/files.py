"""File scans with declared or discovered schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines.

    With a schema, missing fields read as null, undeclared fields are dropped and a
    JSON number or object in a text field reads as its JSON text. Without one,
    Spark infers the schema from the data: fields sorted by name.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).json(path).select(*schema.fieldNames())
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a (possibly partitioned) Parquet table folder.

    Without a schema the data columns come from the file footers and partition
    columns are discovered from `key=value` folders and placed last. With a
    schema, partition values keep their declared type (text stays text, so
    '007' is not turned into 7), the declared column order is restored, and a
    folder with no rows reads as an empty table instead of failing.
    """
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a table written in `fmt` (parquet, orc, json or csv) with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    return reader.format(fmt).load(path).select(*schema.fieldNames())

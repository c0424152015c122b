"""Readers of the three shop exports with declared schemas.

Every reader checks the required columns against the file's own schema (a
footer read, no data scan) before any row is processed, then reads with the
declared schema so that a file with differently inferred types cannot change
the meaning of a column.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import AMOUNT, EVENT_TIME, ORDERS, PAYMENTS, RAW_SCHEMAS, REFUNDS, TABLES, check_columns


def table_path(source_dir: str, table: str) -> str:
    """Location of ``table`` as one Parquet dataset under ``source_dir``."""
    return os.path.join(source_dir, f"{table}.parquet")


def _is_typed(table: str, field: T.StructField) -> bool:
    """Whether the time or amount column of ``table`` comes as a time or number instead of text."""
    if field.name == EVENT_TIME[table]:
        return isinstance(field.dataType, T.TimestampType | T.TimestampNTZType | T.DateType)
    return field.name == AMOUNT[table] and isinstance(field.dataType, T.NumericType)


def declared_schema(table: str, file_schema: T.StructType) -> T.StructType:
    """The declared raw schema of ``table`` followed by any extra columns of the file.

    Time and amount columns that the file already holds as times or numbers
    keep their type.
    """
    declared = RAW_SCHEMAS[table]
    names = set(declared.fieldNames())
    present = set(file_schema.fieldNames())
    fields = [file_schema[f.name] if _is_typed(table, file_schema[f.name]) else f for f in declared.fields if f.name in present]
    fields += [f for f in file_schema.fields if f.name not in names]
    return T.StructType(fields)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against ``table``'s required columns and cast declared columns.

    Works on any DataFrame (CSV, workbook, Parquet, in-memory), so the jobs
    accept inputs from every source in one form.
    """
    check_columns(df, table)
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    cols = [
        F.col(c).cast(declared[c]).alias(c) if c in declared and df.schema[c].dataType != declared[c] and not _is_typed(table, df.schema[c]) else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw export stored as Parquet with its declared schema."""
    file_schema = spark.read.parquet(path).schema
    probe = spark.createDataFrame([], file_schema)
    check_columns(probe, table)
    df = spark.read.schema(declared_schema(table, file_schema)).parquet(path)
    return conform(df, table)


@dataclass(frozen=True)
class ShopTables:
    """The three raw exports a reconciliation run works on."""

    orders: DataFrame
    payments: DataFrame
    refunds: DataFrame

    def get(self, table: str) -> DataFrame:
        return {ORDERS: self.orders, PAYMENTS: self.payments, REFUNDS: self.refunds}[table]


def read_shop_tables(spark: SparkSession, source_dir: str) -> ShopTables:
    """Read ``shop_orders``, ``payments`` and ``refunds`` from ``source_dir``."""
    frames = {t: read_table(spark, table_path(source_dir, t), t) for t in TABLES}
    return ShopTables(frames[ORDERS], frames[PAYMENTS], frames[REFUNDS])

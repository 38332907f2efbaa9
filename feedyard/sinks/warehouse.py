"""Warehouse tables, CSV exports and wide-column cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.schemas import WAREHOUSE_COLUMNS, ddl


# Delimited table files write null as a mark of its own, so that an empty text stays one.
DELIMITED = {"quote": '"', "escape": '"', "nullValue": "\\\\N", "multiLine": "true", "lineSep": "\\n",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def create_profile_table(spark: SparkSession, database: str, table: str, location: str,
                         delimited: bool = False) -> str:
    """Create the database and the typed profile table if they are missing.

    The table is a catalog table stored at ``location``, as Parquet or, with
    ``delimited``, as delimited text; returns its qualified name.
    """
    options = ", ".join(f"'{k}' '{v}'" for k, v in DELIMITED.items())
    kind = f"csv OPTIONS ({options})" if delimited else "parquet"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(WAREHOUSE_COLUMNS)}) "
              f"USING {kind} LOCATION '{location}'")
    return name


def load_profiles(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or replace) rows of the eight warehouse columns, by position."""
    df.select(*[F.col(c).cast(k) for c, k in WAREHOUSE_COLUMNS]).write.insertInto(
        table, overwrite=overwrite)


def csv_field(value: Column) -> Column:
    """A CSV field: null is empty; text with a comma, quote, CR or LF is
    quoted with inner quotes doubled; anything else is written as is."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])


# A field with a comma, quote or line end is quoted, its quotes doubled; null and
# empty fields are empty; nothing is trimmed.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "lineSep": "\n", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, header: Sequence[str], path: str) -> None:
    """Write CSV files that each start with ``header``, the columns' names there."""
    df.toDF(*header).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Records of written CSV files as text columns; an empty field is null."""
    schema = ddl([(name, "string") for name in header])
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def write_cells(cells: DataFrame, path: str) -> None:
    """Write cells range-partitioned and sorted by row key (as text), then
    qualifier, as a wide-column store's bulk load expects."""
    (cells.repartitionByRange("row_key", "qualifier")
          .sortWithinPartitions("row_key", "family", "qualifier")
          .write.mode("overwrite").parquet(path))

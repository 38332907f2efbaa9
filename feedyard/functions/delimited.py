"""Positional parsing of unquoted comma-separated profile lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions.json import INTEGER_TEXT
from feedyard.schemas import WAREHOUSE_COLUMNS

# Header line of profile exports: the spaced field names joined by commas.
EXPORT_HEADER = "ID,Login,Name,HTML URL,Public Repos,Public Gists,Followers,Following"
NULL_TOKEN = "\\N"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Every comma splits; empty fields (also trailing ones) are kept."""
    return F.split(line, ",", -1)


def is_data_line(line: Column) -> Column:
    """Header and empty lines carry no record."""
    return (line != EXPORT_HEADER) & (line != "")


def number_ok(field: Column, kind: str) -> Column:
    """A number field is '\\N' or an optional '-' and digits within range."""
    return (field == NULL_TOKEN) | F.coalesce(
        field.rlike(INTEGER_TEXT) & field.try_cast(kind).isNotNull(), F.lit(False))


def typed_columns(fields: Column) -> list[Column]:
    """The eight warehouse columns by position from an array of fields.

    Missing fields are null, '\\N' is null, text stays exact ('' stays ''),
    and a malformed or out-of-range number is null.
    """
    cols = []
    for pos, (name, kind) in enumerate(WAREHOUSE_COLUMNS):
        raw = F.get(fields, pos)
        if kind == "string":
            value = F.when(raw != NULL_TOKEN, raw)
        else:
            value = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(kind))
        cols.append(value.alias(name))
    return cols

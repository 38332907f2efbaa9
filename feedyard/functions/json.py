"""Strict JSON decoding of message values, natively in the JVM.

Spark's ``try_parse_json`` stops after the first complete JSON value and
ignores whatever follows it.  To accept only texts that are exactly one
JSON value, the text is parsed inside a two-element array whose second
element is a 38-digit number: the parse succeeds with exactly two elements
and that number last only when the whole text was consumed as one value.
The number is a hash of the text itself, so no text can hold its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"


def utf8_text(value: Column) -> Column:
    """Binary value as UTF-8 text; each maximal invalid byte sequence becomes
    one U+FFFD.  Null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def _end_mark(text: Column) -> Column:
    """38 digits that depend on the whole text; parsed they are DECIMAL(38,0)."""
    halves = [F.lpad(F.pmod(F.xxhash64(F.lit(seed), text), F.lit(10 ** 18)).cast("string"), 18, "0")
              for seed in (1, 2)]
    return F.concat(F.lit("98"), *halves)


def strict_json(text: Column) -> Column:
    """VARIANT of ``text`` when the whole text is one strict JSON value, else
    SQL NULL.  The JSON literal ``null`` gives a variant null.  Of a key that
    an object repeats, the last value counts."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = _end_mark(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    last = F.variant_get(wrapped, "$[1]", "variant")
    ok = (wrapped.isNotNull()
          & F.variant_get(wrapped, "$[2]", "variant").isNull()
          & (F.schema_of_variant(last) == "DECIMAL(38,0)")
          & (F.try_variant_get(last, "$", "string") == mark))
    return F.when(F.coalesce(ok, F.lit(False)), F.variant_get(wrapped, "$[0]", "variant"))


def json_object(parsed: Column) -> Column:
    """MAP<STRING, VARIANT> of a parsed JSON object; null for anything else."""
    return F.try_variant_get(parsed, "$", "map<string,variant>")


def field_value(field: Column, vtype: Column, kind: str) -> Column:
    """Typed value of one JSON field, or null when its JSON type does not fit.

    ``field`` is the field's VARIANT (null when missing) and ``vtype`` its
    ``schema_of_variant``.  Strings must be JSON strings.  Integer kinds
    accept a JSON integer or a JSON string of an optional '-' and digits,
    within the kind's range.
    """
    if kind == "string":
        return F.when(vtype == "STRING", F.variant_get(field, "$", "string"))
    if kind in ("int", "bigint"):
        return F.when(vtype == "BIGINT", F.try_variant_get(field, "$", kind)).when(
            vtype == "STRING", integer_text(F.variant_get(field, "$", "string"), kind))
    if kind == "boolean":
        return F.when(vtype == "BOOLEAN", F.variant_get(field, "$", "boolean"))
    raise ValueError(f"unsupported field kind {kind}")


def typed_field(field: Column, vtype: Column, kind: str) -> tuple[Column, Column]:
    """``(value, ok)``: ok unless the field is present, not JSON null, and
    its value does not convert to ``kind``."""
    value = field_value(field, vtype, kind)
    present = field.isNotNull() & (vtype != "VOID")
    return value, F.coalesce(~present | value.isNotNull(), F.lit(False))


def integer_text(text: Column, kind: str) -> Column:
    """Optional '-' and digits as ``kind``; null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def decode_object(df: DataFrame, obj_col: str, fields, keep: list[str],
                  strict: bool = True) -> DataFrame:
    """Typed columns of ``fields`` [(name, kind)] from a JSON object map
    column, plus ``valid``; ``keep`` columns pass through.

    With ``strict`` a field that cannot be converted makes the record
    invalid and all its fields null; without it only that field is null.

    The work is staged so that every expression is small and computed once:
    field variants come out of a one-row generator (which also stops later
    filters from being pushed below the decode and evaluated twice), then
    their JSON types, then typed values with a presence flag, then validity.
    """
    names = [f"_f{i}" for i in range(len(fields))]
    raw = F.struct(*[F.col(obj_col).getItem(name).alias(n) for (name, _), n in zip(fields, names)],
                   F.col(obj_col).isNotNull().alias("_isobj"))
    staged = df.select(*keep, F.inline(F.array(raw)))
    typed = staged.select(*keep, "_isobj", *names,
                          *[F.schema_of_variant(F.col(n)).alias(f"{n}_t") for n in names])
    valued = typed.select(*keep, "_isobj", *[
        field_value(F.col(n), F.col(f"{n}_t"), kind).alias(n)
        for (_, kind), n in zip(fields, names)], *[
        (F.col(n).isNotNull() & (F.col(f"{n}_t") != "VOID")).alias(f"{n}_p") for n in names])
    valid = F.col("_isobj")
    if strict:
        for n in names:
            valid = valid & (~F.col(f"{n}_p") | F.col(n).isNotNull())
    checked = valued.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return checked.select(*keep, *[F.when(F.col("valid"), F.col(n)).alias(name)
                                   for (name, _), n in zip(fields, names)], "valid")


def variant_value(field: Column, kind: str) -> Column:
    """Lenient typed value of a VARIANT: the value when its JSON type fits
    ``kind`` (integer text counts for integer kinds), else null."""
    value, _ = typed_field(field, F.schema_of_variant(field), kind)
    return value


def path_value(parsed: Column, path: str, kind: str) -> Column:
    """Lenient typed value at a JSON path of a parsed VARIANT."""
    return variant_value(F.variant_get(parsed, path, "variant"), kind)

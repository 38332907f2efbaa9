"""Repairing export lines whose fields were shifted by commas inside a text.

The exports quote nothing, so a comma in a name makes one field two.  The numbers at both
ends of a line hold no comma, and a profile's URL ends with its login, which settles
where login, name and URL begin and end.  Where only one reading fits, the line is whole
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.delimited import (is_data_line, number_ok, split_fields, strip_one_cr,
                                          typed_columns)
from feedyard.operators.lineage import checkpointed
from feedyard.plans.warehouse import default_table_name
from feedyard.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_NAMES
from feedyard.session import job_folder
from feedyard.sinks.warehouse import create_profile_table, load_profiles
from feedyard.tables import read_table

COUNTS = 4  # number fields at the end of a line


def _joined(fields: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(fields, start, length), ",")


def text_readings(middle: Column) -> Column:
    """All ways to share out the fields between a line's numbers over login, name and URL,
    at least one each, where the URL is one and ends with the login."""
    text, size = F.array_join(middle, ","), F.size(middle)
    after_login = F.filter(F.sequence(F.lit(1), size - 2), lambda n: F.endswith(
        text, F.concat(F.lit("/"), _joined(middle, 1, n))))
    urls = F.filter(F.sequence(F.lit(3), size), lambda n: F.get(middle, n - 1).rlike("^https?://"))

    def with_login(n: Column) -> Column:
        login = _joined(middle, 1, n)
        fit = F.filter(urls, lambda u: (u > n + 1) & F.endswith(
            _joined(middle, u, size - u + 1), F.concat(F.lit("/"), login)))
        return F.transform(fit, lambda u: F.array(login, _joined(middle, n + 1, u - n - 1),
                                                  _joined(middle, u, size - u + 1)))
    return F.when(size >= 3, F.flatten(F.transform(after_login, with_login)))


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Lines with more than eight fields (file, line_no, line, fields) with the number of
    ``readings`` that fit and, where it is one, the eight ``whole`` fields."""
    fields, size = F.col("fields"), F.size("fields")
    numbers = [(F.get(fields, 0), "bigint"), *[
        (F.get(fields, size - COUNTS + k), kind) for k, (_, kind) in enumerate(WAREHOUSE_COLUMNS[-COUNTS:])]]
    sound = F.forall(F.array(*[number_ok(field, kind) for field, kind in numbers]), lambda ok: ok)
    found = lines.where(size > len(WAREHOUSE_COLUMNS)).withColumn("found", F.when(
        sound, text_readings(F.slice(fields, 2, size - COUNTS - 1))))
    whole = F.concat(F.slice(fields, 1, 1), F.get("found", F.lit(0)), F.slice(fields, -COUNTS, COUNTS))
    readings = F.coalesce(F.array_size("found"), F.lit(0))
    return found.withColumn("readings", readings).withColumn(
        "whole", F.when(readings == 1, whole)).drop("found")


def export_line_repair(spark: SparkSession, root: str, folder: str | None = None,
                       database: str = "warehouse", table: str | None = None) -> DataFrame:
    """Load the exports into the warehouse with shifted lines made whole.

    Returns the repaired records.  Lines with too many fields that no reading or several
    fit are not loaded; they go to ``folder``/quarantine with their number of ``readings``.
    """
    folder = folder or job_folder(spark, "export_line_repair")
    lines = read_table(spark, root, "export_lines").withColumn("line", strip_one_cr(F.col("line")))
    lines = lines.where(is_data_line(F.col("line"))).withColumn("fields", split_fields(F.col("line")))
    long = checkpointed(repaired_lines(lines))  # read once for three outputs
    long.where("readings <> 1").select("file", "line_no", "line", "readings") \
        .write.mode("overwrite").parquet(f"{folder}/quarantine")
    records = long.where("readings = 1").select("file", "line_no", *typed_columns(F.col("whole")))
    others = lines.where(F.size("fields") <= len(WAREHOUSE_COLUMNS)).select(*typed_columns(F.col("fields")))
    name = create_profile_table(spark, database, table or default_table_name(folder), f"{folder}/table",
                                delimited=True)
    load_profiles(others.union(records.select(*WAREHOUSE_NAMES)), name, overwrite=True)
    return records

"""Archive, warehouse and wide-column jobs for profile records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.delimited import (is_data_line, number_ok, split_fields, strip_one_cr,
                                          typed_columns)
from feedyard.functions.json import integer_text
from feedyard.functions.literals import parse_profile_lines
from feedyard.operators.ordering import chunked_scan, with_position
from feedyard.schemas import (CELL_QUALIFIERS, PROFILE_SPACED_NAMES, WAREHOUSE_COLUMNS,
                              WAREHOUSE_NAMES)
from feedyard.session import job_folder
from feedyard.sinks.warehouse import (create_profile_table, csv_lines, load_profiles, read_csv,
                                      write_cells, write_csv)
from feedyard.tables import read_table
from feedyard.operators.lineage import checkpointed

PARSED_COLUMNS = ["id", "login", "name", "html_url", "public_repos", "public_gists",
                  "followers", "following"]
LINE_CHUNK = 1 << 20


def parsed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines with their parse: ``accepted`` plus the eight fields."""
    return parsed_lines(read_table(spark, root, "archive_lines"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``accepted`` and the eight fields of their column ``line``."""
    parsed = lines.select("*", parse_profile_lines("line").alias("p"))
    return parsed.select(*lines.columns, F.col("p.id").isNotNull().alias("accepted"),
                         *[F.col(f"p.{c}").alias(c) for c in PARSED_COLUMNS])


def archive_scan(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accepted archive lines as typed profile rows.

    Rejected lines (with file and line_no) are written to ``quarantine``
    when given.
    """
    return accepted_lines(parsed_archive(spark, root), quarantine)


def accepted_lines(parsed: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Accepted rows of a parsed archive; rejected lines go to ``quarantine``."""
    if quarantine:
        parsed = checkpointed(parsed)  # two outputs, one parse
        parsed.where(~F.col("accepted")).select("file", "line_no", "line") \
              .write.mode("overwrite").parquet(quarantine)
    return parsed.where("accepted").select("file", "line_no", *PARSED_COLUMNS)


def archive_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_scan(spark, root, job_folder(spark, "archive_scan") + "/quarantine")


def archive_collapse_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines without those equal to the line just before them.

    The line before is the largest (line_no, line) below each line_no of
    the file, found by a chunked scan, so one huge file never sits in one
    task.
    """
    lines = read_table(spark, root, "archive_lines")
    chunk = F.floor(F.col("line_no") / F.lit(LINE_CHUNK)).cast("bigint")
    flagged = chunked_scan(lines, ["file"], [F.col("line_no")], chunk,
                           F.struct("line_no", "line"), "max", "_prev")
    return flagged.where(F.col("_prev").isNull() | (F.col("_prev.line") != F.col("line"))) \
                  .select("file", "line_no", "line")


def distinct_records(accepted: DataFrame) -> DataFrame:
    """Each distinct eight-field record once (nulls equal), warehouse names."""
    return accepted.select(*[F.col(src).alias(dst) for src, dst in
                             zip(PARSED_COLUMNS, WAREHOUSE_NAMES)]).distinct()


def archive_cells(accepted: DataFrame) -> DataFrame:
    """One string cell per non-id field keyed by id; the latest line (by
    file, then line_no) wins each cell.  A null name is ''."""
    values = [F.coalesce(F.col("name"), F.lit("")).alias("name") if q == "name"
              else F.col(q).cast("string").alias(q) for q in CELL_QUALIFIERS]
    wide = accepted.select(F.col("id").cast("string").alias("row_key"), "file", "line_no",
                           *values)
    long = wide.unpivot(["row_key", "file", "line_no"], CELL_QUALIFIERS, "qualifier", "value")
    latest = long.groupBy("row_key", "qualifier").agg(
        F.max_by(F.col("value"), F.struct("file", "line_no")).alias("value"))
    return latest.select("row_key", F.lit("info").alias("family"), "qualifier", "value")


def profile_cells(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Wide-column cells of the archived profiles, written sorted to ``path``
    and read back from there."""
    path = path or job_folder(spark, "profile_cells") + "/cells"
    write_cells(archive_cells(archive_scan(spark, root)), path)
    return spark.read.parquet(path)


def profile_csv_lines(records: DataFrame) -> DataFrame:
    return records.select(csv_lines(records, WAREHOUSE_NAMES).alias("line"))


def profile_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Distinct archived records as CSV files under a header of spaced names;
    returns the data lines that the files hold."""
    path = path or job_folder(spark, "profile_csv_export") + "/csv"
    write_csv(distinct_records(archive_scan(spark, root)), PROFILE_SPACED_NAMES, path)
    return profile_csv_lines(read_csv(spark, path, PROFILE_SPACED_NAMES).toDF(*WAREHOUSE_NAMES))


def archive_to_warehouse(spark: SparkSession, root: str, folder: str | None = None,
                         database: str = "warehouse", table: str | None = None) -> DataFrame:
    """Parse the archive, keep each distinct record once and load the stores.

    Writes the quarantine of rejected lines, the CSV export, the warehouse
    table (replaced on a rerun, so it never holds duplicates) and the
    wide-column cells under ``folder``; returns the table's rows.
    """
    folder = folder or job_folder(spark, "archive_to_warehouse")
    accepted = accepted_lines(parsed_archive(spark, root), f"{folder}/quarantine")
    records = distinct_records(accepted)
    write_csv(records, PROFILE_SPACED_NAMES, f"{folder}/csv")
    name = create_profile_table(spark, database, table or default_table_name(folder),
                                f"{folder}/table")
    load_profiles(records, name, overwrite=True)
    write_cells(archive_cells(accepted), f"{folder}/cells")
    return spark.table(name)


def default_table_name(folder: str) -> str:
    return "profiles_" + folder.rstrip("/").rsplit("/", 1)[-1][:12]


# -- delimited exports ---------------------------------------------------------------------

def _export_fields(spark: SparkSession, root: str) -> DataFrame:
    return _split_lines(read_table(spark, root, "export_lines"))


def _split_lines(lines: DataFrame) -> DataFrame:
    prepared = lines.withColumn("line", strip_one_cr(F.col("line")))
    return prepared.where(is_data_line(F.col("line"))).withColumn(
        "fields", split_fields(F.col("line")))


def export_scan(spark: SparkSession, root: str) -> DataFrame:
    """Export lines read by position into typed warehouse rows."""
    fields = _export_fields(spark, root)
    return fields.select("file", "line_no", *typed_columns(F.col("fields")))


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Export lines without exactly eight well-formed fields, with the reason."""
    fields = _export_fields(spark, root)
    return fields.select("file", "line_no", "line", F.size("fields").alias("fields"),
                         _reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def _reject_reason() -> Column:
    """Why the array ``fields`` is no record; null for eight well-formed fields."""
    numbers_ok = None
    for pos, (_, kind) in enumerate(WAREHOUSE_COLUMNS):
        if kind == "string":
            continue
        ok = number_ok(F.get(F.col("fields"), pos), kind)
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    return F.when(F.size("fields") != 8, "fields").when(~numbers_ok, "number")


def warehouse_load(spark: SparkSession, root: str, folder: str | None = None,
                   database: str = "warehouse", table: str | None = None) -> DataFrame:
    """Create the warehouse database and profile table if missing and append
    every export file's rows to it as delimited text; returns the table's content."""
    folder = folder or job_folder(spark, "warehouse_load")
    name = create_profile_table(spark, database, table or default_table_name(folder), f"{folder}/table",
                                delimited=True)
    load_profiles(export_scan(spark, root), name)
    return spark.table(name)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines (file, line) of all text files in a folder; only a line feed ends one."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def text_files_to_warehouse(spark: SparkSession, archives: str, exports: str, folder: str,
                            database: str = "warehouse", table: str | None = None) -> DataFrame:
    """Load folders of archive and export text files into one warehouse table.

    Each distinct record is loaded once, and the result adds how many accepted
    lines of each kind hold it.  Rejected lines go to ``folder``/quarantine.  The
    table holds what the files hold, so loading them again changes nothing.
    """
    archived = checkpointed(parsed_lines(text_lines(spark, archives)))
    exported = _split_lines(text_lines(spark, exports)).withColumn("reason", _reject_reason())
    archived.where("NOT accepted").select("file", "line").union(
        exported.where("reason IS NOT NULL").select("file", "line")) \
        .write.mode("overwrite").parquet(f"{folder}/quarantine")
    kinds = [archived.where("accepted").select(*PARSED_COLUMNS, F.lit(1), F.lit(0)),
             exported.where("reason IS NULL").select(*typed_columns(F.col("fields")), F.lit(0),
                                                     F.lit(1))]
    counted = kinds[0].union(kinds[1]).toDF(*WAREHOUSE_NAMES, "a", "e").groupBy(*WAREHOUSE_NAMES) \
        .agg(F.sum("a").alias("archive_lines"), F.sum("e").alias("export_lines"))
    counted = checkpointed(counted)
    name = create_profile_table(spark, database, table or default_table_name(folder), f"{folder}/table")
    load_profiles(counted, name, overwrite=True)
    return counted


def warehouse_order_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The loaded warehouse table in id order with 1-based positions."""
    table = warehouse_load(spark, root)
    order = [F.col(c).asc_nulls_last() for c in WAREHOUSE_NAMES]
    return with_position(table, order).select("pos", *WAREHOUSE_NAMES)


# -- wide-column store ---------------------------------------------------------------------

def current_cells(spark: SparkSession, root: str) -> DataFrame:
    """Current value of each cell: the put with the largest seq wins."""
    puts = read_table(spark, root, "cell_puts")
    latest = puts.groupBy("row_key", "family", "qualifier").agg(
        F.max_by(F.struct("value", "written_at"), F.col("seq")).alias("_last"),
        F.count(F.lit(1)).alias("puts"))
    return latest.select("row_key", "family", "qualifier", F.col("_last.value").alias("value"),
                         F.col("_last.written_at").alias("last_written_at"), "puts")


def cells_to_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per row key from the current 'info' cells.

    One aggregation per row key picks each qualifier's latest put directly,
    so the cells are shuffled once.
    """
    puts = read_table(spark, root, "cell_puts").where(F.col("family") == "info")
    picks = [F.max_by(F.col("value"), F.when(F.col("qualifier") == q, F.col("seq"))).alias(q)
             for q in CELL_QUALIFIERS]
    rows = puts.groupBy("row_key").agg(*picks)
    return rows.select(
        "row_key", integer_text(F.col("row_key"), "bigint").alias("id"),
        "login", "name", "html_url",
        *[integer_text(F.col(q), "int").alias(q)
          for q in ["public_repos", "public_gists", "followers", "following"]])


# -- reference SQL (DuckDB) over the landed tables, used as test oracles ---------------------

ARCHIVE_COLLAPSE_REPEATS_SQL = """
SELECT file, line_no, line FROM archive_lines
QUALIFY lag(line) OVER (PARTITION BY file ORDER BY line_no) IS DISTINCT FROM line
"""

# Export lines split by position; shared by the scan and the rejects.
_EXPORT_FIELDS_CTE = """
prepared AS (
  SELECT file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
  FROM export_lines),
fields AS (
  SELECT file, line_no, line, string_split(line, ',') AS f FROM prepared
  WHERE line <> '' AND line <> 'ID,Login,Name,HTML URL,Public Repos,Public Gists,Followers,Following')
"""


def _number(i: int, kind: str) -> str:
    return (f"CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS {kind}) END")


def _text(i: int) -> str:
    return f"CASE WHEN f[{i}] <> '\\N' THEN f[{i}] END"


EXPORT_SCAN_SQL = f"""
WITH {_EXPORT_FIELDS_CTE}
SELECT file, line_no, {_number(1, 'BIGINT')} AS id, {_text(2)} AS login, {_text(3)} AS name,
       {_text(4)} AS html_url, {_number(5, 'INTEGER')} AS public_repos,
       {_number(6, 'INTEGER')} AS public_gists, {_number(7, 'INTEGER')} AS num_followers,
       {_number(8, 'INTEGER')} AS num_following
FROM fields
"""


def _number_ok(i: int, kind: str) -> str:
    return (f"(f[{i}] = '\\N' OR (regexp_full_match(f[{i}], '-?[0-9]+') "
            f"AND TRY_CAST(f[{i}] AS {kind}) IS NOT NULL))")


EXPORT_REJECTS_SQL = f"""
WITH {_EXPORT_FIELDS_CTE}
SELECT file, line_no, line, CAST(len(f) AS INTEGER) AS fields,
       CASE WHEN len(f) <> 8 THEN 'fields' ELSE 'number' END AS reason
FROM fields
WHERE len(f) <> 8 OR NOT ({_number_ok(1, 'BIGINT')} AND {_number_ok(5, 'INTEGER')}
                          AND {_number_ok(6, 'INTEGER')} AND {_number_ok(7, 'INTEGER')}
                          AND {_number_ok(8, 'INTEGER')})
"""

WAREHOUSE_LOAD_SQL = f"""
WITH scan AS ({EXPORT_SCAN_SQL})
SELECT id, login, name, html_url, public_repos, public_gists, num_followers, num_following FROM scan
"""

WAREHOUSE_ORDER_BY_ID_SQL = f"""
WITH scan AS ({EXPORT_SCAN_SQL})
SELECT row_number() OVER (ORDER BY id ASC NULLS LAST, login ASC NULLS LAST, name ASC NULLS LAST,
                                   html_url ASC NULLS LAST, public_repos ASC NULLS LAST,
                                   public_gists ASC NULLS LAST, num_followers ASC NULLS LAST,
                                   num_following ASC NULLS LAST) AS pos,
       id, login, name, html_url, public_repos, public_gists, num_followers, num_following
FROM scan
"""

CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, seq) AS value,
       arg_max(written_at, seq) AS last_written_at, count(*) AS puts
FROM cell_puts GROUP BY row_key, family, qualifier
"""


def _cell(q: str) -> str:
    return f"arg_max(value, seq) FILTER (WHERE qualifier = '{q}')"


def _int_cell(q: str) -> str:
    v = _cell(q)
    return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"


CELLS_TO_PROFILES_SQL = f"""
SELECT row_key,
       CASE WHEN regexp_full_match(row_key, '-?[0-9]+') THEN TRY_CAST(row_key AS BIGINT) END AS id,
       {_cell('login')} AS login, {_cell('name')} AS name, {_cell('html_url')} AS html_url,
       {_int_cell('public_repos')} AS public_repos, {_int_cell('public_gists')} AS public_gists,
       {_int_cell('followers')} AS followers, {_int_cell('following')} AS following
FROM cell_puts WHERE family = 'info' GROUP BY row_key
"""

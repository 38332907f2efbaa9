"""Repaired export lines against trying every way to share out the fields."""

import random
import re

from feedyard.plans import warehouse
from feedyard.plans.repair import export_line_repair
from feedyard.tables import read_table
from tests import brute
from tests.conftest import data_dir

KINDS = ["bigint", None, None, None, "int", "int", "int", "int"]


def readings(line):
    parts = line.removesuffix("\r").split(",")
    found, size = [], len(parts)
    for a in range(2, size - 5):  # where name, URL and the numbers begin
        for b in range(a + 1, size - 4):
            row = [parts[0], ",".join(parts[1:a]), ",".join(parts[a:b]), ",".join(parts[b:size - 4]), *parts[-4:]]
            numbers = all(v == "\\N" or re.fullmatch("-?[0-9]+", v) and brute.lenient(v, kind) is not None
                          for v, kind in zip(row, KINDS) if kind)
            if numbers and re.match("https?://", row[3]) and row[3].endswith("/" + row[1]):
                found.append(tuple(None if v == "\\N" else int(v) if kind else v for v, kind in zip(row, KINDS)))
    return found


def check(spark, root, folder):
    lines = [r for r in brute.table(root, "export_lines") if r["line"].count(",") > 7]
    rows = export_line_repair(spark, root, f"{folder}/job").collect()
    expected = [(r["file"], r["line_no"], *readings(r["line"])[0]) for r in lines if len(readings(r["line"])) == 1]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    left = {(r.file, r.line_no): r.readings for r in spark.read.parquet(f"{folder}/job/quarantine").collect()}
    assert left == {(r["file"], r["line_no"]): n for r in lines if (n := len(readings(r["line"]))) != 1}
    return expected, left


def test_given_lines(spark, folder):
    root = data_dir("sf0.01")
    expected, left = check(spark, root, folder)
    assert len(expected) > 20
    plain = warehouse.export_scan(spark, root).count()
    assert spark.table(f"warehouse.{warehouse.default_table_name(folder + '/job')}").count() == plain - len(left)


def test_lines_with_commas_everywhere(spark, folder):
    """Made-up lines in which names and logins look like parts of a URL."""
    rng = random.Random(2)
    parts = ["a", "b", "", " a", "http://x/a", "https://b", "http://x/a", "\\N", "/a", "b/a", "http://"]
    lines = [",".join([rng.choice(["1", "x", "\\N"] + ["7"] * 6), *rng.choices(parts, k=rng.randint(3, 7)),
                       "1", "2", rng.choice(["3"] * 5 + ["1.5k"]), "4"]) + rng.choice(["", "\r"])
             for _ in range(6000)]
    schema = read_table(spark, data_dir("sf0.01"), "export_lines").schema
    rows = [("f", k, line) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/export_lines.parquet")
    expected, left = check(spark, folder, folder)
    assert len(expected) > 50 and max(left.values()) > 1

"""Archive parsing, warehouse loads, CSV export and wide-column cells."""

import csv
import glob
import io

import pytest

from feedyard.functions.literals import parse_profile_line
from feedyard.plans import warehouse
from tests import brute
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


def _accepted(root):
    out = []
    for r in brute.table(root, "archive_lines"):
        parsed = parse_profile_line(r["line"])
        if parsed is not None:
            out.append((r["file"], r["line_no"]) + parsed)
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_archive_scan(spark, dataset, folder):
    root = data_dir(dataset)
    got = sorted(tuple(r) for r in warehouse.archive_scan(spark, root, f"{folder}/q").collect())
    expected = sorted(_accepted(root), key=lambda t: t[:2])
    assert got == expected
    lines = len(brute.table(root, "archive_lines"))
    assert spark.read.parquet(f"{folder}/q").count() == lines - len(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_archive_to_warehouse_is_rerunnable(spark, dataset, folder):
    root = data_dir(dataset)
    distinct = {t[2:] for t in _accepted(root)}
    first = warehouse.archive_to_warehouse(spark, root, folder, table="p1")
    assert {tuple(r) for r in first.collect()} == distinct
    again = warehouse.archive_to_warehouse(spark, root, folder, table="p1")
    assert again.count() == len(distinct)
    # CSV files: header first, then one record per data line, null name empty.
    parsed = set()
    for path in glob.glob(f"{folder}/csv/*.csv"):
        with open(path, encoding="utf-8", newline="") as handle:
            text = handle.read()
        if not text:
            continue
        assert text.startswith("ID,Login,Name,HTML URL,Public Repos,Public Gists,Followers,"
                               "Following\n")
        for rec in list(csv.reader(io.StringIO(text)))[1:]:
            ident, login, name, url, *nums = rec
            parsed.add((int(ident), login, name, url, *map(int, nums)))
    assert parsed == {(t[0], t[1], t[2] or "", t[3], *t[4:]) for t in distinct}


@pytest.mark.parametrize("dataset", DATASETS)
def test_profile_cells_last_line_wins(spark, dataset, folder):
    root = data_dir(dataset)
    cells = {}
    for t in sorted(_accepted(root), key=lambda t: (t[0], t[1])):
        ident, login, name, url, repos, gists, followers, following = t[2:]
        values = [login, "" if name is None else name, url, repos, gists, followers, following]
        for q, v in zip(["login", "name", "html_url", "public_repos", "public_gists",
                         "followers", "following"], values):
            cells[(str(ident), "info", q)] = str(v)
    got = {(r["row_key"], r["family"], r["qualifier"]): r["value"]
           for r in warehouse.profile_cells(spark, root, f"{folder}/cells").collect()}
    assert got == cells
    written = spark.read.parquet(f"{folder}/cells").count()
    assert written == len(cells)

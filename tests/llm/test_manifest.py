import hashlib
import random

from pyspark.sql import functions as F

from feedyard.llm.manifest import checked_manifest, folded, manifest
from tests.llm.corpora import SCHEMA, odd_texts

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root of (label, digest) nodes and each label's siblings by height."""
    siblings = {label: [] for label, _ in nodes}
    groups = [([label], digest) for label, digest in nodes]
    while len(groups) > 1:
        runs = [groups[k:k + 16] for k in range(0, len(groups), 16)]
        for run in runs:
            for k, (labels, _) in enumerate(run):
                for label in labels:
                    siblings[label] += [d for n, (_, d) in enumerate(run) if n != k]
        groups = [(sum((labels for labels, _ in run), []), h(*[d for _, d in run])) for run in runs]
    return groups[0][1], siblings


def by_plain_python(rows):
    """(id, leaf, subroot, root, digest of the proof) of rows in the order of FIELDS."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        mine = sorted(((r[0], leaf(r)) for r in rows if r[1] == s),
                      key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        nodes = [((n, k, d), d) for n, (k, d) in enumerate(mine)]
        trees[s] = tree(nodes)
    root, above = tree([(s, trees[s][0]) for s in sources])
    return sorted(((k, d, trees[s][0], root, h(*path, *above[s])) for s in sources
                   for (_, k, d), path in trees[s][1].items()), key=str)


def table(spark, rows):
    return spark.createDataFrame([(r[0], r[4], r[2], r[1], r[3]) for r in rows], SCHEMA)


def corpus():
    rng = random.Random(8)
    names = ["big"] * 600 + ["a", "B", "é", None] * 60 + [f"s{k}" for k in range(30)]
    rows = [(k, s, rng.choice(["en", None]), rng.randint(0, 9), f"Text {k % 7} É")
            for k, s in enumerate(names)]
    rng.shuffle(rows)
    return rows + [(2000 + k, "big", None, None, t) for k, t in enumerate(odd_texts())] + \
        [(None, "a", None, 1, "x"), (None, "a", None, 1, "y"), rows[0], rows[0]]


def test_equals_trees_built_in_plain_python(spark):
    rows = corpus()
    proof = F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s.before, s.after)), ""), 256)
    found = manifest(table(spark, rows), FIELDS)
    got = sorted((tuple(r) for r in found.select("id", "leaf", "subroot", "root", proof).collect()), key=str)
    assert got == by_plain_python(rows)
    assert found.where(folded(F.col("found_leaf"), F.col("path")) != F.col("root")).count() == 0


def test_one_row_and_no_rows(spark):
    docs = table(spark, [(5, None, None, None, None)])
    row = manifest(docs, FIELDS).first()
    assert row.leaf == row.subroot == row.root == leaf((5, None, None, None, None))
    assert row.path == []
    assert manifest(docs.limit(0), FIELDS).count() == 0


def test_changed_values_are_found(spark):
    rows = [(k, "web", "en", 3, t) for k, t in enumerate(["Abc", "abc", None, "É", "éX"] * 40)]
    lower = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = checked_manifest(table(spark, rows), FIELDS, {"text": lower}).collect()
    changed = {r[0] for r in rows if r[0] % 3 == 0 and r[4] not in (None, "abc")}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=str) == \
        by_plain_python(rows)

"""Finding secrets in texts, with a random forest that removes false positives.

Long unbroken strings, values assigned to a name and strings in quotes are
candidates, whatever they hold: keys, tokens and passwords, but also card numbers,
checksums, long words and quotations.  A forest trained on labelled findings tells
them apart by length, by how characters change from one kind to the next, by the
share of dictionary words inside, and by the path and words around.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

ASSIGNED = r"[:=]++>?[ \t]*+"
# The last group of each is a candidate.  An assigned value ends at a space, and also
# at the first separator: in "a=1&b=2" either may be meant.
CANDIDATES = [re.compile(p) for p in (
    r"([A-Za-z0-9+/_-]{16,})", r"([A-Za-z0-9][!#-&(-+\--9<>-_a-~]{14,}[A-Za-z0-9])",
    r'(?<=")([^"\n]++)(?=")', r"(?<=')([^'\n]++)(?=')", r"(?<=`)([^`\n]++)(?=`)",
    ASSIGNED + r"""(["'`])((?:\\.|(?!\1)[^\\\n])++)\1""",
    ASSIGNED + r"""((?!["'`])\S++)""",
    ASSIGNED + r"""["'`]?+([^\s,;&=:"'`<>(){}\[\]]++)""")]
WORD = r"""(?<!\S)["'(\[]*+([a-z]{3,}+)["')\].,;:!?]*+(?!\S)"""
AROUND = 40  # characters searched for neighbouring words on either side
PATH_SLOTS, WORD_SLOTS = 8, 32
KINDS = np.full(128, 3)
KINDS[97:123], KINDS[65:91], KINDS[48:58] = 0, 1, 2
FINDING = "id bigint, path string, start bigint, candidate string, before string, after string"


def _found(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        rows = []
        for id_, path, text in zip(*(c.to_pylist() for c in batch.columns)):
            spans = {m.span(m.lastindex) for p in CANDIDATES for m in p.finditer(text or "")}
            for start, end in sorted(spans):
                before = text[max(0, start - AROUND):start].split()
                after = text[end:end + AROUND].split()
                rows.append((id_, path, start, text[start:end], " ".join(before[-3:]),
                             " ".join(after[:1])))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["id", "path", "start", "candidate", "before", "after"])


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               path_col: str = "source") -> DataFrame:
    """Candidates of all texts: id, path, ``start`` (character), the candidate and
    the words ``before`` and ``after`` it.  They may overlap; null texts have none."""
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(path_col).cast("string"), text_col)
    return rows.mapInArrow(_found, FINDING)


def dictionary(docs: DataFrame, text_col: str = "text", share: float = 0.005) -> DataFrame:
    """Words of three or more letters a-z that at least a ``share`` of all texts
    hold, and no fewer than two.  Only whole words between spaces count, not the
    letters inside keys."""
    least = max(2, share * docs.count())
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(WORD), F.lit(1)))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").count()
                .where(F.col("count") >= least).select("word"))


def _described(batches: Iterator[pa.RecordBatch]):
    """The features of findings (candidate, before, after, path, covered, ...)."""
    for batch in batches:
        columns = {n: batch.column(n).to_pylist() for n in
                   ("candidate", "before", "after", "path", "covered")}
        features = []
        for text, before, after, path, covered in zip(*columns.values()):
            kinds = KINDS[np.minimum(np.frombuffer(text.encode("ascii", "replace"), np.uint8), 127)]
            moves = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / max(len(text) - 1, 1)
            near = np.zeros(PATH_SLOTS + 2 * WORD_SLOTS)
            near[zlib.crc32((path or "").encode()) % PATH_SLOTS] = 1
            for side, words in enumerate((before, after)):
                for word in re.findall(r"[^\W\d_]+", (words or "").lower()):
                    near[PATH_SLOTS + side * WORD_SLOTS + zlib.crc32(word.encode()) % WORD_SLOTS] = 1
            features.append(np.concatenate([[len(text), len(set(text)) / max(len(text), 1),
                                             covered / max(len(text), 1)], moves, near]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([f.tolist() for f in features], pa.list_(pa.float64()))],
            [*batch.schema.names, "features"])


def described(findings: DataFrame, words: DataFrame) -> DataFrame:
    """``findings`` with a vector of ``features``; ``words`` is the dictionary."""
    texts = findings.select(F.coalesce("candidate", F.lit("")).alias("of")).distinct()
    parts = texts.select("of", F.explode(F.regexp_extract_all(
        F.lower("of"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    covered = parts.join(words, "word").groupBy("of").agg(F.sum(F.length("word")).alias("covered"))
    rows = (findings.withColumn("candidate", F.coalesce("candidate", F.lit("")))
                    .join(covered, F.col("candidate") == F.col("of"), "left").drop("of")
                    .withColumn("covered", F.coalesce("covered", F.lit(0).cast("bigint"))))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_described, fields + ", features array<double>") \
               .withColumn("features", array_to_vector("features")).drop("covered")


def train_forest(labelled: DataFrame, words: DataFrame, trees: int = 30, depth: int = 8,
                 seed: int = 5) -> RandomForestClassificationModel | None:
    """Fit the forest on findings with a ``label``: 1 for a secret, 0 for a false
    positive.  Findings without a label are passed over; None if no other is left."""
    rows = stored(described(labelled.where("label in (0, 1)"), words)
                  .select("features", F.col("label").cast("double")), "secret-labels")
    if rows.isEmpty():
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                  featuresCol="features", labelCol="label").fit(rows)


def scan_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source", share: float = 0.005) -> DataFrame:
    """All candidates in ``docs`` with the forest's ``score`` and ``secret`` (score
    of 0.5 or more): false positives are the rows where it is false.  Without
    labelled findings nothing is known to be a secret and all scores are 0."""
    words = stored(dictionary(docs, text_col, share), "secret-words")
    forest = train_forest(labelled, words)
    found = described(candidates(docs, id_col, text_col, path_col), words)
    if forest:
        found = forest.transform(found)
        score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    else:
        score = F.lit(0.0)
    return found.select(
        F.col("id").alias(id_col), "path", "start", "candidate", score.alias("score"),
        (score >= 0.5).alias("secret"))

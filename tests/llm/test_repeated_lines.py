import random

from feedyard.llm.repeated_lines import without_repeated_lines
from tests.llm.corpora import documents, odd_texts, prose


def expected(texts, least):
    """Looks up the longest run from each line on that also starts earlier."""
    lines = [(t or "").split("\n") for t in texts]
    seen, out = set(), {}
    for k, l in enumerate(lines):
        gone = set()
        for i in range(len(l)):
            runs = [tuple(l[i:j]) for j in range(i + 1, len(l) + 1)]
            longest = max((r for r in runs if r in seen), key=len, default=())
            if sum(len(x) + 1 for x in longest) >= least:
                gone |= set(range(i, i + len(longest)))
            seen.update(runs)
        out[k] = ("\n".join(x for i, x in enumerate(l) if i not in gone), len(l), len(gone))
    return out


def corpus():
    rng = random.Random(9)
    block = [" ".join(prose(rng, 5)) for _ in range(12)]
    texts = odd_texts() + odd_texts() + ["a\na\na\na\na\na", "\n\n\n\n", "\n".join(block)]
    for _ in range(80):
        lines = [" ".join(prose(rng, 3)) for _ in range(rng.randint(0, 8))]
        at, size = rng.randrange(12), rng.randint(1, 12)
        lines[rng.randint(0, len(lines)):0] = block[at:at + size]
        texts.append("\n".join(lines))
    return texts


def test_lines_that_stay_equal_a_lookup_of_all_runs(spark):
    texts = corpus()
    for least in (1, 20, 90):
        rows = without_repeated_lines(documents(spark, texts), least=least).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in rows} == expected(texts, least)


def test_one_long_line_goes_and_a_short_one_stays(spark):
    long = "All rights to this text are reserved."
    docs = documents(spark, [long, f"new\n{long}\nYes.", "Yes.\nother", long])
    rows = without_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {0: long, 1: "new\nYes.", 2: "Yes.\nother", 3: ""}


def test_missing_and_repeated_ids(spark):
    text = "a line\nb line\nc line\nd line"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text + "\ne")],
                                 "doc_id bigint, text string")
    rows = sorted((r.doc_id or 0, r.text) for r in without_repeated_lines(docs).collect())
    assert rows == [(0, text), (1, text), (1, text), (2, "e")]
    assert without_repeated_lines(docs.limit(0)).count() == 0

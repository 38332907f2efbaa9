import random

import pytest

from feedyard.llm.mixing import mixed_documents, mixture
from tests.llm.corpora import documents, odd_texts


def targets(sizes, weights, share, most):
    """Share out in rounds: cap what is full, give the rest to the others."""
    left, got = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    free = {s for s in sizes if sizes[s]}
    while left > 1e-9 and free:
        unit = left / sum(weights[s] for s in free)
        left = 0.0
        for s in sorted(free, key=str):
            got[s] += unit * weights[s]
            if got[s] >= most * sizes[s]:
                left += got[s] - most * sizes[s]
                got[s] = most * sizes[s]
                free.discard(s)
    return got


def corpus(spark, rows=3000):
    rng = random.Random(4)
    names = ["a", "B", "é", "z", None, "big"]
    sources = rng.choices(names, weights=[1, 2, 1, 3, 1, 12], k=rows)
    texts = [" ".join(["w"] * rng.randint(0, 40)) for _ in range(rows)]
    return documents(spark, texts, sources), texts, sources


def test_each_source_meets_its_target(spark):
    docs, texts, sources = corpus(spark)
    rows = mixed_documents(docs).collect()
    sizes = {s: sum(len(t.split()) for t, of in zip(texts, sources) if of == s)
             for s in set(sources)}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = targets(sizes, dict(zip(order, [3, 1, 2] * 2)), 1.5, 2.0)
    for source in order:
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert mine[0].target == pytest.approx(expected[source])
        assert sum(r.size * r.copies for r in mine) == pytest.approx(expected[source], rel=0.15)
    assert all(0 <= r.copies <= 2 for r in rows)


def test_the_mixture_repeats_rows_and_reruns_agree(spark):
    docs, _, _ = corpus(spark, 500)
    copies = {r.id: r.copies for r in mixed_documents(docs).collect()}
    taken = [r.doc_id for r in mixture(docs).collect()]
    assert {k: taken.count(k) for k in copies} == copies
    assert sorted(taken) == sorted(r.doc_id for r in mixture(docs.repartition(7)).collect())
    assert mixture(docs).columns == docs.columns


def test_odd_texts_and_empty_tables(spark):
    docs = documents(spark, odd_texts(), ["s", None] * 5 + ["s"])
    sizes = {r.id: r.size for r in mixed_documents(docs).collect()}
    assert sizes == {k: len((t or "").encode().split()) for k, t in enumerate(odd_texts())}
    blank = documents(spark, [None, "", " "])
    assert [(r.target, r.copies) for r in mixed_documents(blank).collect()] == [(0.0, 0)] * 3
    assert mixed_documents(docs.limit(0)).count() == 0
    assert mixture(docs.limit(0)).count() == 0

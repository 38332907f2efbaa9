import random

from feedyard.llm.components import connected_components
from feedyard.llm.near_duplicates import near_duplicates
from tests.llm.corpora import documents, odd_texts, prose


def expected(texts, size, threshold):
    """Every pair compared in plain Python."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))}
                    if words else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(a & b)
            if both and 100 * both >= round(100 * threshold) * (len(a) + len(b) - both):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return {k: (len(sets[k]), part[k], part[k] == k) for k in range(len(texts))}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = "".join(rng.choices("xyz", k=5))
    return words


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts() + odd_texts()
    for _ in range(12):
        base = prose(rng, rng.randint(20, 200))
        texts += [" ".join(edited(rng, base, k)) for k in (0, 0, 1, 1, 2, 3, 5, 8)]
        texts.append("  " + "\n".join(base).upper())
    chain = prose(rng, 300)
    for _ in range(12):  # neighbours are alike, the ends are not
        texts.append(" ".join(chain))
        chain = chain[12:] + prose(rng, 12)
    rng.shuffle(texts)
    got = near_duplicates(documents(spark, texts), size=4, threshold=0.8)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == \
        expected(texts, 4, 0.8)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"),
                                  (7, "A B c d e f"), (9, None)], "doc_id bigint, text string")
    rows = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert rows == {(None, None, True), (3, 3, True), (7, 3, False), (9, 9, True)}
    assert near_duplicates(docs).count() == 5
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    hub = [(500, k) for k in range(501, 700)]
    edges = spark.createDataFrame(chain + hub + [(7, 7), (9, 8), (8, 9)], "u bigint, v bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 500 for k in range(500, 700)},
                   8: 8, 9: 8}

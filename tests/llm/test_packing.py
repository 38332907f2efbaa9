import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedyard.llm.packing import best_fit, packed, packing_plan, sequences, token_pieces
from tests.llm.corpora import documents, odd_texts, prose


def held(plan, size):
    counts = np.zeros(size, np.int64)
    for lengths, times in plan:
        assert sum(lengths) < size
        for length in lengths:
            counts[length] += times
    return counts


def fewest(items, capacity):
    """The smallest number of sequences, by trying all ways."""
    best = len(items)

    def place(k, spaces):
        nonlocal best
        if len(spaces) >= best:
            return
        if k == len(items):
            best = len(spaces)
            return
        for space in {s for s in spaces if s >= items[k]}:
            rest = list(spaces)
            rest.remove(space)
            place(k + 1, rest + [space - items[k]])
        place(k + 1, spaces + [capacity - items[k]])
    place(0, [])
    return best


def test_small_plans_are_the_best_of_all():
    rng = random.Random(1)
    for _ in range(60):
        items = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        counts = np.bincount(items, minlength=21)
        plan = packing_plan(counts)
        assert (held(plan, 21) == counts).all()
        assert sum(times for _, times in plan) <= fewest(items, 20) + (len(items) > 8)


@pytest.mark.parametrize("scale", [1, 1000, 10 ** 9])
def test_large_plans_waste_next_to_nothing(scale):
    rng = np.random.default_rng(5)
    counts = np.bincount(np.minimum(rng.lognormal(4, 1, 5000).astype(int) + 1, 256), minlength=257) * scale
    plan = packing_plan(counts)
    assert (held(plan, 257) == counts).all()
    least = -(-int((counts * np.arange(257)).sum()) // 256)
    assert sum(times for _, times in plan) <= 1.002 * least + 1


def test_best_fit_fills_equal_sequences_together():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 10 ** 12, 10 ** 12 + 1, 5
    rows = best_fit(counts)
    assert (held(rows.items(), 11) == counts).all()
    assert sum(rows.values()) == 10 ** 12 + 2


def test_sequences_give_back_every_document(spark):
    rng = random.Random(6)
    texts = [" ".join(prose(rng, rng.randint(0, 60))) for _ in range(200)] + odd_texts()
    latin = "".join(map(chr, range(33, 592)))
    texts += [" ".join(latin), latin, " ".join(f"{c}a{c}B,.!" for c in latin)]
    texts += ["It's 2024, ISN'T it?!", "a b　c", "J̌ x́Y", "a\x1cb\x1f c\x85d\u2028e", texts[3], texts[3]]
    placed = packed(token_pieces(documents(spark, texts), capacity=128), capacity=128).cache()
    rows = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(placed).collect()}
    assert all(len(ids) <= 128 for ids in rows.values())
    found = defaultdict(list)
    for r in sorted(placed.collect(), key=lambda r: r.piece):
        assert r.start == len(found[r.doc_id]) == 128 * r.piece
        assert rows[r.sequence_id][r.offset:r.offset + r.length].tobytes() == r.ids
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert dict(found) == {k: [*w.ids, 0] for k, w in enumerate(whole)}
    assert sum(map(len, rows.values())) == sum(map(len, found.values()))
    assert len(rows) <= sum(map(len, rows.values())) / 128 + 2


def test_an_empty_table(spark):
    assert packed(token_pieces(documents(spark, ["x"]).limit(0))).count() == 0

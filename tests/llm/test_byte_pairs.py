import os
import random
import sys

import numpy as np
import tiktoken

from feedyard.llm.byte_pairs import (Encoder, decode, encoded_documents, read_ranks, replay_merges,
                                     token_table)
from tests.llm.corpora import LETTERS, documents, odd_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS),
                             special_tokens={})


def texts():
    rng = random.Random(5)
    marks = LETTERS + "  \n\t.,'\"!?0123456789ÄßŁжи漢字🙂  \x1c\x85​\x00"
    made = ["".join(rng.choices(marks, k=rng.randint(1, 300))) for _ in range(400)]
    words = "the there's international tokenization we'll HELLO unbelievable 12345 aaaaaaaa".split()
    return odd_texts() + made + [" ".join(rng.choices(words, k=30)) for _ in range(50)] + [
        "<|endoftext|>", "ababababab" * 30]


def test_ids_equal_the_reference_and_decode_to_the_text(spark):
    rows = encoded_documents(documents(spark, texts())).collect()
    judge = reference()
    assert len(rows) == len(texts())
    for row in rows:
        text = texts()[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == judge.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_every_character_is_split_alike():
    judge, own = reference(), Encoder(read_ranks(RANKS))
    chars = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    blocks = [f" a{c}b {c}1{c}" for c in chars]
    unlike = [c for c, ids, text in zip(chars, own.encode(blocks), blocks)
              if np.frombuffer(ids, "<u4").tolist() != judge.encode_ordinary(text)]
    assert unlike == [], (len(unlike), sys.version)


def test_a_merge_that_opens_a_lower_rank_gives_way():
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {b"bc": 300, b"bca": 256, b"ab": 301}
    tokens = token_table(ranks)
    got = [[tokens[i] for i in ids] for ids in replay_merges([b"bcabc", b"", b"ab"], ranks, tokens)]
    assert got == [[b"bca", b"bc"], [], [b"ab"]]


def test_empty_table(spark):
    assert encoded_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_ids_come_as_arrays_and_decode_in_one_go():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    tokens = token_table(ranks)
    coded = [ids.tobytes() for ids in replay_merges([b"", b"abb", b"", b"cab"], ranks, tokens)]
    assert coded == [np.array(ids, "<u4").tobytes() for ids in ([], [256, 98], [], [99, 256])]
    assert list(decode(coded, tokens)) == [b"", b"abb", b"", b"cab"]
    assert list(decode([b""], tokens)) == [b""]

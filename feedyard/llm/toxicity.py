"""Toxicity scores from subword embeddings and a linear softmax.

A passage of a few words is the average of the vectors of its words and of their
character n-grams, with the ends of words marked; a linear softmax over that average gives its
score.  Vectors and softmax are trained together, so a misspelt or inflected
word scores like the words it shares n-grams with.  A document scores like its
worst passage: labels name documents, so training picks the passage of a toxic
document that speaks most for the label.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.textblocks import BASE, WHITE, mix, text_blocks

BUCKETS, DIMENSIONS = 1 << 17, 8
SIZES = (3, 4, 5, 6)
PASSAGE_WORDS = 12
LEAST_TEXTS = 4  # texts that must hold an n-gram for it to be learnt
CLEAN_WEIGHT = 2
SCALE = 20.0  # steepens the softmax over averaged vectors


class Model(NamedTuple):
    weights: np.ndarray  # what each n-gram bucket adds to the log odds of its passage
    bias: float


class Passages(NamedTuple):
    buckets: list[np.ndarray]  # for each n-gram size and whole words, a bucket for each character
    valid: list[np.ndarray]  # whether an n-gram lies within one word there
    starts: np.ndarray  # first character of each passage
    texts: np.ndarray  # the text of each passage


def passages(texts: list[str]) -> Passages:
    """N-grams and passages of a block of texts, in lower case."""
    joined = "\n" + "\n".join(t.lower().replace("\n", " ") for t in texts) + "\n" * max(SIZES)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    white = WHITE[np.minimum(chars, 255)]
    text = np.cumsum(chars == 10) - 1
    codes = np.where(white, 1, chars).astype(np.uint64)
    first = np.flatnonzero(white[:-1] & ~white[1:])  # the mark before each word
    owner = text[first + 1]
    nth = np.arange(len(first)) - np.searchsorted(owner, owner)
    head = nth % PASSAGE_WORDS == 0
    count = len(chars) - max(SIZES) + 1
    total, power = np.zeros(count, np.uint64), BASE
    gaps = np.concatenate([[0], np.cumsum(white)])
    buckets, valid = [], []
    for k in range(max(SIZES)):
        total = total + codes[k:k + count] * power
        power = np.uint64(int(power) * int(BASE) % (1 << 64))
        if k + 1 in SIZES:
            mixed = (total ^ (total >> np.uint64(32))) * BASE
            buckets.append((mixed >> np.uint64(47)).astype(np.int32))
            valid.append(gaps[k:k + count] == gaps[1:1 + count])
    # The word itself counts where it begins.
    inner = np.flatnonzero(~white)
    begins = np.searchsorted(inner, first)
    sizes = np.diff(np.append(begins, len(inner)))
    place = np.arange(len(inner)) - np.repeat(begins, sizes)
    powers = np.multiply.accumulate(np.full(sizes.max(initial=0), BASE))
    buckets.append(np.zeros(count, np.int32))
    valid.append(np.zeros(count, bool))
    if len(first):
        words = mix(np.add.reduceat(codes[inner] * powers[place], begins))
        buckets[-1][first], valid[-1][first] = words >> np.uint64(47), True
    return Passages(buckets, valid, first[head], owner[head])


def passage_odds(p: Passages, model: Model) -> np.ndarray:
    """Log odds of each passage."""
    total = np.zeros(len(p.buckets[0]))
    seen = np.zeros(len(total))
    for buckets, valid in zip(p.buckets, p.valid):
        total += model.weights[buckets] * valid
        seen += valid
    if not len(p.starts):
        return np.empty(0)
    return (np.add.reduceat(total, p.starts) / np.maximum(np.add.reduceat(seen, p.starts), 1)
            + model.bias)


def text_odds(texts: list[str], model: Model) -> np.ndarray:
    """Log odds of each text: those of its worst passage, low without words."""
    p = passages(texts)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, p.texts, passage_odds(p, model))
    return np.where(np.isinf(worst), min(model.bias, -1.0), worst)


def fit(texts: list[str], toxic: np.ndarray, seed: int = 1) -> Model:
    """Train on four fifths of the texts, then move the bias to where the fewest of
    the other texts are misjudged, a clean text counting as ``CLEAN_WEIGHT`` toxic
    ones: clean texts are far more common than in the sample."""
    toxic = np.asarray(toxic, bool)
    apart = np.arange(len(texts)) % 5 == 4
    model = train([t for t, a in zip(texts, apart) if not a], toxic[~apart], seed=seed)
    odds, label = text_odds([t for t, a in zip(texts, apart) if a], model), toxic[apart]
    if not label.any() or label.all():
        return model
    order = np.argsort(odds)
    wrong = np.cumsum(label[order]) + CLEAN_WEIGHT * ((~label).sum() - np.cumsum(~label[order]))
    best = np.flatnonzero(wrong == wrong.min())
    cut = order[best[len(best) // 2]]
    above = odds[odds > odds[cut]]
    return Model(model.weights, model.bias - float((odds[cut] + above.min()) / 2 if len(above) else odds[cut]))


class Bags(NamedTuple):
    features: np.ndarray  # buckets of all passages, one passage after the other
    ends: np.ndarray  # where each passage ends
    texts: np.ndarray  # the text of each passage


def bags(texts: list[str]) -> Bags:
    """The features of all passages, without those that only a few texts hold."""
    parts, seen_in = [], np.zeros(BUCKETS, np.int32)
    for k in range(0, len(texts), 50):
        p = passages(texts[k:k + 50])
        if not len(p.starts):
            continue
        valid, first = np.stack(p.valid, axis=1), p.starts[0]
        features = np.stack(p.buckets, axis=1)[first:][valid[first:]]
        sizes = np.add.reduceat(valid.sum(axis=1), p.starts)
        pairs = np.unique(np.repeat(p.texts, sizes) * np.int64(BUCKETS) + features)
        np.add.at(seen_in, pairs % BUCKETS, 1)
        parts.append((features, sizes, p.texts + k))
    if not parts:
        return Bags(*(np.empty(0, np.int64) for _ in range(3)))
    often = seen_in >= LEAST_TEXTS  # a feature of a few texts would be learnt by heart
    kept, sizes, owner, count = np.empty(sum(len(p[0]) for p in parts), np.int32), [], [], 0
    while parts:  # each part is let go when its features are copied
        features, held, texts_of = parts.pop(0)
        good = often[features]
        sizes.append(np.add.reduceat(good.astype(np.int64), np.cumsum(held) - held))
        owner.append(texts_of)
        kept[count:count + good.sum()] = features[good]
        count += int(good.sum())
    return Bags(kept[:count], np.cumsum(np.concatenate(sizes)), np.concatenate(owner))


def train(texts: list[str], toxic: np.ndarray, rounds: int = 4, epochs: int = 2,
          batch: int = 256, rate: float = 0.5, seed: int = 1) -> Model:
    """Train vectors and softmax together by stochastic gradient descent.

    The first round reads every passage of a toxic document as toxic, later ones
    only its most toxic passage so far.  Without both classes all scores are the
    share of toxic texts.
    """
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if not 0 < share < 1:
        return Model(np.zeros(BUCKETS, np.float32), 20.0 if share else -20.0)
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, DIMENSIONS))  # a feature never seen says nothing
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    features, ends, owner = bags(texts)
    sizes = np.diff(ends, prepend=0)
    label = np.asarray(toxic, bool)[owner]
    use = np.flatnonzero(sizes)
    seen_v, seen_s = np.full(BUCKETS, 1e-6), 1e-6

    def gathered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.cumsum(sizes[rows]) - sizes[rows]
        return features[np.arange(sizes[rows].sum())
                        + np.repeat(ends[rows] - sizes[rows] - begins, sizes[rows])], begins

    for turn in range(rounds):
        if turn:
            weights, odds = _folded(vectors, softmax, bias).weights, np.full(len(ends), -np.inf)
            filled = np.flatnonzero(sizes)
            for k in range(0, len(filled), 4096):
                rows = filled[k:k + 4096]
                ids, begins = gathered(rows)
                odds[rows] = np.add.reduceat(weights[ids], begins) / sizes[rows]
            order = np.lexsort((odds, owner))
            worst = order[np.append(np.diff(owner[order]) != 0, True)]
            use = np.union1d(np.flatnonzero(~label), worst)
            use = use[sizes[use] > 0]
        for _ in range(epochs):
            rng.shuffle(use)
            for k in range(0, len(use), batch):
                rows = use[k:k + batch]
                ids, begins = gathered(rows)
                mean = np.add.reduceat(vectors[ids], begins, axis=0) / sizes[rows, None]
                logits = SCALE * mean @ softmax + bias
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                wrong = chance - np.stack([~label[rows], label[rows]], axis=1)
                wrong *= np.where(label[rows], 4.0, 1.0)[:, None]
                pull = np.bincount(ids, np.repeat(wrong[:, 1] / sizes[rows], sizes[rows]), BUCKETS)
                step = SCALE * mean.T @ wrong / len(rows)
                seen_v += pull ** 2
                seen_s += (step ** 2).mean()
                touched = np.flatnonzero(pull)
                vectors[touched] -= np.outer(rate * pull[touched] / np.sqrt(seen_v[touched]),
                                             softmax[:, 1] - softmax[:, 0])
                softmax -= 0.1 * rate * step / np.sqrt(seen_s)
                bias -= 0.1 * rate * wrong.mean(axis=0)
    return _folded(vectors, softmax, bias)


def _folded(vectors: np.ndarray, softmax: np.ndarray, bias: np.ndarray) -> Model:
    """Both layers are linear, so each bucket's part in the log odds is one number."""
    return Model((SCALE * vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32),
                 float(bias[1] - bias[0]))


def held_out(id_: Column) -> Column:
    """The fifth of all ids whose labels are never learnt."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _fitted(batches: Iterator[pa.RecordBatch], most_chars: int):
    """One row with the model, from the task that holds the chosen documents."""
    rows = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("label", pa.int64()),
                                                     ("text", pa.string())]))
    rows = sorted(zip(*(c.to_pylist() for c in rows.columns)),
                  key=lambda r: (zlib.crc32(str(r[0]).encode()), r))
    within = np.cumsum([len(r[2]) for r in rows]) <= most_chars
    rows = [r for r, keep in zip(rows, within) if keep]
    model = fit([r[2] for r in rows], np.array([r[1] == 1 for r in rows], bool))
    yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])],
                                     ["weights", "bias"])


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", rows_per_class: int = 2000,
                   longest: int = 20_000, most_chars: int = 14_000_000) -> Model:
    """Fit on at most ``rows_per_class`` labelled documents of each class, of up
    to ``longest`` characters and ``most_chars`` together, chosen by a hash of
    their ids among those that are not held out.  Rows without a label, id or text
    are passed over.  These bounds hold whatever the corpus holds, so one task
    fits the model."""
    known = labels.select(F.col(id_col).cast("bigint").alias("id"),
                          F.col(label_col).cast("bigint").alias("label")) \
                  .where("id is not null and label in (0, 1)").where(~held_out(F.col("id")))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows_per_class)
              for k in (0, 1)]
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")) \
                .where(F.char_length("text") <= longest)
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "id")
    found = rows.select("id", "label", "text").repartition(1).mapInArrow(
        partial(_fitted, most_chars=most_chars), "weights binary, bias double").first()
    if found is None:
        return fit([], np.empty(0, bool))
    return Model(np.frombuffer(found.weights, np.float32), found.bias)


def _scored(batches: Iterator[pa.RecordBatch], model):
    fitted = Model(*model.value)
    for batch in batches:
        for row, end, _, _ in text_blocks(batch.column(0)):
            odds = text_odds(batch.column(0).slice(row, end - row).to_pylist(), fitted)
            score = pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield pa.RecordBatch.from_arrays(
                [score, *(c.slice(row, end - row) for c in batch.columns[1:])], batch.schema.names)


def toxicity_scores(docs: DataFrame, model: Model, text_col: str = "text",
                    keep: list[str] | None = None, score_col: str = "score") -> DataFrame:
    """The columns ``keep`` (all by default) of ``docs`` and a score from 0 to 1
    of each whole text.  Null and empty texts score below 0.5."""
    keep = docs.columns if keep is None else keep
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"c{k}" for k in range(len(keep) + 1)]
    sent = docs.select(text, *[F.col(f"`{c}`") for c in keep]).toDF(*names)
    fields = ["c0 double", *(f"{c} {sent.schema[c].dataType.simpleString()}" for c in names[1:])]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    scored = sent.mapInArrow(partial(_scored, model=shared), ", ".join(fields))
    return scored.select(*[F.col(n).alias(c) for n, c in zip(names[1:], keep)],
                         F.col("c0").alias(score_col))

"""Toxic spans from a linear-chain conditional random field over words.

The two labels are clean and toxic. A word's potential is the sum of the
weights of its features: the word and its first three, four and five
letters, which inflected forms share. Forward-backward passes give each
word's marginal probability; a document scores as its most toxic word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.language_id import split_number
from keyledger.operators.stored import stored

WORD = re.compile(r"\w+")
#: Labelled documents of each class that the field is fitted to, at most.
SAMPLE_DOCS = 1_500
#: Words of a document used in fitting are cut into runs of this length.
RUN = 64
CACHED_WORDS = 300_000


def features(word: str) -> set[str]:
    word = word.lower()
    return {word, *(f"{word[:n]}*" for n in (3, 4, 5) if len(word) >= n)}


@dataclass
class ToxicityField:
    """Feature weights, the toxic label's bias, and transition weights [from, to]."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray


class Potentials(dict):
    """The log-odds that each word's features give, computed when first met."""

    def __init__(self, field: ToxicityField):
        self.field = field

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.field.bias + sum(self.field.weights.get(f, 0.0) for f in features(word))
        return value


def marginals(odds: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's probability of being toxic, for chains that lie one after the other.

    All chains take a step at once, longest first, so a step works on one array.
    """
    order = np.argsort(-lengths, kind="stable")
    begin, length = (np.cumsum(lengths) - lengths)[order], lengths[order]
    emit, (to_clean, to_toxic) = np.exp(np.clip(odds, -30, 30)), np.exp(moves).T
    forward, backward = np.empty(len(odds)), np.empty(len(odds))
    steps = int(length[0]) if len(length) else 0
    running = len(length) - np.searchsorted(length[::-1], np.arange(steps), side="right")
    state = np.full(len(length), 0.5)
    for t in range(steps):
        n = running[t]
        at, p = begin[:n] + t, state[:n]
        toxic = emit[at] * ((1 - p) * to_toxic[0] + p * to_toxic[1] if t else 1.0)
        clean = (1 - p) * to_clean[0] + p * to_clean[1] if t else 1.0
        state[:n] = forward[at] = toxic / (toxic + clean)
    state = np.full(len(length), 0.5)
    for t in range(steps - 1, -1, -1):
        n = running[t]
        at, p = begin[:n] + t, state[:n]
        backward[at] = p
        toxic = p * emit[at]
        from_clean = (1 - p) * to_clean[0] + toxic * to_toxic[0]
        from_toxic = (1 - p) * to_clean[1] + toxic * to_toxic[1]
        state[:n] = from_toxic / (from_toxic + from_clean)
    both = forward * backward
    return both / np.maximum(both + (1 - forward) * (1 - backward), 1e-300)


def fit(texts: list[str], toxic: list[int], rounds: int = 60) -> ToxicityField:
    """Fit the field to documents labelled as a whole.

    Word labels come first: a word of a toxic document is toxic if one of its
    features follows many different words in toxic documents (as many as 1 % of
    them, three at least) and is in thirty times as many of them as of the clean
    ones. Words that only copies of one text repeat follow the same word each
    time. Gradient steps on the chains' likelihood then set the weights. Without
    both classes nothing is toxic.
    """
    found = [Counter(), Counter()]
    before: dict[str, set[str]] = defaultdict(set)
    words = [WORD.findall(text or "") for text in texts]
    for own, label in zip(words, toxic):
        found[label].update(set().union(*map(features, set(own))) if own else ())
        if label:
            for last, word in zip(["", *own], own):
                for f in features(word):
                    before[f].add(last.lower())
    size = [toxic.count(0), toxic.count(1)]
    telling = {
        f
        for f, n in found[1].items()
        if len(before[f]) >= max(3, 0.01 * size[1]) and n / size[1] >= 30 * (found[0][f] + 0.5) / (size[0] + 1)
    }
    if not telling:
        return ToxicityField({}, -12.0, np.zeros((2, 2)))
    names = {f: i for i, f in enumerate(sorted(telling))}
    rows, labels, lengths = [], [], []
    for own, label in zip(words, toxic):
        for start in range(0, len(own), RUN):
            run = [[names[f] for f in features(w) if f in names] for w in own[start : start + RUN]]
            if any(run) or start == 0:
                rows += run
                labels += [float(label and bool(r)) for r in run]
                lengths.append(len(run))
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.array([f for r in rows for f in r], dtype=np.int64)
    truth, length = np.array(labels), np.array(lengths)
    first = np.zeros(len(truth), dtype=bool)
    first[np.cumsum(length) - length] = True
    weights, bias, moves = np.zeros(len(names)), -3.0, np.zeros((2, 2))
    for step in range(rounds):
        odds = bias + np.bincount(owner, weights[feature], len(truth))
        p = marginals(odds, length, moves)
        error = truth - p
        rate = 4.0 / (1 + step / 20)
        seen = np.bincount(feature, minlength=len(names))
        weights += rate * np.bincount(feature, error[owner], len(names)) / np.maximum(seen, 1)
        bias += rate * error.sum() / max(truth.sum(), 1.0) / 4
        follow = ~first[1:]
        for a in (0, 1):  # pairs of neighbouring labels, taken as independent given the text
            for b in (0, 1):
                of = lambda x: (x[:-1] if a else 1 - x[:-1]) * (x[1:] if b else 1 - x[1:])
                moves[a, b] += 0.5 * ((of(truth) - of(p)) * follow).sum() / max(follow.sum(), 1)
    return ToxicityField({f: float(weights[i]) for f, i in names.items()}, float(bias), moves)


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityField:
    """Fit to at most ``sample_docs`` labelled documents of each class.

    The sample is chosen by a hash of doc_id, so it is the same in every run.
    Null labels and documents without a label are left out.
    """
    ids = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    picked = [
        ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
        for label in (0, 1)
    ]
    sample = stored(picked[0].union(picked[1]), "toxicity_sample")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return fit([r.text or "" for r in rows], [r.toxic for r in rows])


SCORES = "doc_id long, score double, spans array<struct<start:int,end:int>>"


def score(docs: DataFrame, field: ToxicityField, threshold: float = 0.3) -> DataFrame:
    """Each document's score and, from ``threshold`` on, where its toxic words are.

    One row per row of ``docs`` (doc_id, text). Spans are offsets in
    characters. Null texts and texts without words score 0, without spans.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        potentials = Potentials(field)
        for whole in batches:
            for start in range(0, len(whole), 2_000):
                batch = whole.iloc[start : start + 2_000]
                texts = [text or "" for text in batch.text]
                odds, lengths = [], []
                for text in texts:
                    own = np.array([potentials[w] for w in WORD.findall(text)], dtype=float)
                    odds.append(own)
                    lengths.append(len(own))
                length = np.array(lengths)
                p = marginals(np.concatenate(odds), length, field.moves)
                own = np.split(p, np.cumsum(length)[:-1])
                top = [float(x.max()) if len(x) else 0.0 for x in own]
                spans = [
                    [{"start": m.start(), "end": m.end()} for m, x in zip(WORD.finditer(text), q) if x >= threshold]
                    if best >= threshold
                    else []
                    for text, q, best in zip(texts, own, top)
                ]
                yield pd.DataFrame({"doc_id": batch.doc_id.to_numpy(), "score": top, "spans": spans})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, SCORES)


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a field fitted to three quarters of the labels."""
    held_out = split_number(F.col("doc_id"), 4) == 2
    return score(docs, fit_on_sample(docs, labels.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "spans",
    )

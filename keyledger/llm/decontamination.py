"""Training passages that repeat benchmark items, by BM25 with block-max WAND.

The benchmark items are the index and every passage of every document is a
query. BM25 scores are divided by the item's score for its own text, so one
threshold suits all. Items are scored only in blocks where the largest shares
of the passage's terms add up to the threshold. Items found this way count as leaked if both
their question and their answer are in the passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.language_id import chunks
from keyledger.operators.stored import stored

WORD = re.compile(r"[^\W_]+")
K1, B = 1.2, 0.75
#: Items whose largest shares are kept together, and characters of items in one index.
BLOCK_ITEMS, INDEX_CHARS = 8, 2_000_000
#: Bounds added up at once, which limits memory, and what rounding may take from a bound.
CELLS, SLACK = 4_000_000, 1e-4


def word_list(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's answer is its last sentence of three words or more; the rest is the question."""
    ends = [0, *(m.end() for m in re.finditer(r"[.!?:]\s+|\n+", text)), len(text)]
    for start in reversed(ends[:-1]):
        if len(word_list(text[start:])) >= 3:
            return word_list(text[:start]), word_list(text[start:])
    return [], word_list(text)


def grams(words: list[str]) -> set[tuple[str, ...]]:
    size = min(3, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """The share of a part's three-word runs that the passage has; 1 for an empty part."""
    wanted = grams(part)
    size = min(3, len(part))
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
    return len(wanted & there) / len(wanted) if wanted else 1.0


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each item's distinct words, and a row without a word that has their whole number."""
    for batch in batches:
        rows = [row for words in map(word_list, batch.text) if words for row in [(None, len(words)), *((w, None) for w in set(words))]]
        yield pd.DataFrame(rows, columns=["term", "words"]).astype({"words": "Int64"})


class BenchmarkCounts:
    """Counts over all items of a benchmark, so that scores do not depend on how it is split into indexes."""

    def __init__(self, items: DataFrame):
        terms = stored(items.select("text").mapInPandas(_terms, "term string, words long"), "benchmark_terms")
        sizes = terms.where("term is null").agg(F.count("words"), F.avg("words"), F.max("words")).first()
        self.items, self.mean_words, self.longest = sizes[0], sizes[1] or 1.0, int(sizes[2] or 1)
        self._holding = stored(terms.where("term is not null").groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term_counts")

    def holding(self, terms: list[str]) -> list[int]:
        """How many items hold each of the terms of one index."""
        wanted = self._holding.sparkSession.createDataFrame([(t,) for t in terms], "term string")
        counts = dict(map(tuple, self._holding.join(F.broadcast(wanted), "term").collect()))
        return [counts[t] for t in terms]


class ItemIndex:
    """Postings of items in blocks, with each term's share of an item's own score.

    ``most`` has a term's largest share in any item, ``block_most`` its largest
    in each block; the last row of both stands for unknown words.
    """

    def __init__(self, items: list[tuple[int, str]], known: BenchmarkCounts):
        self.items = [(item, question_and_answer(text)) for item, text in items if word_list(text)]
        counts = [Counter(question + answer) for _, (question, answer) in self.items]
        lengths = np.array([sum(c.values()) for c in counts], dtype=float)
        self.half = known.longest
        found = sorted(set().union(*counts))
        self.terms = {t: i for i, t in enumerate(found)}
        df = np.array(known.holding(found), dtype=float)
        idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
        self.block_most = np.zeros((len(found) + 1, -(-len(counts) // BLOCK_ITEMS)), dtype=np.float32)
        postings: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in self.block_most[0]]
        for i, count in enumerate(counts):
            ids = np.array([self.terms[t] for t in count])
            tf = np.array(list(count.values()), dtype=float)
            gain = idf[ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[i] / known.mean_words))
            share, block = gain / gain.sum(), i // BLOCK_ITEMS
            self.block_most[ids, block] = np.maximum(self.block_most[ids, block], share)
            postings[block].append((ids, share))
        self.most = self.block_most.max(axis=1, initial=0)
        self.blocks = [
            (*map(np.concatenate, zip(*own)), np.cumsum([0, *(len(ids) for ids, _ in own[:-1])])) for own in postings
        ]

    def passages(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and first word of each passage, and its known terms as passage * len(most) + term.

        Passages are twice ``half`` long and begin every ``half`` words, so a
        word is in the one that begins before it and in the one before that.
        """
        lengths = np.array([len(own) for own in words])
        number = np.maximum(-(-lengths // self.half) - 1, 1)
        text = np.repeat(np.arange(len(words)), number)
        first = np.cumsum(number) - number
        ids = np.fromiter((self.terms.get(w, -1) for own in words for w in own), dtype=np.int64, count=lengths.sum())
        known = np.flatnonzero(ids >= 0)
        owner = np.repeat(np.arange(len(words)), lengths)[known]
        place = (known - (np.cumsum(lengths) - lengths)[owner]) // self.half
        size = len(self.most)
        here, before = place < number[owner], place > 0
        keys = (first[owner] + place) * size + ids[known]
        return text, (np.arange(len(text)) - first[text]) * self.half, np.unique(np.concatenate([keys[here], keys[before] - size]))

    def search(self, keys: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """Passage, item and score wherever the score reaches ``threshold``."""
        passage, term = np.divmod(keys, len(self.most))
        reach = np.bincount(passage, self.most[term])
        some = reach[passage] >= threshold - SLACK
        passage, term = passage[some], term[some]
        begin = np.flatnonzero(np.diff(passage, prepend=-1))
        end = np.append(begin[1:], len(passage))
        step = max(1, CELLS // (2 * self.half * len(self.blocks)))
        there = np.zeros(len(self.most), dtype=bool)
        for low in range(0, len(begin), step):
            at, to = begin[low : low + step], end[low : low + step]
            bounds = np.add.reduceat(self.block_most[term[at[0] : to[-1]]], at - at[0], axis=0)
            for row in np.flatnonzero((bounds >= threshold - SLACK).any(axis=1)):
                own = term[at[row] : to[row]]
                there[own] = True
                for block in np.flatnonzero(bounds[row] >= threshold - SLACK):
                    ids, share, items = self.blocks[block]
                    score = np.add.reduceat(share * there[ids], items)
                    for i in np.flatnonzero(score >= threshold):
                        yield int(passage[at[row]]), int(block * BLOCK_ITEMS + i), float(score[i])
                there[own] = False

    def leaks(self, texts: list[str], threshold: float, least: float) -> dict[tuple[int, int], tuple[float, float, float]]:
        """By text and item: the best passage's score and its overlaps with question and answer."""
        words = [word_list(text) for text in texts]
        text, start, keys = self.passages(words)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, i, score in self.search(keys, threshold):
            item, (question, answer) = self.items[i]
            own = words[text[passage]][start[passage] : start[passage] + 2 * self.half]
            shares = overlap(question, own), overlap(answer, own)
            if min(shares) >= least:
                key = int(text[passage]), item
                found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, *shares))
        return found


LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, least_overlap: float = 0.6) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that it repeats.

    Passages are twice as long as the longest item and overlap by half, so an
    item lies within one. Large benchmarks are indexed in blocks of
    ``INDEX_CHARS`` characters, each compared with all documents; scores are the same as in one index. Null and
    empty texts match nothing; repeated items count once.
    """
    items = stored(benchmark.select("item_id", "text").where("text is not null").distinct(), "benchmark_items")
    known, rows = BenchmarkCounts(items), items.orderBy("item_id", "text").toLocalIterator()

    def indexes() -> Iterator[ItemIndex]:
        part, size = [], 0
        for item, text in rows:
            part.append((item, text))
            size += len(text)
            if size >= INDEX_CHARS:
                yield ItemIndex(part, known)
                part, size = [], 0
        yield ItemIndex(part, known)

    out = docs.sparkSession.createDataFrame([], LEAKS)
    for number, index in enumerate(indexes()):
        if not index.items:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch.doc_id.to_numpy()
                found = [
                    (ids[start + row], item, *values)
                    for start, texts in chunks(batch.text)
                    for (row, item), values in shared.value.leaks(texts, threshold, least_overlap).items()
                ]
                yield pd.DataFrame(found, columns=[c.split()[0] for c in LEAKS.split(", ")])

        leaks = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(search, LEAKS)
        out = leaks if not number else out.union(leaks)
    return out

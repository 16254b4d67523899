"""Documents that share most of their word n-grams, by MinHash with banding.

A document's signature is cut into bands. Documents that share the first
values of a band are candidates. How many values count is fixed beforehand,
as many as the expected recall allows. Candidates whose
signatures agree form groups, in which all Jaccard similarities are computed
exactly. Texts with equal n-grams count as one until the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.blocks import cells, forest
from keyledger.llm.components import connected_components
from keyledger.operators.stored import stored

SHINGLE_WORDS = 5
TREES, DEPTH = 16, 6
HASHES = TREES * DEPTH
_FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each lower-cased word; punctuation only separates words."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted set of hashes of ``SHINGLE_WORDS`` words; a shorter text is one shingle."""
    words = words.astype(np.int64).view(np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = (out ^ words[i : len(words) - size + 1 + i]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(own: np.ndarray) -> np.ndarray:
    """The least of each of ``HASHES`` hashes over a set of shingles."""
    least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for low in range(0, len(own), 2_048):
        part = (own[low : low + 2_048, None] * _FACTORS) >> np.uint64(32)
        least = np.minimum(least, part.min(axis=0).astype(np.uint32))
    return least


def prefix_depth(similarity: float, recall: float) -> int:
    """The longest prefix at which the tries find pairs of ``similarity`` with ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, words in zip(batch.doc_id, batch.words):
            if words is not None and len(own := shingles(words)):
                rows.append((doc_id, hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest(), signature(own).tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "digest", "signature"])


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch.node, "shingles": [shingles(w).tobytes() for w in batch.words]})


def _agreeing(threshold: float):
    """Connect the members of a cell whose signatures agree in enough places."""

    def edges(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("node")  # edges then lead to the smallest node
        nodes = cell.node.to_numpy()
        signs = np.frombuffer(b"".join(cell.signature), dtype="<u4").reshape(len(cell), -1)
        linked = np.zeros((len(cell), len(cell)), dtype=bool)
        for i, own in enumerate(signs):
            linked[i] = (signs == own).mean(axis=1) >= threshold
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in forest(linked)], columns=["a", "b"])

    return edges


def _verified(threshold: float):
    """Exact Jaccard similarities within a cell: each member's links, and edges that connect them."""

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("node")
        nodes, copies, block = cell.node.to_numpy(), cell.copies.to_numpy(), cell.block.to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in cell.shingles]
        size = np.array([len(s) for s in sets], dtype=np.float32)
        known, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        shared = np.flatnonzero(count > 1)
        column = np.full(len(known), -1)
        column[shared] = np.arange(len(shared))
        column = column[place]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for low in range(0, len(shared), 4_096):
            here = (column >= low) & (column < low + 4_096)
            part = np.zeros((len(sets), min(4_096, len(shared) - low)), dtype=np.float32)
            part[owner[here], column[here] - low] = 1
            common += part @ part.T
        linked = common >= np.float32(threshold) * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(linked, False)
        if cell.low.iloc[0] != cell.high.iloc[0]:
            linked &= block[:, None] != block  # pairs within a block have a cell of their own
        out = pd.DataFrame({"a": nodes, "b": None, "links": (linked * copies).sum(axis=1)})
        edges = pd.DataFrame([(nodes[a], nodes[b], 0) for a, b in forest(linked)], columns=["a", "b", "links"])
        return pd.concat([out.astype({"b": "Int64"}), edges.astype({"b": "Int64"})])

    return links


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.998) -> DataFrame:
    """doc_id, class_id and number of links of every document (doc_id, text).

    A link joins two documents whose sets of five-word shingles have at least
    this Jaccard similarity, case and punctuation aside. ``class_id`` is the
    smallest doc_id that links lead to. Texts without words, null ones too,
    have no link and are classes of their own. Rows repeated in full count as
    one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(
        texts.select("doc_id", word_hashes(F.col("text")).alias("words")).mapInPandas(
            _sketch, "doc_id long, digest string, signature binary"
        ).dropDuplicates(["doc_id", "digest"]),
        "sketches",
    )
    same = stored(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")
        ),
        "equal_texts",
    )
    depth = prefix_depth(similarity, recall)
    prefixes = F.array(
        *(F.xxhash64(F.lit(t), F.substring("signature", 4 * DEPTH * t + 1, 4 * depth)) for t in range(TREES))
    )
    placed = same.select("node", F.explode(prefixes).alias("prefix"))
    groups = (
        placed.groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("mix"), F.min("node").alias("least"))
        .where("n > 1")
        # The same members often meet in several tries: once is enough.
        .groupBy("n", "mix", "least")
        .agg(F.min("prefix").alias("prefix"))
        .select("prefix", "n")
    )
    candidates = stored(cells(placed, "prefix", stored(groups, "prefixes"), "node"), "candidates")
    signed = candidates.join(same.select("node", "signature"), "node")
    # Five standard deviations below the similarity, so that agreement loses no pair.
    agree = similarity - 5 * (similarity * (1 - similarity) / HASHES) ** 0.5
    edges = signed.groupBy("prefix", "low", "high").applyInPandas(_agreeing(agree), "a long, b long")
    members = stored(connected_components(edges), "candidate_groups")

    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    sets = (
        texts.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("node"), word_hashes(F.col("text")).alias("words"))
        .mapInPandas(_shingle_sets, "node long, shingles binary")
    )
    dealt = cells(members, "component", sizes, "node").join(same.select("node", "copies"), "node").join(sets, "node")
    verified = stored(
        dealt.groupBy("component", "low", "high").applyInPandas(_verified(similarity), "a long, b long, links long"),
        "links",
    )
    classes = connected_components(verified.where("b is not null").select("a", "b"))
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    resolved = same.join(links, "node", "left").join(classes, "node", "left").select(
        "digest",
        F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    with_words = sketches.select("doc_id", "digest").join(resolved, "digest").select("doc_id", "class_id", "links")
    without = texts.where(F.coalesce(~F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(True)))
    return with_words.union(without.select("doc_id", "doc_id", F.lit(0).cast("long")).distinct())

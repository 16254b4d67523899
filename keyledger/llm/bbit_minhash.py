"""Near copies among documents, by b-bit MinHash.

A document is the set of its runs of five words. Of each of its ``HASHES``
minima only the ``LOW_BITS`` low bits are kept, packed into bit planes, so a
signature takes 32 bytes and two are compared by counting bits. Documents that
agree in a whole band of minima are candidates. Each is first compared with
the smallest document of a band only, which connects most members of a group
at the cost of one comparison each. Bands that still hold documents of different
components are then compared in full, within tasks of bounded size: by signature
first, and in the groups that this leaves by full sets. Tasks return the edges that
connect documents, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.components import connected_components
from keyledger.operators.sizing import materialize_bounded
from keyledger.operators.stored import stored

RUN_WORDS = 5
#: Two documents with a similarity of 0.85 share a band with a probability of 0.99995.
BANDS, BAND_ROWS = 21, 6
HASHES, LOW_BITS = 128, 2
#: 64-bit integers that hold one bit plane of a signature.
PLANE = HASHES // 64
#: Signatures, and word runs of full sets, on each side of a task that compares documents with each other.
CELL_ROWS, CELL_RUNS = 1_024, 1_000_000
#: The most that the ids of documents whose full sets are needed may take, to be sent to every task.
MEMBER_BYTES = 64 * 1024**2
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>"


def word_runs(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, an empty one none.

    Only A-Z are lower-cased, and only ASCII white space parts words: that is how
    Python treats bytes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), dtype=np.uint64)
    size = min(RUN_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : len(words) - size + 1 + i]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minima(runs: np.ndarray) -> np.ndarray:
    """The least of each of ``HASHES`` hashes over a set of runs."""
    least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for low in range(0, len(runs), 2_048):
        part = (runs[low : low + 2_048, None] * _FACTORS) >> np.uint64(32)
        least = np.minimum(least, part.min(axis=0).astype(np.uint32))
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, of its number and its whole minima."""
    rows = least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for i in range(BAND_ROWS):
        keys = (keys ^ rows[:, i]) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima: first all lowest bits, then all second ones."""
    planes = [np.packbits(((least >> np.uint32(b)) & np.uint32(1)).astype(np.uint8)) for b in range(LOW_BITS)]
    return np.concatenate(planes).view(np.int64)


def most_differences(percent: int) -> int:
    """How many minima may differ in their low bits at this similarity.

    Unequal minima agree in ``LOW_BITS`` bits by chance, which lowers the
    expected number; four standard deviations are added to it.
    """
    share = (1 - percent / 100) * (1 - 0.5**LOW_BITS)
    return int(HASHES * share + 4 * (HASHES * share * (1 - share)) ** 0.5)


def differences(a: Column, b: Column) -> Column:
    """The number of minima whose low bits differ."""
    unequal = lambda i: F.element_at(a, i).bitwiseXOR(F.element_at(b, i))
    words = [
        F.bit_count(unequal(i).bitwiseOR(unequal(PLANE + i))) for i in range(1, PLANE + 1)
    ]
    return sum(words[1:], words[0])


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.doc_id, batch.text):
            runs = word_runs(text)
            least = minima(runs)
            digest = hashlib.blake2b(runs.tobytes(), digest_size=16).digest()
            rows.append((doc_id, len(runs), digest, band_keys(least), packed(least)))
        out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", "bits"])
        yield out.astype({"doc_id": "Int64"})


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch.doc_id, "data": [word_runs(t).view(np.int64) for t in batch.text]})


def _alike(most: int):
    """Which documents of a cell have a signature close to a given one."""

    def matcher(every: pd.Series):
        planes = lambda rows: np.array(rows, dtype=np.int64).reshape(-1, LOW_BITS * PLANE).view(np.uint64)
        bits = planes(every.tolist())

        def match(own: np.ndarray) -> np.ndarray:
            unequal = bits ^ planes([own])
            return np.bitwise_count(unequal[:, :PLANE] | unequal[:, PLANE:]).sum(axis=1) <= most

        return match

    return matcher


def _near(percent: int):
    """Which documents of a cell share ``percent`` of the runs that they or a given one have."""

    def matcher(every: pd.Series):
        known, place = np.unique(np.concatenate(every.to_list()), return_inverse=True)
        sizes = every.str.len().to_numpy()
        starts = np.cumsum(sizes) - sizes

        def match(own: np.ndarray) -> np.ndarray:
            there = np.isin(known, own, assume_unique=True)
            common = np.add.reduceat(there[place], starts, dtype=np.int64)
            return 100 * common >= percent * (sizes + len(own) - common)

        return match

    return matcher


def _edges(matcher):
    """Edges that connect the documents of a cell whose ``data`` match and which nothing connects yet."""

    def edges(cell: pd.DataFrame) -> pd.DataFrame:
        some, every = cell[cell.apart], cell[~cell.apart]
        found = []
        if len(some) and len(every):
            match = matcher(every.data)
            nodes, part = every.node.to_numpy(), every.label.to_numpy().copy()
            joined: dict[int, int] = {}
            for node, label, own in zip(some.node, some.label, some.data):
                while label in joined:
                    label = joined[label]
                others, first = np.unique(np.where(match(own), part, label), return_index=True)
                for other, at in zip(others.tolist(), first.tolist()):
                    if other != label:
                        found.append((node, nodes[at]))
                        part[part == other] = label
                        joined[other] = label
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return edges


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Size of the set, component and whether it is kept, for every document (doc_id, text).

    Two documents are linked if they share at least ``percent`` of the runs
    that either has. ``component_id`` is the smallest doc_id that links lead to,
    and only that document is ``kept``. Texts without words, null ones too, are linked
    with nothing. Rows repeated in full count as one document; so do rows that
    share only their doc_id, linked by any of their texts. Rows without a doc_id are
    linked with nothing and kept.
    """
    most = most_differences(percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(texts.mapInPandas(_sketch, SKETCH), "sketches")
    nodes = stored(
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "distinct_texts",
    )
    signed = nodes.select("node", "bits")
    placed = nodes.select("node", F.explode("bands").alias("band"))
    leaders = placed.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(placed.join(leaders.drop("n"), "band"), "shared_bands")
    stars = shared.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))

    def full_sets(members: DataFrame) -> DataFrame:
        """The runs (node, data) of some documents."""
        wanted = materialize_bounded(members.select(F.col("node").alias("doc_id")).distinct(), MEMBER_BYTES)
        holders = texts.join(wanted.for_join(), "doc_id", "left_semi").distinct()
        return stored(holders.mapInPandas(_full_sets, "node long, data array<long>"), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that are near copies: first by signature, then by full sets."""
        close = stored(_by_signature(pairs, signed, most), "candidates")
        sets = full_sets(close.select(F.col("a").alias("node")).union(close.select("b")))
        common = F.size(F.array_intersect("own", "other"))
        union = F.size("own") + F.size("other") - common
        both = close.join(sets.toDF("a", "own"), "a").join(sets.toDF("b", "other"), "b")
        return stored(both.where(100 * common >= percent * union).select("a", "b"), "links")

    # One comparison connects most members of a group; only what stays apart needs more.
    tried = stored(stars.groupBy("a").agg(F.min("b").alias("b")), "first_pairs")
    links = linked(tried)
    parts = stored(connected_components(links), "parts")
    labelled = stored(
        signed.join(parts, "node", "left").select("node", F.coalesce("component", "node").alias("label")), "labels"
    )
    apart = (
        stars.distinct()
        .join(tried, ["a", "b"], "left_anti")
        .join(labelled.toDF("a", "first"), "a")
        .join(labelled.toDF("b", "second"), "b")
        .where("first != second")
        .select("a", "b")
    )
    in_bands = _compare(shared.select(F.col("band").alias("group"), "node").join(labelled, "node"), signed, CELL_ROWS, _alike(most), 3)
    close = stored(_by_signature(apart, signed, most).union(in_bands), "close_pairs")
    if not close.isEmpty():
        known = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = stored(connected_components(close.union(known)), "close_groups")
        members = groups.select(F.col("component").alias("group"), "node").join(labelled, "node")
        several = members.groupBy("group").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
        mixed = stored(members.join(several.select("group"), "group", "left_semi"), "mixed_groups")
        more = _compare(mixed, full_sets(mixed.select("node")), CELL_RUNS, _near(percent))
        parts = stored(connected_components(links.union(stored(more, "links"))), "parts")
    found = nodes.select("digest", "node").join(parts, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest").distinct()
        .join(found, "digest", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _by_signature(pairs: DataFrame, signed: DataFrame, most: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose signatures differ in ``most`` minima at most."""
    both = pairs.join(signed.toDF("a", "own"), "a").join(signed.toDF("b", "other"), "b")
    return both.where(differences(F.col("own"), F.col("other")) <= most).select("a", "b")


def _compare(members: DataFrame, data: DataFrame, limit: int, matcher, least: int = 2) -> DataFrame:
    """Edges (a, b) that connect matching documents with different labels within each group.

    ``members`` has group, node and label, ``data`` each node's signature or set. Only documents outside a
    group's largest component are compared, each with the whole group, in cells of about ``limit`` values on
    each side. Groups with the same documents are compared once, those with fewer than ``least`` not at all.
    """
    mixed = (
        members.groupBy("group", "label")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("mix"))
        .groupBy("group")
        .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("label", "n").alias("main"), F.bit_xor("mix").alias("mix"))
        .where(f"n >= {least} and most < n")
        .groupBy("n", "mix", "most", "main")
        .agg(F.min("group").alias("group"))
    )
    found = members.join(mixed, "group").join(data.toDF("node", "data"), "node").withColumn("apart", F.col("label") != F.col("main"))
    found = stored(found.select("group", "node", "label", "data", "apart"), "compared")
    size = F.lit(1) if limit == CELL_ROWS else F.size("data")
    blocks = lambda which: F.greatest(F.ceil(F.sum(F.when(which, size)) / limit), F.lit(1))
    sized = found.join(found.groupBy("group").agg(blocks(F.lit(True)).alias("whole"), blocks(F.col("apart")).alias("part")), "group")
    place = F.xxhash64("node")
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["group", "node", "label", "data"]
    every = sized.select(*columns, F.lit(False).alias("apart"), F.pmod(place, "whole").alias("high"), each("part").alias("low"))
    some = sized.where("apart").select(*columns, "apart", each("whole").alias("high"), F.pmod(place, "part").alias("low"))
    return every.union(some).groupBy("group", "high", "low").applyInPandas(_edges(matcher), "a long, b long")

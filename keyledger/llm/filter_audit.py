"""How quality filters interact: what each removes, in whatever order they run.

A document that fails some filters survives every set of filters without
them. Five filters have 32 sets, so a document is one 32-bit word with a bit
for each set that it survives. Adding up these words bit by bit gives the
survivors of every set, and differences of those answer every order of the
filters at once. The words are added with carry-save adders, which put three words
into two bit planes for a handful of operations on whole columns.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.operators.stored import stored

#: What fails a document, by the filter's letter; each filter's bit is its place here.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "distinct words are less than 80 % of all words",
    "C": "capitals A-Z are more than 10 % of all characters",
    "D": "holds any of # $ % & * |",
    "E": "repeats the text of a document with a smaller doc_id",
}
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
REPEATS = 1 << list(FILTERS).index("E")
SETS = 1 << len(FILTERS)
#: The sets of filters that a document survives, by the filters that it fails.
SURVIVED = np.array([sum(1 << s for s in range(SETS) if not s & fails) for fails in range(SETS)], dtype=np.uint32)
LABELS = ["good", "toxic"]


def own_failures(text: str | None) -> int:
    """The bits of the filters that a text fails on its own account, without ``E``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * len(text or "")) << 2
        | (len(data.translate(None, SYMBOLS)) < len(data)) << 3
    )


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, by carry-save addition.

    Three columns of words of one weight become a column of sums of that weight and
    one of carries of twice the weight, until two words are left at most.
    """
    counts, weight = np.zeros(SETS, dtype=np.int64), 1
    places = np.arange(SETS, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third :]])
        for word in words:
            counts += weight * ((word >> places) & np.uint32(1)).astype(np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text or "" for text in batch.text]
        digests = [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
        yield batch[["doc_id", "part"]].assign(fails=list(map(own_failures, texts)), digest=digests)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (*group, positional_counts(SURVIVED[own.to_numpy()]))
            for group, own in batch.groupby(["part", *LABELS]).fails
        ]
        yield pd.DataFrame(rows, columns=["part", *LABELS, "survivors"])


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part: ``all_``, ``good`` and ``toxic``, arrays of the survivors of every set of filters.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic. The part is
    the lang, empty if null. A null text is empty. Of documents with the same text only
    the smallest doc_id passes ``E``; a row repeated in full passes with it, and a row
    without a doc_id does not. A document that has several labels is good or toxic if one
    of them says so.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string")
    )
    described = stored(rows.mapInPandas(_describe, "doc_id long, part string, fails int, digest binary"), "described")
    # Joined by document, not by text: a text that a third of them share is no hot key.
    first = described.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    says = lambda name: F.max((F.col(name) == 1).cast("int"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(says("quality").alias("good"), says("toxic").alias("toxic"))
    known = (
        described.join(first, ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .select(
            "part",
            *(F.coalesce(F.col(name), F.lit(0)).alias(name) for name in LABELS),
            (F.col("fails") + F.when(F.col("first"), 0).otherwise(REPEATS)).alias("fails"),
        )
    )
    counts = known.mapInPandas(_count, "part string, good int, toxic int, survivors array<long>")
    total = lambda weight: F.array(*(F.sum(F.col("survivors")[s] * weight) for s in range(SETS)))
    return counts.groupBy("part").agg(total(F.lit(1)).alias("all_"), *(total(F.col(name)).alias(name) for name in LABELS))


def _steps() -> Iterator[tuple[str, int, int, int, int]]:
    """Order, step, the step's filter, and the sets of filters before and after it."""
    for order in itertools.permutations(range(len(FILTERS))):
        done = 0
        for step, own in enumerate(order, 1):
            yield "".join(list(FILTERS)[i] for i in order), step, 1 << own, done, done | 1 << own
            done |= 1 << own


def _removed_in_all_orders(own: int) -> Column:
    """What a filter removes, added up over all orders of the filters.

    A set that lacks the filter comes right before it in ``|set|! (4 - |set|)!`` orders.
    """
    terms = []
    for before in (s for s in range(SETS) if not s & own):
        size = before.bit_count()
        orders = math.factorial(size) * math.factorial(len(FILTERS) - 1 - size)
        terms.append(orders * (F.col("all_")[before] - F.col("all_")[before | own]))
    return sum(terms[1:], terms[0])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of every order of the filters keeps and removes, for each part.

    ``kept`` after the step, ``removed`` by it; ``redundant`` fail its filter but were
    removed before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost``
    are the removed ones with that label; ``shapley`` is what the filter removes,
    added up over all orders. See :func:`survivors` for nulls and repeated rows. An
    empty table has no part, so no rows.
    """
    every = SETS - 1
    steps = F.array(
        *(
            F.struct(*(F.lit(v).alias(n) for n, v in zip(("filter_order", "step", "own", "before", "after"), step)))
            for step in _steps()
        )
    )
    shapley = F.create_map(*(c for i in range(len(FILTERS)) for c in (F.lit(1 << i), _removed_in_all_orders(1 << i))))
    found = survivors(docs, labels).withColumn("shapley", shapley)
    at = lambda name, place: F.get(F.col(name), place)
    lost = lambda name: at(name, F.col("before")) - at(name, F.col("after"))
    fail = at("all_", F.lit(0)) - at("all_", F.col("own"))
    return found.select("*", F.inline(steps)).select(
        "part",
        "filter_order",
        "step",
        at("all_", F.col("after")).alias("kept"),
        lost("all_").alias("removed"),
        (fail - lost("all_")).alias("redundant"),
        (at("all_", F.lit(every) - F.col("own")) - at("all_", F.lit(every))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("shapley")[F.col("own")].alias("shapley"),
    )

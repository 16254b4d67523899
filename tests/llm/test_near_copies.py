"""Near copies by b-bit MinHash against all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from keyledger.llm import bbit_minhash
from keyledger.llm.bbit_minhash import differences, minima, most_differences, near_copies, packed, word_runs
from tests.llm.test_corpus import docs, prose


def sets(text: str | None) -> set[tuple[str, ...]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    own, label = {i: sets(t) for i, t in texts.items()}, {i: i for i in texts}
    linked = [
        (a, b) for a in own for b in own if a < b and own[a] and own[b]
        and 100 * len(own[a] & own[b]) >= 85 * len(own[a] | own[b])
    ]
    for _ in texts:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def altered(seed: int, base: list[str], changes: int) -> str:
    rng, own = random.Random(seed), list(base)
    for _ in range(changes):
        own[rng.randrange(len(own))] = f"new{rng.randrange(10**9)}"
    return " ".join(own)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(5, 300).split()
    same = " ".join(base)
    odd = [None, "", " \t\n", "one two", "ONE  two", "one two.", "É x", "é x", same, same.upper(), same.replace(" ", "  ", 1)]
    near = [altered(i, base, i % 14) for i in range(120)]
    return odd + near + [prose(6, 6_000)] + [altered(900, prose(6, 6_000).split(), 40)]


def test_components_equal_all_pairs(spark, texts):
    table = docs(spark, texts)
    found = near_copies(table.union(table.where("doc_id in (0, 3, 8)"))).orderBy("doc_id").collect()
    want = components(dict(enumerate(texts)))
    assert [(r.doc_id, r.component_id, r.n_shingles) for r in found] == [(i, want[i], len(sets(texts[i]))) for i in want]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_every_member_of_a_mixed_band_is_compared(spark, monkeypatch):
    """The smallest document is near none, yet shares bands with others that are near each other."""
    monkeypatch.setattr(bbit_minhash, "CELL_ROWS", 4)
    monkeypatch.setattr(bbit_minhash, "CELL_RUNS", 2_000)
    base = prose(8, 400).split()
    first = altered(1, base, 22)
    rows = [first] + [altered(10 + i, base, 4) for i in range(30)] + [altered(50 + i, first.split(), 4) for i in range(12)]
    found = {r.doc_id: r.component_id for r in near_copies(docs(spark, rows)).collect()}
    assert found == components(dict(enumerate(rows)))


def test_rows_without_an_id_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a b"), (4, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, near_copies(table).collect()), key=str) == sorted([(None, 1, None, True), (4, 1, 2, False), (2, 1, 2, True)], key=str)
    assert near_copies(table.limit(0)).count() == 0


def test_signatures_let_similar_sets_pass(spark):
    """Of 2,000 pairs with a similarity of 0.85, at most two are lost by bands and bits together."""
    rng, rows = random.Random(1), []
    for _ in range(2_000):
        shared = [rng.getrandbits(64) for _ in range(340)]
        a, b = ([*shared, *(rng.getrandbits(64) for _ in range(30))] for _ in "ab")
        signs = [minima(bbit_minhash.np.array(own, dtype="uint64")) for own in (a, b)]
        meet = bool((bbit_minhash.band_keys(signs[0]) == bbit_minhash.band_keys(signs[1])).any())
        rows.append((meet, *(packed(s).tolist() for s in signs)))
    table = spark.createDataFrame(rows, "meet boolean, a array<long>, b array<long>")
    close = differences(F.col("a"), F.col("b")) <= most_differences(85)
    assert table.where(F.col("meet") & close).count() >= 1_998


def test_only_ascii_letters_lose_their_case():
    assert len(word_runs("É x")) == 1 and (word_runs("É x") != word_runs("é x")).all()
    assert (word_runs("A b") == word_runs("a\x0bB")).all()

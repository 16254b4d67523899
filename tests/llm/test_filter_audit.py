"""The audit of quality filters against running them in every order, on made-up texts."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np

from keyledger.llm.filter_audit import audit_filters, positional_counts
from tests.llm.test_corpus import prose

SCHEMA = "doc_id long, text string, lang string, fails int, good int"


def failures(doc_id: int, text: str, texts: dict[int, str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(other < doc_id and same == text for other, same in texts.items()),
    }
    return {name for name, fails in checks.items() if fails}


def run_in_order(order, docs, fails, good, toxic):
    gone, out = set(), []
    for name in order:
        failing = {i for i in docs if name in fails[i]}
        removed = failing - gone
        out.append((
            len(docs) - len(gone | removed), len(removed), len(failing & gone),
            sum(fails[i] == {name} for i in docs), len(removed & good), len(removed & toxic),
        ))
        gone |= removed
    return out


def test_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    unique = [" ".join(f"w{i}" for i in range(120)), " ".join(f"w{i}" for i in range(99)), prose(1, 300), "", "ÀÉ AB", "$" * 9]
    texts = {i: rng.choice([*unique, prose(i, 130), prose(i, 20) + " | X", " ".join(f"W{i}{j}" for j in range(110))]) for i in range(150)}
    texts |= {200: None, 201: ""}
    langs = {i: rng.choice(["en", "de", "", None]) for i in texts}
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in texts if i % 3}
    table = spark.createDataFrame([(i, t, langs[i], 7, 7) for i, t in texts.items()], SCHEMA)
    marks = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()] + [(5000, 1, 1, "x"), (0, None, None, "x")], "doc_id long, quality int, toxic int, part string")
    found = {(r.part, r.filter_order, r.step): r for r in audit_filters(table, marks).collect()}
    plain = {i: t or "" for i, t in texts.items()}
    fails = {i: failures(i, t, plain) for i, t in plain.items()}
    good, toxic = ({i for i, v in labels.items() if v[n]} for n in (0, 1))
    seen = 0
    for part in ("en", "de", ""):
        docs = {i for i in texts if (langs[i] or "") == part}
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            for step, want in enumerate(run_in_order(order, docs, fails, good, toxic), 1):
                row = found[part, "".join(order), step]
                assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost) == want
                total[order[step - 1]] += row.removed
                seen += 1
        assert all(r.shapley == total[r.filter_order[r.step - 1]] for r in found.values() if r.part == part)
    assert seen == len(found) == 3 * 600


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", "en", 0, 0), (1, "a", "en", 0, 0), (2, "a", "en", 0, 0), (None, "a", "en", 0, 0)]
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame(rows, SCHEMA)
    first = audit_filters(table, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (2, 2, 0)
    assert audit_filters(table, labels.limit(0)).count() == 600
    assert audit_filters(table.limit(0), labels).count() == 0


def test_positional_counts_equal_sums_of_bits():
    for size in (0, 1, 2, 3, 10, 1_000):
        words = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
        assert positional_counts(words).tolist() == [int(((words >> b) & 1).sum()) for b in range(32)]

"""Corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyledger.llm import decontamination, toxicity
from keyledger.llm.blocks import forest
from keyledger.llm.components import connected_components
from keyledger.llm.decontamination import find_leaks
from keyledger.llm.language_id import UNKNOWN, fit_profiles, identify
from keyledger.llm.licenses import find_licenses, known_wordings
from keyledger.llm.near_duplicates import near_duplicates, prefix_depth
from keyledger.llm.packing import HarmonicBins, packed_pieces, piece_lengths
from keyledger.llm.surrogates import NAMES, replace_personal_data
from keyledger.llm.token_counts import SIDE, TokenLedger
from keyledger.llm.url_rules import judge
from keyledger.llm.vector_search import nearest_embeddings

DOCS = "doc_id long, text string, component string, digest int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("ban", "cor", "dim", "fel", "gus", "hap", "jor")]


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def docs(spark, texts: list[str | None]):
    """Texts numbered from 0, with extra columns named like some that the operators use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return docs(spark, [])


def test_packing_keeps_every_token_without_padding(spark, empty):
    texts = [None, "", prose(1, 900), "ab<|endoftext|> é\n\n  x", prose(2, 40), prose(2, 40), "\U0001f600" * 30]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    pieces, bins = packed_pieces(docs(spark, texts)).collect(), {}
    reached = dict.fromkeys(range(len(texts)), 0)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        reached[p.doc_id] += p.length
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], dtype="<u4")
        assert p.ids_crc32 == zlib.crc32(part.tobytes())
        bins.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert reached == {i: len(own) for i, own in enumerate(ids)}
    for own in bins.values():
        filled = 0
        for offset, length in sorted(own):
            assert offset == filled
            filled += length
        assert filled <= 1024 and filled & (filled - 1) == 0
    assert packed_pieces(empty).count() == 0


def test_left_over_pieces_fill_powers_of_two():
    for seed in range(50):
        rng, bins, total = random.Random(seed), HarmonicBins(64), 0
        for _ in range(rng.randrange(20)):
            for length in piece_lengths(rng.randrange(1, 200), 64):
                total += length - sum(p[0] for p in bins.add(length, (length,)))
        sizes = [sum(p[0] for p in group) for group in bins.rest()]
        assert sum(sizes) == total and all(n & (n - 1) == 0 and n <= 64 for n in sizes)


def test_languages_are_told_apart(spark, empty):
    first = [("a", f"the {w} of this and that") for w in WORDS]
    second = [("b", f"der {w} und nicht die schöne") for w in WORDS]
    known = spark.createDataFrame(first + second + [("a", None), (None, "x")], "lang string, text string")
    texts = ["this of that and the", "NICHT die schöne und der", "12 34!", "", None]
    found = identify(docs(spark, texts), fit_profiles(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["a", "b", UNKNOWN, UNKNOWN, UNKNOWN]
    assert all(0 <= r.score <= 1 for r in found)
    none = identify(docs(spark, texts), fit_profiles(empty.selectExpr("text", "text as lang"))).collect()
    assert {r.lang_pred for r in none} == {UNKNOWN}


def test_marginals_equal_sums_over_all_labellings():
    odds, moves = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.2, -0.5], [0.1, 0.9]])
    lengths, want = np.array([3, 0, 1]), []
    for own in (odds[:3], odds[3:]):
        total, toxic = 0.0, np.zeros(len(own))
        for bits in range(2 ** len(own)):
            y = [bits >> i & 1 for i in range(len(own))]
            weight = np.exp(sum(o * b for o, b in zip(own, y)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            total, toxic = total + weight, toxic + weight * np.array(y)
        want += list(toxic / total)
    assert np.allclose(toxicity.marginals(odds, lengths, moves), want)


def test_toxic_words_and_their_forms_are_found(spark, empty):
    # "grumbo" is an insult made up for this test; the labels are too.
    clean = [prose(i, 30) for i in range(60)]
    bad = [f"{prose(i + 100, 9)} grumbo{e} {prose(i + 200, 9)}" for i, e in enumerate(["", "s", "lin"] * 20)]
    field = toxicity.fit(clean + bad, [0] * 60 + [1] * 60)
    texts = [prose(999, 500), f"{prose(998, 500)} Grumbonen!", None, "", "?"]
    found = toxicity.score(docs(spark, texts), field).orderBy("doc_id").collect()
    assert [r.score >= 0.3 for r in found] == [False, True, False, False, False]
    (span,) = found[1].spans
    assert texts[1][span.start : span.end] == "Grumbonen"
    assert toxicity.score(empty, toxicity.fit([], [])).count() == 0


def test_near_duplicates_equal_brute_force(spark, empty):
    base = prose(5, 200).split()
    texts = [None, "", " ".join(base), " ".join(base).upper() + "!", "one two", "One, two.", prose(6, 200), prose(7, 3_000)]
    for seed in range(12):
        rng, own = random.Random(seed), list(base)
        for _ in range(rng.randrange(1, 9)):
            own[rng.randrange(200)] = f"new{rng.random()}".replace(".", "")
        texts.append(" ".join(own))

    def sets(text):
        own = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    own = [sets(t) for t in texts]
    linked = np.array([[i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(own)] for i, a in enumerate(own)])
    classes = list(range(len(texts)))
    for a, b in forest(linked):
        classes = [min(classes[a], classes[b]) if c in (classes[a], classes[b]) else c for c in classes]
    table = docs(spark, texts)
    repeated = table.union(table.where("doc_id in (0, 2, 6)"))
    found = near_duplicates(repeated).orderBy("doc_id").collect()
    assert [(r.class_id, r.links) for r in found] == list(zip(classes, linked.sum(axis=1)))
    assert near_duplicates(empty).count() == 0
    assert prefix_depth(0.8, 0.5) > prefix_depth(0.8, 0.999)


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(40, i) for i in range(41, 60)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys(range(40, 60), 40)}


def test_leaked_items_are_found_and_others_not(spark, empty):
    items = [(i, f"{prose(i + 50, 25)}. {prose(i + 80, 6)}.") for i in range(20)]
    bench = spark.createDataFrame([*items, items[0], (99, None), (98, "")], "item_id long, text string")
    question = items[4][1].split(".")[0]
    texts = [f"{prose(1, 300)} {items[3][1].upper()} {prose(2, 300)}", question, prose(3, 300), None, ""]
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs(spark, texts), bench).collect()] == [(0, 3)]
    assert find_leaks(empty, bench).count() == 0
    assert find_leaks(docs(spark, texts), bench.limit(0)).count() == 0


def test_leak_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = [f"{prose(i + 50, 25 + i % 9)}. {prose(i + 80, 6)}." for i in range(40)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = docs(spark, [f"{prose(i, 90)} {items[9 * i].split(' ', 5)[5]} {prose(i + 9, 90)}" for i in range(4)])
    found = lambda: sorted((r.doc_id, r.item_id, round(r.score, 6)) for r in find_leaks(texts, bench).collect())
    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 2_000)
    assert len(whole) == 4 and all(score < 1 for _, _, score in whole) and found() == whole


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(700)]
    rows[7] = (7, rows[3][1])
    odd = [(1000, None), (1050, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    units = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 256)
    want = []
    for q in range(0, 700, 50):
        score = units @ units[q]
        best = sorted((-s, i) for i, s in enumerate(score) if i != q)[:5]
        want += [(q, rank, i, int(-s)) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, nearest_embeddings(table).collect())) == want


def test_surrogates_are_consistent_and_distinct(spark, empty):
    # People, addresses and keys are made up for this test.
    texts = [
        "Write to ann.lee@mail.example.com or +1 (212) 555-0100, from 10.1.2.3.",
        "ann.lee@mail.example.com again; card 4111111111111111; password=hunter2x",
        "Mrs Anna met Herr Otto.", "Version 2.0 of 12 plans.", None, "",
    ]
    table = docs(spark, texts)
    out = replace_personal_data(table.union(table.where("doc_id = 0")), "k")
    assert out.columns == table.columns and out.count() == 7
    text = {r.doc_id: r.text for r in out.collect()}
    for value in ("ann.lee", "555-0100", "10.1.2.3", "4111111111111111", "hunter2x"):
        assert value not in text[0] + text[1]
    assert "Anna" not in text[2] and "Otto" not in text[2] and text[2].startswith("Mrs ")
    assert text[0].split()[2] == text[1].split()[0]
    assert [text[i] for i in (3, 4, 5)] == texts[3:]
    many = docs(spark, [f"a{i}@b.cd" for i in range(300)])
    assert replace_personal_data(many, "k").select("text").distinct().count() == 300
    assert replace_personal_data(empty, "k").count() == 0


def test_secrets_are_found_in_every_spelling(spark):
    # Passwords and keys are made up for this test.
    key = "9233A8ECF7C5B09FE5949719B6B82BC4"
    texts = [
        'password = "hunter2"', "Password: hunter2", '{"password": "hunter2", "n": 1}', "API_KEY='hunter2'", "secret:hunter2",
        r'{\"Token\" : \"hunter2\"}', f'TOKEN = "{key}"!!', f"see {key} there", "Password: x", 'token = {}; password = ""',
    ]
    out = [r.text for r in replace_personal_data(docs(spark, texts), "k").orderBy("doc_id").collect()]
    for before, after in zip(texts[:8], out):
        assert "hunter2" not in after and key not in after and len(after) == len(before)
    assert out[0].startswith('password = "') and out[2].startswith('{"password": "') and out[2].endswith('", "n": 1}')
    assert out[7][4:-6] == out[7][4:-6].upper() and out[6][9:-3] == out[7][4:-6]
    assert out[8] != texts[8] and out[9] == texts[9]


def test_long_secrets_are_replaced_whole(spark):
    # Tokens and keys are made up for this test.
    token, key = "eyJh.bGci-Oi_J9" * 700, "0a1b2c3d" * 16
    texts = [f"token={token} end", f'token: "{token}"', f"see {key} there", f'password = "{"correct horse, " * 400}"']
    out = [r.text for r in replace_personal_data(docs(spark, texts), "k").orderBy("doc_id").collect()]
    assert [len(t) for t in out] == [len(t) for t in texts]
    assert out[0].startswith("token=") and out[0].endswith(" end") and out[0][6:-4] == out[1][8:-1]
    assert not any(part in t for t in out for part in ("eyJh", "bGci", "0a1b2c3d", "correct", "horse"))


def test_long_addresses_and_more_formats(spark):
    # People, numbers and keys are made up for this test.
    texts = [
        f"Write to {'x' * 70}.y@{'sub' * 30}.example.com now", "Call 555.123.4567 now", "Dr Jane Miller said", f"use ghp_{'a1B2' * 9} here",
        "Version 1.555.123.4567 stays",
    ]
    out = [r.text for r in replace_personal_data(docs(spark, texts), "k").orderBy("doc_id").collect()]
    assert "xxx" not in out[0] and "subsub" not in out[0] and "4567" not in out[1] and "Miller" not in out[2] and "a1B2" not in out[3]
    assert out[2].startswith("Dr ") and "ghp_" in out[3] and out[4] == texts[4]


def test_names_follow_each_other_and_keep_their_gender(spark):
    # People and addresses are made up for this test.
    texts = ["Mr John Smith met Mrs Anna Lee.", "Mr Smith left Dr. Anna Smith", "Herr Иван Петров", "Ann@ex.com and ann@ex.com"]
    texts += [f"Mr {prose(i, 1).capitalize()} came" for i in range(200)]
    out = [r.text for r in replace_personal_data(docs(spark, texts), "k").orderBy("doc_id").collect()]
    _, john, smith, _, _, anna, lee = out[0].rstrip(".").split()
    assert set(john.split("-")) <= set(NAMES["man"]) and set(anna.split("-")) <= set(NAMES["woman"])
    assert set(smith.split("-")) | set(lee.split("-")) <= set(NAMES["family"])
    assert out[1] == f"Mr {smith} left Dr. {anna} {smith}"
    assert out[2] != texts[2] and out[2].startswith("Herr ") and all("а" <= c <= "я" for c in out[2][5:].replace(" ", "").lower())
    first, _, second = out[3].split()
    assert first != second and first.lower() == second.lower() and "ann" not in second
    assert len(set(out[4:])) == len(set(texts[4:]))


def test_licenses(spark, empty):
    texts = ["x y\nreleased under the  MIT license!\nz", "Released under the MIT License.", "the MIT", None, ""]
    found = find_licenses(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.dice) for r in found] == [(0, "MIT", 1.0), (1, "MIT", 1.0)]
    assert find_licenses(empty).count() == 0 and find_licenses(docs(spark, texts), {}).count() == 0


def test_licenses_within_longer_texts(spark):
    full = dict(known_wordings())
    texts = [
        "Copyright 2020 Jane Doe. Released under the MIT License.",
        f"{prose(1, 300)} released under\nthe MIT License. {prose(2, 300)}",
        f"{prose(3, 90)}\n{full['MIT']}\n{prose(4, 90)}",
        f"{prose(5, 90)} {full['Apache-2.0']}",
        prose(6, 300) + " The software is under the license of this and that, including any distribution.",
    ]
    found = {(r.doc_id, r.license): r for r in find_licenses(docs(spark, texts)).collect()}
    assert {(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "Apache-2.0")} <= set(found) and not any(i == 4 for i, _ in found)
    assert found[0, "MIT"].wording == "Released under the MIT License." and found[1, "MIT"].dice == 1.0
    assert found[2, "MIT"].dice > 0.9 and found[3, "Apache-2.0"].dice > 0.9


def test_license_scores_equal_brute_force(spark):
    wording = prose(40, 70) + " " + prose(41, 12) * 2
    def pairs(text):
        own = text.split()
        return list(zip(own, own[1:]))
    wanted, texts = pairs(wording), []
    for seed in range(24):
        rng, own = random.Random(seed), wording.split()
        for _ in range(rng.randrange(2, 12)):
            at = rng.randrange(len(own))
            own[at : at + rng.randrange(3)] = prose(rng.randrange(10**6), rng.randrange(1, 4)).split()
        texts.append(f"{prose(seed, 30)} {' '.join(own)} {prose(seed + 50, 30)}")
    longest, best = int(len(wanted) / (0.7 / 1.3) + 1e-9), {}
    for i, text in enumerate(texts):
        own = pairs(text)
        for start in range(len(own)):
            for end in range(start + 1, min(len(own), start + longest) + 1):
                part = set(own[start:end])
                dice = 2 * len(part & set(wanted)) / (len(part) + len(set(wanted)))
                best[i] = max(best.get(i, 0), dice)
    found = {r.doc_id: r.dice for r in find_licenses(docs(spark, texts), {"own": wording}).collect()}
    assert found == pytest.approx({i: dice for i, dice in best.items() if dice >= 0.7}) and 5 < len(found)


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (0, "http://Bad.org/x?q", None), (1, "http://a.net/1", link.format("http://bad.org/x")),
        (2, "http://b.net/", '<meta http-equiv="refresh" content="0; url=http://a.net/1">'),
        (3, "http://c.net/", link.format("http://good.org/ok/1")), (4, "http://good.org/no", link.format("http://c.net/")),
        (5, None, None), (6, "no scheme", ""), (7, "http://notbad.org/", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = judge(table, {"bad.org/": "block", "good.org/": "block", "good.org/ok/": "allow"}).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "block", "allow", "block", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[0].rule) == ("bad.org", "/x", "bad.org/")
    assert judge(table.limit(0), {}).count() == 0


def test_ledger_counts_each_batch_once(spark, scratch):
    ledger = TokenLedger(spark, f"{scratch}/ledger")
    schema = f"old {SIDE}, new {SIDE}"
    first = spark.createDataFrame([(None, ("s", "en", "a b c")), (None, ("s", None, None))], schema)
    ledger.commit("1", first)
    ledger.commit("1", first)
    total = lambda: {(r.source, r.lang): (r.docs, r.tokens) for r in ledger.totals().collect()}
    assert total() == {("s", "en"): (1, 3), ("s", None): (1, 0)}
    ledger.commit("2", spark.createDataFrame([(("s", "en", "a b c"), ("s", "en", "a b")), (("s", None, None), None)], schema))
    assert total() == {("s", "en"): (1, 2)}


def test_pipeline_keeps_each_clean_document_once(spark, scratch):
    # "grumbo" is an insult made up for this test; the labels and the benchmark are too.
    item = f"{prose(500, 25)}. {prose(501, 6)}."
    clean = {i: prose(i, 60) for i in range(40)}
    bad = {i: f"{prose(i, 20)} grumbo {prose(i + 300, 20)}" for i in range(100, 120)}
    more = {200: clean[3] + "!", 201: f"{prose(201, 80)} {item}", 202: "Write to ann.lee@mail.example.com.", 203: None, 204: ""}
    rows = [(i, text, None, "s", 1) for i, text in {**clean, **bad, **more}.items()]
    rows += [rows[5], (None, prose(600, 30), "en", None, None), (None, prose(601, 30), "en", "s", 1)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([*((i, 0) for i in clean), *((i, 1) for i in bad), (None, 1), (7, None)], "doc_id long, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for folder, keep in (("some", True), ("none", False)):
        for name, (own, schema) in tables.items():
            spark.createDataFrame(own if keep else [], schema).write.parquet(f"{scratch}/{folder}/{name}.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/some").where("start = 0").select("doc_id").collect()
    kept = [r.doc_id for r in packed]
    assert sorted(i for i in kept if i is not None) == [*clean, 202, 203, 204]
    assert kept.count(None) == 2
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0

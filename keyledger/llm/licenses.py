"""Find licence notices by the Dice coefficient of word bigrams.

Windows of words, across line breaks, are compared with short notices, file
headers and full licence texts. Two sets of a and b bigrams can't reach a
coefficient t unless they share b t / (2 - t) and a is between that and
b (2 - t) / t, so most documents are left out before any window is compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: What usually stands at the top of a source file.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
        General Public License for more details.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
#: Full licence texts, one file for each SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")


def known_wordings() -> list[tuple[str, str]]:
    """Every notice, header and full text with its licence."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return [*NOTICES.items(), *HEADERS.items(), *texts]


def words(text: Column) -> Column:
    """Lower-cased words; punctuation and white space only separate them."""
    return F.array_remove(F.split(F.lower(F.replace(text, F.lit("İ"), F.lit("I"))), r"[^\p{L}\p{N}]+"), "")


def bigrams(of: Column) -> Column:
    """Neighbouring word pairs in order; fewer than two words have none."""
    pairs = F.greatest(F.size(of) - 1, F.lit(0))
    return F.zip_with(F.slice(of, 1, pairs), F.slice(of, 2, pairs), lambda a, b: F.concat_ws(" ", a, b))


def telling_words(wanted: list[str], least: int) -> set[str]:
    """Words, the longest first, of which any ``least`` of the bigrams hold at least one."""
    left, telling = [set(pair.split(" ")) for pair in wanted], set()
    for word in sorted(set().union(*left), key=lambda w: (len(w), w), reverse=True):
        if len(left) < least:
            break
        telling.add(word)
        left = [pair for pair in left if word not in pair]
    return telling


def occurrences(own: Column, wanted: Column) -> Column:
    """For each bigram in order: the place where it stood before (0: nowhere), and whether it is wanted."""
    entry = lambda pair, i: F.struct(pair.alias("pair"), (i + 1).alias("at"))
    ordered = F.array_sort(F.transform(own, entry))
    before = F.concat(F.array(F.struct(F.lit("").alias("pair"), F.lit(0).alias("at"))), ordered)
    places = F.zip_with(
        ordered,
        F.slice(before, 1, F.size(own)),
        lambda it, last: F.struct(
            it["at"].alias("at"), F.when(it["pair"] == last["pair"], last["at"]).otherwise(0).alias("last")
        ),
    )
    return F.zip_with(
        F.array_sort(places), own, lambda it, pair: F.struct(it["last"], F.array_contains(wanted, pair).alias("wanted"))
    )


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def best_end(marks: Column, start: Column, length: Column, n: Column, later: Column) -> Column:
    """The best window that begins at ``start``: its coefficient and size, and ``most``.

    No window that begins up to ``later`` places further on, and ends within ``length`` of ``start``,
    has a coefficient above ``most``: it has no more wanted bigrams, and at most ``later`` fewer others.
    """

    def add(state: Column, mark: Column) -> Column:
        new = mark["last"] < start
        own = state["own"] + new.cast("int")
        common = state["common"] + (new & mark["wanted"]).cast("int")
        dice = 2.0 * common / (own + n)
        most = 2.0 * common / (F.greatest(own - later, common) + n)
        better = dice > state["dice"]
        return F.struct(
            own.alias("own"),
            common.alias("common"),
            (state["size"] + 1).alias("size"),
            F.greatest(state["dice"], dice).alias("dice"),
            F.when(better, state["size"] + 1).otherwise(state["best"]).alias("best"),
            F.greatest(state["most"], most).alias("most"),
        )

    none, zero = F.lit(0), F.lit(0.0)
    first = F.struct(
        none.alias("own"), none.alias("common"), none.alias("size"), zero.alias("dice"), none.alias("best"), zero.alias("most")
    )
    return F.aggregate(F.slice(marks, start, length), first, add)


def best_window(own: Column, wanted: Column, step: Column, longest: Column, threshold: float) -> Column:
    """dice, before (minus the start) and less (minus the size) of the best window of up to ``longest`` bigrams.

    Every ``step``-th start is tried first, with a bound for the starts up to the next one. All starts
    whose bound reaches ``threshold`` and the best coefficient so far follow, so none that could win is
    left out. Null if no bound does.
    """
    n = F.size(wanted)

    def search(marks: Column) -> Column:
        def coarse(start: Column) -> Column:
            found = lambda best: F.struct(best["dice"], best["most"], start.alias("start"))
            return bind(best_end(marks, start, longest + step - 1, n, step - 1), found)

        def fine(start: Column) -> Column:
            found = lambda best: F.struct(best["dice"], (-start).alias("before"), (-best["best"]).alias("less"))
            return bind(best_end(marks, start, longest, n, F.lit(0)), found)

        def closer(tried: Column) -> Column:
            # The first tries reach a little further than a window may, so they only bound.
            top = F.element_at(F.array_sort(tried), -1)
            reached = F.greatest(fine(top["start"])["dice"], F.lit(threshold))
            near = lambda floor: F.filter(tried, lambda t: t["most"] >= floor)
            starts = lambda t: F.sequence(t["start"], F.least(t["start"] + step - 1, F.size(marks)))
            worth = lambda floor: F.filter(
                F.flatten(F.transform(near(floor), starts)), lambda s: F.element_at(marks, s)["wanted"]
            )
            return F.array_max(F.transform(bind(reached, worth), fine))

        firsts = F.filter(
            F.sequence(F.lit(1), F.size(marks), step), lambda s: (step > 1) | F.element_at(marks, s)["wanted"]
        )
        return bind(F.transform(firsts, coarse), closer)

    return bind(occurrences(own, wanted), search)


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, threshold: float = 0.7) -> DataFrame:
    """The best coefficient of each licence in each document, from ``threshold`` on.

    One row per document and licence: doc_id, license, dice and the wording
    found. Repeated documents count once. The coefficient is the best of all
    windows, at every place, that are not longer than the wording by more than
    the threshold allows. Of equally good windows the first and shortest
    counts. Null and empty texts have no notice.
    """
    known = known_wordings() if notices is None else list(notices.items())
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie between 0 and 1")
    ratio = threshold / (2 - threshold)
    schema = "license string, wanted array<string>, least int, step int, longest int"
    templates, telling = [], set()
    wordings = docs.sparkSession.createDataFrame(known, "license string, notice string")
    for r in wordings.select("license", bigrams(words(F.col("notice"))).alias("pairs")).collect():
        wanted = list(dict.fromkeys(r.pairs))
        n = len(wanted)
        if n:
            least = math.ceil(n * ratio - 1e-9)
            templates.append((r.license, wanted, least, max(1, n // 16), math.floor(len(r.pairs) / ratio + 1e-9)))
            telling |= telling_words(wanted, least)
    if not templates:
        return docs.limit(0).selectExpr("doc_id", "'' as license", "0d as dice", "'' as wording")

    pieces = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    return (
        docs.select("doc_id", "text")
        .where(F.arrays_overlap(words(F.col("text")), F.array(*map(F.lit, sorted(telling)))))
        .withColumn("own", bigrams(words(F.col("text"))))
        .join(F.broadcast(docs.sparkSession.createDataFrame(templates, schema)))
        .where((F.size("own") >= F.col("least")) & (F.size(F.array_intersect("own", "wanted")) >= F.col("least")))
        .withColumn("best", best_window(*map(F.col, ("own", "wanted", "step", "longest")), threshold))
        .withColumn("wording", F.rtrim(F.array_join(F.slice(pieces, -F.col("best.before"), 1 - F.col("best.less")), "")))
        .groupBy("doc_id", "license")
        # A filter on the windows before this would compute them twice.
        .agg(F.min(F.when(F.col("best.dice") >= threshold, F.struct((-F.col("best.dice")).alias("less"), "wording"))).alias("first"))
        .where("first is not null")
        .select("doc_id", "license", (-F.col("first.less")).alias("dice"), "first.wording")
    )

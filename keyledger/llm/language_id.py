"""Language identification with hyperdimensional n-gram profiles.

Each letter has a random vector of +1 and -1. An n-gram is the product of
its letters' vectors, each rotated by the letter's place; a text is the sum
of its n-grams, a language the sum of its texts. A text gets the language
whose profile has the largest cosine with the text's vector.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
ORDER = 3
UNKNOWN = "und"
#: Characters worked on at once, and n-grams multiplied at once; both only bound memory.
CHUNK_CHARS, CHUNK_GRAMS = 400_000, 4_096


@functools.lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The same random vector for a code point in every process."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


@functools.lru_cache(maxsize=50_000)
def gram_vector(gram: int) -> np.ndarray:
    """Bind the letters of an n-gram, 21 bits each."""
    out = np.ones(DIMENSIONS, dtype=np.int8)
    for place in range(ORDER):
        out = out * np.roll(letter_vector(gram >> 21 * place & 0x1FFFFF), place)
    return out


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of lower-cased texts, one after the other, and each one's text.

    A run of characters that are no letters becomes one space.
    """
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in padded])
    known, place = np.unique(codes, return_inverse=True)
    codes = np.array([c if chr(c).isalpha() else 32 for c in known])[place]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
    return codes[keep], owner[keep]


def text_vectors(texts: list[str]) -> np.ndarray:
    """The bundled n-gram vectors of each text; all zero where it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    if not texts:
        return out
    codes, owner = letter_codes(texts)
    last = len(codes) - ORDER + 1
    grams = sum(codes[i : last + i] << 21 * i for i in range(ORDER))
    inside = (owner[:last] == owner[ORDER - 1 :]) & (codes[1 : last + 1] != 32)
    known, place = np.unique(grams[inside], return_inverse=True)
    owner = owner[:last][inside]
    for low in range(0, len(known), CHUNK_GRAMS):
        part = known[low : low + CHUNK_GRAMS]
        here = (place >= low) & (place < low + len(part))
        cells = owner[here] * len(part) + place[here] - low
        counts = np.bincount(cells, minlength=len(texts) * len(part)).reshape(len(texts), -1)
        out += counts.astype(np.float32) @ np.array([gram_vector(int(g)) for g in part], dtype=np.float32)
    return out


def chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``CHUNK_CHARS`` characters, with where each begins."""
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text or "")
        size += len(part[-1])
        if size >= CHUNK_CHARS or len(part) >= 1_000:
            yield start, part
            start, size, part = i + 1, 0, []
    if part:
        yield start, part


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in ``docs`` (text, lang), from all its rows.

    Each partition adds up its texts first, so what is shuffled and collected
    is one vector for a language. Null texts and languages are left out.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, texts in chunks(batch.text):
                vectors = unit(text_vectors(texts))
                langs = batch.lang.iloc[start : start + len(texts)].to_numpy()
                for lang in set(langs):
                    total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=float)
        yield pd.DataFrame(
            [(lang, i, float(x)) for lang, v in total.items() for i, x in enumerate(v)],
            columns=["lang", "place", "value"],
        )

    rows = (
        docs.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInPandas(sums, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    profiles: dict[str, np.ndarray] = {}
    for lang, place, value in rows:
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return profiles


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 at least) to the doc_id of each row.

    A text without letters, a null text, and any text when there are no
    profiles get ``und`` and 0. Of equal scores the first language by name wins.
    """
    names = sorted(profiles)
    common = np.mean([unit(profiles[n][None])[0] for n in names], axis=0) if len(names) > 1 else 0
    centred = [unit(profiles[n][None])[0] - common for n in names]
    profile = unit(np.array(centred, dtype=np.float32).reshape(-1, DIMENSIONS))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            for start, texts in chunks(batch.text):
                vectors = text_vectors(texts)
                some = np.flatnonzero(vectors.any(axis=1))
                if len(some) and names:
                    cosines = unit(unit(vectors[some]) - common) @ profile.T
                    lang[start + some] = np.array(names, dtype=object)[cosines.argmax(axis=1)]
                    score[start + some] = cosines.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"doc_id": batch.doc_id, "lang_pred": lang, "score": score})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double"
    )


def split_number(doc_id: Column, parts: int) -> Column:
    """A stable number from 0 to ``parts`` - 1 for each document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from profiles of two thirds of them."""
    held_out = split_number(F.col("doc_id"), 3) == 1
    return identify(docs, fit_profiles(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )

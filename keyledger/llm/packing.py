"""Pack documents into fixed-size training sequences by harmonic classes.

Harmonic packing sorts lengths into classes by the reciprocal of the
capacity and fills a bin of class k with k pieces. A document may be cut
anywhere, so its tail is cut into pieces of exactly capacity/2, capacity/4,
... tokens: k pieces of class k then fill a bin without a gap. The bins of
each class are filled in each partition on its own, so nothing is shuffled.
Pieces left over at a partition's end fill bins whose length is a power of
two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.tokenizing import byte_bpe, tokenizer_folder

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
)
#: Bits of a sequence id that count the sequences of one partition.
SEQUENCE_BITS = 33


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut ``tokens`` into full sequences and pieces of falling powers of two."""
    full, tail = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]


class HarmonicBins:
    """Collects pieces until the bin of their class is full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list[tuple]] = {}

    def add(self, length: int, piece: tuple) -> list[tuple]:
        """Put a piece into its class; the pieces of the bin that it completes, or none."""
        pieces = self.waiting.setdefault(length, [])
        pieces.append(piece)
        return self.waiting.pop(length) if len(pieces) * length == self.capacity else []

    def rest(self) -> Iterator[list[tuple]]:
        """Bins for the pieces that are left, each as long as a power of two.

        Taken from the longest down, lengths that divide each other reach
        every power of two exactly.
        """
        left = [(n, piece) for n in sorted(self.waiting, reverse=True) for piece in self.waiting[n]]
        total, filled, group = sum(n for n, _ in left), 0, []
        goal = min(self.capacity, 1 << max(total.bit_length() - 1, 0))
        for n, piece in left:
            group.append(piece)
            filled += n
            if filled == goal:
                yield group
                total, filled, group = total - goal, 0, []
                goal = min(self.capacity, 1 << max(total.bit_length() - 1, 0))


def pack(
    docs: DataFrame, capacity: int = 1024, end_id: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and give each a place in a sequence.

    One row per piece: its document, first token, length, the document's
    tokens with ``end_id`` after its text, sequence, offset there, and its ids
    as little-endian unsigned 32-bit integers. Null and empty texts are one
    ``end_id``. Repeated documents are packed as often as they come; other
    columns are ignored. ``capacity`` is a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    folder = tokenizer_folder(tokenizer_dir)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, bins = byte_bpe(folder), HarmonicBins(capacity)
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        rows: list[tuple] = []

        def close(bin_: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for piece in bin_:
                rows.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1

        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.array([*encoder.encode(text or ""), end_id], dtype="<u4")
                start = 0
                for length in piece_lengths(len(ids), capacity):
                    part = ids[start : start + length].tobytes()
                    if full := bins.add(length, (doc_id, start, length, len(ids), part)):
                        close(full)
                    start += length
                if len(rows) >= 20_000:
                    yield pd.DataFrame(rows, columns=COLUMNS)
                    rows.clear()
        for group in bins.rest():
            close(group)
        yield pd.DataFrame(rows, columns=COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        pieces, PIECES
    )


COLUMNS = [field.split()[0] for field in PIECES.split(", ")]


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

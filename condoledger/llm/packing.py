"""Packing of tokenized documents into training sequences.

Long documents are read in order and cut into whole windows. Documents that
fit one window stay whole: a group of them is balanced over windows by
Karmarkar-Karp differencing, which merges the two partial partitions with
the widest imbalance so that the fullest window of one meets the emptiest of
the other. The tails of long documents then fill the windows up. Only where
these don't suffice is a document cut that would fit one window.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoledger.llm.bpe import WORDS, byte_alphabet
from condoledger.llm.common import map_rows

# Windows that are balanced together, and the room that is rather left empty
# than filled with so short a piece.
GROUP_WINDOWS = 48
LEAST_ROOM = 16

Piece = tuple[int, int, bytes, int]  # document, start in it, ids, the document's tokens


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items over at most ``windows`` windows with near-equal sums; returns each one's item numbers."""
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        shared = max(0, len(one) + len(other) - windows)  # the other windows of each meet an empty one
        merged = [(a + b, x + y) for (a, x), (b, y) in zip(one[:shared], reversed(other[:shared]))]
        merged = sorted(merged + one[shared:] + other[shared:])
        least = merged[0][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[-1][0], i, merged))
    return [items for _, items in heap[0][2]] if heap else []


def balanced(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows that hold all items within the capacity; one more window whenever it is exceeded."""
    count = -(-sum(sizes) // capacity)
    windows = differencing(sizes, count)
    while any(sum(sizes[i] for i in w) > capacity for w in windows):
        count += 1
        windows = differencing(sizes, count)
    return windows


def tokens(pieces: Iterable[Piece]) -> int:
    return sum(len(p[2]) for p in pieces) // 4


def take(tails: list[Piece], room: int) -> Iterator[Piece]:
    """Cut pieces off the last tails until they fill the room."""
    while tails and room >= LEAST_ROOM:
        doc, start, ids, total = tails.pop()
        size = min(len(ids) // 4, room)
        yield doc, start, ids[: 4 * size], total
        if 4 * size < len(ids):
            tails.append((doc, start + size, ids[4 * size :], total))
        room -= size


def fill_windows(whole: list[Piece], tails: list[Piece], capacity: int, last: bool) -> Iterator[list[Piece]]:
    """Place whole documents in balanced windows and fill these up with tails.

    The longest documents become tails as long as the tails can't fill the
    windows. Less than a window of tails is left for the next group, unless
    this is the last one, which may end in a window that is not full.
    """
    whole.sort(key=lambda p: len(p[2]))
    while True:
        windows = balanced([len(p[2]) // 4 for p in whole], capacity)
        missing = len(windows) * capacity - tokens(whole) - tokens(tails) - (capacity - 1 if last else 0)
        if missing <= 0:
            break
        for _ in range(-(-missing // capacity)):
            tails.append(whole.pop())
    for window in windows:
        pieces = [whole[i] for i in window]
        yield [*pieces, *take(tails, capacity - tokens(pieces))]
    whole.clear()
    while tokens(tails) >= (1 if last else capacity):
        yield list(take(tails, capacity))


def token_encoder(source: str) -> tiktoken.Encoding:
    """A fast encoder for the text of a byte-level BPE ``tokenizer.json``, with the same ids."""
    data, chars = json.loads(source), byte_alphabet()
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    ranks = {bytes(chars[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def pack_documents(docs: DataFrame, source: str, capacity: int = 1024, separator: int = 0) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Each document is its ids by the tokenizer file's text ``source``, then
    the separator id; a null or empty text is the separator alone. Returns a
    row per piece: doc_id, start and length in the document, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id and the piece's
    offset in its sequence. Repeated rows are packed as often as they occur,
    and an empty table gives no pieces. Every partition is packed on its own,
    so nothing is shuffled, and at most one window per partition is far from full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)
    end = np.uint32(separator).tobytes()
    types = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
             "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        encoder, sequence = token_encoder(shared.value), 0
        out: list[tuple] = []
        whole: list[Piece] = []
        tails: list[Piece] = []
        held = 0

        def put(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                out.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def flush() -> dict:
            columns = zip(*out) if out else [[]] * len(types)
            result = {n: pa.array(c, t) for (n, t), c in zip(types.items(), columns)}
            out.clear()
            return result

        for batch in batches:
            if sequence == 0 and len(batch["part"]):
                sequence = batch["part"][0].as_py() << 40
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encoder.encode(text.as_py() or "", allowed_special="all"), "<u4").tobytes() + end
                doc, total, start = doc.as_py(), len(ids) // 4, 0
                while total - start >= capacity:
                    put([(doc, start, ids[4 * start : 4 * (start + capacity)], total)])
                    start += capacity
                    if len(out) > 5000:
                        yield flush()
                if start < total:
                    (tails if start else whole).append((doc, start, ids[4 * start :], total))
                    held += total - start
                if held >= GROUP_WINDOWS * capacity:
                    for window in fill_windows(whole, tails, capacity, last=False):
                        put(window)
                    held = tokens(tails)
                if len(out) > 5000:
                    yield flush()
        for window in fill_windows(whole, tails, capacity, last=True):
            put(window)
        yield flush()

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part")), rows,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def piece_checksum(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each binary value."""
    return pa.array([zlib.crc32(i.as_buffer()) for i in ids], pa.int64())

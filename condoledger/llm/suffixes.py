"""Removal of repeated passages with suffix arrays built by linear grouping.

A byte goes if a string of ``length`` bytes that covers it starts anywhere
else too. Whole corpora have no suffix array that one task could hold, so the
work is cut where equal strings must meet:

1. Every window of ``length`` bytes names its anchor, the position in it with
   the smallest hash of the bytes that follow. Equal windows name the same
   anchor, so they meet under the anchor's hash.
2. The text around an anchor that its windows cover is its context. Equal
   contexts count as one with copies, within a task and then over all tasks.
3. Different contexts around equal anchors are compared by a suffix array
   over columns: where all contexts of an anchor agree on the same partners,
   neighbouring bytes make one symbol. The longest common prefixes of
   neighbours in the array give every repeated window to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest
from zstandard import ZstdCompressor, ZstdDecompressor

from condoledger.llm.common import checkpointed, map_rows

GRAM = 64  # bytes whose hash makes an anchor
BLOCK = 1 << 19  # bytes hashed at once
# Contexts of one anchor that one suffix array takes; the windows of more
# are counted by their hashes instead, spread over all tasks.
CROWD = 2000
SALTS = 64  # parts in which the contexts of one anchor meet the list of such crowds


def suffix_array(text: Sequence[int]) -> list[int]:
    """Suffix array of a sequence of positive integers, in two linear passes.

    First, suffixes are grouped by their Lyndon prefix, starting from their
    first symbol. Groups are taken in descending order. Every suffix of a
    group follows its previous smaller suffix, whose Lyndon prefix it then
    prolongs; suffixes prolonged equally often split off behind their group.
    Then groups are filled in ascending order: the suffix placed next puts
    those that continue with it into the next free place of their group.
    """
    s = [*text, 0]
    n = len(s)
    order = sorted(range(n), key=s.__getitem__)
    place, start, size = [0] * n, [0] * n, [0] * n
    first = 0
    for i, suffix in enumerate(order):
        place[suffix] = i
        if i and s[suffix] != s[order[i - 1]]:
            first = i
        start[suffix] = first
        size[first] += 1
    reach = [1] * n  # length of the Lyndon prefix
    smaller = [-1] * n  # previous smaller suffix
    end = n
    while end:
        group = start[order[end - 1]]
        members = order[group:end]
        if len(members) > 1:
            members.sort()
        times: dict[int, int] = {}
        for i in members:
            before = i - 1
            while before >= 0 and start[before] >= group:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                times[before] = times.get(before, 0) + 1
                reach[before] += reach[i]
        if times:
            by_times: dict[int, list[int]] = {}
            for before, count in times.items():
                by_times.setdefault(count, []).append(before)
            for count in sorted(by_times, reverse=True):
                moved: dict[int, int] = {}
                for i in by_times[count]:
                    old = start[i]
                    moved[old] = moved.get(old, 0) + 1
                    at, last = place[i], old + size[old] - moved[old]
                    other = order[last]
                    order[at], order[last] = other, i
                    place[other], place[i] = at, last
                for old, number in moved.items():
                    new = old + size[old] - number
                    if new > old:
                        size[old] -= number
                        size[new] = number
                    moved[old] = new
                for i in by_times[count]:
                    start[i] = moved[start[i]]
        end = group
    follows: list[list[int]] = [[] for _ in range(n + 1)]
    for i in range(n - 1):
        follows[i + reach[i]].append(i)
    free = list(range(n))
    order[0] = n - 1
    for i in range(n):
        for before in follows[order[i]]:
            group = start[before]
            order[free[group]] = before
            free[group] += 1
    return order[1:]


def common_prefixes(text: Sequence[int], order: Sequence[int]) -> list[int]:
    """Length of the common prefix of each suffix in the array and the one before it."""
    n = len(text)
    rank, shared = [0] * n, [0] * n
    for i, suffix in enumerate(order):
        rank[suffix] = i
    length = 0
    for i in range(n):
        if rank[i]:
            other = order[rank[i] - 1]
            most = n - max(i, other)
            while length < most and text[i + length] == text[other + length]:
                length += 1
            shared[rank[i]] = length
            length = max(0, length - 1)
        else:
            length = 0
    return shared


def anchors(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows in joined texts that end at ``ends``.

    Returns per anchor its hash and position, and its first and last window.
    """
    gram = min(GRAM, length)
    x = np.frombuffer(data, np.uint8).astype(np.uint64)
    h = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    factor, n = np.uint64(0xD6E8FEB86659FD93), 1
    while n < gram:
        step = min(n, gram - n)
        h = h[: len(h) - step] * factor + h[step:]
        factor *= factor + np.uint64(2)
        n += step
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    low = np.uint64((1 << 22) - 1)
    key = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    width, n = length - gram + 1, 1
    while n < width:
        step = min(n, width - n)
        key = np.minimum(key[: len(key) - step], key[step:])
        n += step
    window = np.arange(len(key))
    window = window[window + length <= ends[np.searchsorted(ends, window, "right")]]
    at = (key[window] & low).astype(np.int64)
    if not len(at):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    first = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (np.diff(window) != 1)))
    last = np.append(first[1:], len(at)) - 1
    return h[at[first]], at[first], window[first], window[last]


def repeated_windows(contexts: list[bytes], before: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each context the runs (first, last) of its windows that another context holds as well.

    ``before`` has the bytes of each context before the anchor, at which all are aligned.
    """
    m, left = len(contexts), max(before)
    width = max(left - b + len(c) for c, b in zip(contexts, before))
    table = np.full((m, width), 256, np.int32)
    for i, (context, b) in enumerate(zip(contexts, before)):
        table[i, left - b : left - b + len(context)] = np.frombuffer(context, np.uint8)
    # Bytes that no other context continues to share from the anchor on cannot be in a common window.
    rows, reach = np.arange(m), []
    for side, parts in ((table[:, left:], [c[b:] for c, b in zip(contexts, before)]),
                        (table[:, :left][:, ::-1], [c[:b][::-1] for c, b in zip(contexts, before)])):
        near = np.array(sorted(rows.tolist(), key=parts.__getitem__))
        differ = np.ones((m - 1, side.shape[1] + 1), bool)
        differ[:, :-1] = (side[near[1:]] != side[near[:-1]]) | (side[near[1:]] == 256)
        shared = np.append(differ.argmax(axis=1), 0)
        most = np.zeros(m, np.int64)
        most[near] = np.maximum(shared, np.roll(shared, 1))
        reach.append(most)
    columns = np.arange(width)
    table[(columns >= left + reach[0][:, None]) | (columns < left - reach[1][:, None]) | (reach[0] + reach[1] < length)[:, None]] = 256
    if (table == 256).all():
        return [[] for _ in contexts]
    owner = np.empty((257, width), np.int32)
    owner[table[::-1], columns] = np.arange(m, dtype=np.int32)[::-1, None]
    partner = owner[table, columns]  # the first context with the same byte in this column
    present = table != 256
    cuts = np.flatnonzero(np.append(True, ((partner[:, 1:] != partner[:, :-1]) | (present[:, 1:] != present[:, :-1])).any(axis=0)))
    text: list[int] = []
    own: list[tuple[int, int]] = []  # context and first column of each symbol
    sizes = np.diff(np.append(cuts, width))
    held = present[:, cuts]
    symbols = (np.arange(len(cuts)) * m + partner[:, cuts] + m + 1).tolist()
    for i in range(m):
        for j in np.flatnonzero(held[i]).tolist():
            text.append(symbols[i][j])
            own.append((i, j))
        text.append(i + 1)  # ends the context
        own.append((i, -1))
    order = suffix_array(text)
    shared = common_prefixes(text, order) + [0]
    sums = np.concatenate([[0], np.cumsum([0 if j < 0 else sizes[j] for _, j in own])]).tolist()
    found: list[list[tuple[int, int]]] = [[] for _ in range(m)]
    for rank, at in enumerate(order):
        i, j = own[at]
        if j >= 0 and (most := max(shared[rank], shared[rank + 1])):
            spare = sums[at + most] - sums[at] - length
            if spare >= 0:
                first = int(cuts[j]) - left + before[i]
                found[i].append((first, first + min(spare, int(sizes[j]) - 1)))
    return found


def _merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.append(True, first[1:] > last[:-1])
    return first[new], last[np.append(np.flatnonzero(new)[1:], len(first)) - 1]


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Returns record (the row without its text), text (the remaining bytes,
    binary), n_bytes, n_removed and n_spans, the maximal removed runs, for
    every row. A null text is empty.
    Strings are judged on the input and never cross documents. Repeated rows
    are documents of their own, so their texts go from ``length`` bytes on.
    With ``whole_characters``, a character that a removed run cuts goes too.
    """
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("record"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).withColumn("key", F.xxhash64("record.doc_id", "text"))
    none = {n: np.zeros(0, t) for n, t in (("gram", "i8"), ("context", "i8"), ("key", "i8"), ("first", "i4"), ("windows", "i4"), ("before", "i4"))}

    def find(batches: Iterator[dict]) -> Iterator[dict]:
        held: list[list[np.ndarray]] = []

        def scan(texts: list[bytes], keys: list[int], offsets: list[int]) -> None:
            data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            if len(data) < length:
                return
            gram, at, first, last = anchors(data, ends, length)
            context = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())), np.uint64, len(at))
            # the anchor's place is part of what must be equal
            context ^= (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            doc = np.searchsorted(ends, first, "right")
            begin = first - (ends - [len(t) for t in texts])[doc] + np.array(offsets)[doc]
            held.append([gram.view(np.int64), context.view(np.int64), np.array(keys)[doc], begin.astype(np.int32),
                         (last - first + 1).astype(np.int32), (at - first).astype(np.int32)])

        texts, keys, offsets, size = [], [], [], 0
        for b in batches:
            for text, key in zip(b["text"], b["key"].to_pylist()):
                text = text.as_py()
                for at in range(0, max(1, len(text) - length + 1), BLOCK):  # windows start in one block only
                    part = text[at : at + BLOCK + length - 1]
                    texts.append(part)
                    keys.append(key)
                    offsets.append(at)
                    size += len(part)
                    if size >= BLOCK:
                        scan(texts, keys, offsets)
                        texts, keys, offsets, size = [], [], [], 0
        scan(texts, keys, offsets)
        if not held:
            return
        columns = dict(zip(none, map(np.concatenate, zip(*held))))
        held.clear()
        order = np.lexsort((columns["context"], columns["gram"]))
        same = np.append(False, (np.diff(columns["gram"][order]) == 0) & (np.diff(columns["context"][order]) == 0))
        again = same | np.append(same[1:], False)
        # Copies within the task are settled here; the first of them stands for all elsewhere.
        columns = {n: c[order] for n, c in columns.items()} | {"settled": again, "stands": ~same}
        # Where the task sees several contexts of an anchor, one of them meets the anchor's other
        # tasks and the rest only their copies, so a common anchor does not fill one task.
        leads = np.append(True, np.diff(columns["gram"]) != 0)
        anchor = np.cumsum(leads) - 1
        columns["varied"] = np.bincount(anchor, columns["stands"])[anchor] > 1
        columns["part"] = np.where(leads, 0, columns["context"])
        for at in range(0, len(order), 100_000):
            yield {n: pa.array(c[at : at + 100_000]) for n, c in columns.items()}

    kinds = "gram long, context long, key long, first int, windows int, before int, settled boolean, stands boolean, varied boolean, part long"
    found = map_rows(rows.select("text", "key"), find, kinds)
    # Rows that stand for none need no partner; they are dealt out evenly.
    found = found.withColumn("gram", F.when(F.col("stands"), F.col("gram")).otherwise(F.xxhash64("key", "first")))
    meet, equal = Window.partitionBy("gram", "stands", "part"), Window.partitionBy("gram", "stands", "part", "context")
    judged = checkpointed(
        found.withColumns({"copies": F.count("*").over(equal), "varied": F.max("varied").over(equal)})
        .withColumn("others", F.count("*").over(meet))
        .withColumn("number", F.row_number().over(equal.orderBy("key", "first")))
        .withColumn("settled", F.col("settled") | (F.col("stands") & (F.col("copies") > 1)))
        .withColumn("varied", F.col("varied") | (F.col("others") > F.col("copies")))
        .withColumn("compared", F.col("stands") & F.col("varied") & (F.col("number") == 1))
        .where("settled OR compared")
        .select("gram", "key", _packed_place().alias("place"))  # few wide rows are written
    )
    judged = judged.select("gram", "key", *_unpacked_place())
    spans = judged.where("settled").select("key", "first", (F.col("first") + F.col("windows") - 1 + length).alias("last"))

    packed = _packed_texts(rows)
    contexts = _cut_contexts(packed, _with_crowds(judged.where("compared").drop("compared")), length)
    return _cut_spans(packed, spans.unionByName(_compare_contexts(contexts, length)), whole_characters)


def _packed_place() -> Column:
    """An anchor's place and flags in one number: 32, 15, 15 and twice 1 bits."""
    bits = (("first", 32), ("windows", 17), ("before", 2), ("settled", 1), ("compared", 0))
    return reduce(Column.bitwiseOR, (F.shiftleft(F.col(n).cast("long"), b) for n, b in bits))


def _unpacked_place() -> list[Column]:
    number = lambda shift, size: F.shiftright("place", shift).bitwiseAND(F.lit((1 << size) - 1)).cast("int")
    return [number(32, 31).alias("first"), number(17, 15).alias("windows"), number(2, 15).alias("before"),
            (number(1, 1) == 1).alias("settled"), (number(0, 1) == 1).alias("compared")]


def _packed_texts(rows: DataFrame) -> DataFrame:
    """Texts compressed for the shuffles."""

    def pack(batches: Iterator[dict]) -> Iterator[dict]:
        press = ZstdCompressor(level=1).compress
        for b in batches:
            yield {"key": b["key"], "record": b["record"], "text": pa.array([press(t.as_py()) for t in b["text"]], pa.binary())}

    return map_rows(rows.select("key", "record", "text"), pack, f"key long, record {rows.schema['record'].dataType.simpleString()}, text binary")


def _table(rows: list[tuple], **types: pa.DataType) -> dict:
    columns = zip(*rows) if rows else [[]] * len(types)
    return {n: pa.array(c, t) for (n, t), c in zip(types.items(), columns)}


def _with_crowds(wanted: DataFrame) -> DataFrame:
    """Mark the contexts of anchors that have too many for one suffix array."""
    salted = wanted.withColumn("salt", F.pmod(F.xxhash64("key", "first"), F.lit(SALTS)).cast("int"))
    crowds = wanted.groupBy("gram").count().where(F.col("count") > CROWD).select(
        "gram", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("crowd"))
    return salted.join(crowds, ["gram", "salt"], "left").drop("salt").na.fill(False, ["crowd"])


def _cut_contexts(packed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted contexts, once per task for repeated rows."""
    places = wanted.groupBy("key").agg(F.collect_list(F.struct("gram", "first", "windows", "before", "settled", "crowd")).alias("places"))

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        unpack, done = ZstdDecompressor().decompress, set()
        for b in batches:
            out = []
            for key, text, found in zip(b["key"].to_pylist(), b["text"], b["places"].to_pylist()):
                if key in done:
                    continue
                done.add(key)
                text = unpack(text.as_py())
                out += [(p["gram"], key, p["first"], p["before"], p["settled"], p["crowd"],
                         text[p["first"] : p["first"] + p["windows"] - 1 + length]) for p in found]
            yield _table(out, gram=pa.int64(), key=pa.int64(), first=pa.int32(), before=pa.int32(), settled=pa.bool_(), crowd=pa.bool_(), context=pa.binary())

    return map_rows(packed.join(places, "key").select("key", "text", "places"), cut,
                    "gram long, key long, first int, before int, settled boolean, crowd boolean, context binary")


def _compare_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Spans (key, first, last) that different contexts of an anchor share."""
    contexts = checkpointed(contexts)
    span = "key long, first int, last int"

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        group: list[tuple] = []
        out: list[tuple] = []

        def close() -> None:
            if len(group) > 1:
                runs = repeated_windows([g[5] for g in group], [g[3] for g in group], length)
                out.extend((g[1], g[2] + a, g[2] + b + length) for g, found in zip(group, runs) if not g[4] for a, b in found)
            group.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.values())):
                if group and row[0] != group[0][0]:
                    close()
                group.append(row)
            yield _table(out, key=pa.int64(), first=pa.int32(), last=pa.int32())
            out.clear()
        close()
        yield _table(out, key=pa.int64(), first=pa.int32(), last=pa.int32())

    few = contexts.where("NOT crowd").repartition("gram").sortWithinPartitions("gram")
    found = map_rows(few.select("gram", "key", "first", "before", "settled", "context"), compare, span)

    def hashed(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            windows = pc.binary_length(b["context"]).to_numpy() - length + 1
            of = np.repeat(np.arange(len(windows)), windows)
            place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
            hashes = [xxh3_128_digest(c[i : i + length]) for c, n in zip(b["context"].to_pylist(), windows.tolist()) for i in range(n)]
            yield {"key": b["key"].take(pa.array(of)), "first": pa.array((b["first"].to_numpy()[of] + place).astype(np.int32)),
                   "settled": b["settled"].take(pa.array(of)), "window": pa.array(hashes, pa.binary())}

    many = contexts.where("crowd").select("key", "first", "settled", "context").repartition("key", "first")
    windows = map_rows(many, hashed, "key long, first int, settled boolean, window binary")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    shared = windows.where("NOT settled").join(again, "window", "left_semi")
    return found.unionByName(shared.select("key", "first", (F.col("first") + length).alias("last")))


def _whole_characters(text: bytes, first: int, last: int) -> tuple[int, int]:
    """The span, extended over the UTF-8 characters that it cuts."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    while first > 0 and inside(first):
        first -= 1
    while inside(last):
        last += 1
    return first, last


def _cut_spans(packed: DataFrame, spans: DataFrame, whole_characters: bool) -> DataFrame:
    """All texts without their spans."""
    lists = spans.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        unpack = ZstdDecompressor().decompress
        for b in batches:
            kept, counts = [], []
            for text, found in zip(b["text"], b["spans"]):
                text, runs = unpack(text.as_py()), 0
                if found.is_valid and len(found):
                    flat = found.values.flatten()
                    first, last = _merged(flat[0].to_numpy(), flat[1].to_numpy())
                    first, last, runs = first.tolist(), last.tolist(), len(first)
                    if whole_characters:
                        first, last = zip(*(_whole_characters(text, a, z) for a, z in zip(first, last)))
                    kept.append(b"".join(text[a:z] for a, z in zip([0, *last], [*first, len(text)])))
                else:
                    kept.append(text)
                counts.append((len(text), len(text) - len(kept[-1]), runs))
            yield {"record": b["record"], "text": pa.array(kept, pa.binary())} | _table(
                counts, n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64())

    record = packed.schema["record"].dataType.simpleString()
    return map_rows(packed.join(lists, "key", "left").select("record", "text", "spans"), cut,
                    f"record {record}, text binary, n_bytes long, n_removed long, n_spans long")

"""Fill-in-middle training examples, cut between words found eight bytes at a time.

Texts are read as 64-bit words of UTF-8. Arithmetic on a whole word marks the
bytes that end a unit (a word with the white space before it) or start a
character. Bit counts of the words, summed up, lead from a unit's number to
its word, and the bit within that word is its last byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoledger.llm.common import map_rows

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# Texts that are cut at once.
CHUNK = 500

HIGH = np.uint64(0x8080808080808080)
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)


def spread(byte: int) -> np.uint64:
    """A 64-bit word of eight equal bytes."""
    return np.uint64(byte * 0x0101010101010101)


def white_space(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is a space or one of the control characters 9 to 13."""
    low = words & LOW
    at_least = lambda byte: low + spread(128 - byte)  # sets the high bit of bytes from this one on, without carry
    return ((at_least(9) & ~at_least(14)) | (at_least(32) & ~at_least(33))) & ~words & HIGH


class Marks:
    """Marked bytes of a buffer: how many lie before a place, and where the n-th one is."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Marked bytes before each place."""
        word, byte = np.divmod(place, 8)
        inside = (np.uint64(1) << (8 * byte).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & inside)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The place of each marked byte by its number from 0."""
        word = np.searchsorted(self.before, number, side="right") - 1
        left, rest = self.marks[word], number - self.before[word]
        for skipped in range(7):
            left = np.where(rest > skipped, left & (left - np.uint64(1)), left)
        lowest = left & (~left + np.uint64(1))
        return 8 * word + np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8


class Units:
    """The units of a list of texts, each given as UTF-8 bytes."""

    def __init__(self, texts: list[bytes]) -> None:
        data = b" ".join([*texts, b""])  # a space ends every text, and with it its last word
        words = np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")
        space = white_space(words)
        following = (space >> np.uint64(8)) | (np.append(space[1:], np.uint64(0)) << np.uint64(56))
        self.ends = Marks(~space & following & HIGH)
        self.starts = Marks((~words | (words << np.uint64(1))) & HIGH)  # all but the bytes 10xxxxxx
        self.size = np.array([len(t) for t in texts], np.int64)
        self.place = np.cumsum(self.size + 1) - self.size - 1
        self.first = self.ends.rank(self.place)
        self.words = self.ends.rank(self.place + self.size) - self.first
        loose = [t[-1:].isspace() for t in texts]  # white space at the end is a unit too
        self.count = self.words + np.array(loose, np.int64)

    def cut(self, number: np.ndarray) -> np.ndarray:
        """The bytes that each text's first ``number`` units take."""
        found = np.zeros(len(number), np.int64)
        inside = (number > 0) & (number < self.count)
        found[inside] = self.ends.select(self.first[inside] + number[inside] - 1) + 1 - self.place[inside]
        return np.where(number >= self.count, self.size, found)

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Code points of each text between two of its bytes."""
        return self.starts.rank(self.place + end) - self.starts.rank(self.place + start)


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Turn whole documents into fill-in-middle examples.

    A text is cut at two units drawn from a hash of ``seed`` and the id.
    ``rate`` percent of the texts are rearranged; of those, ``suffix_first``
    percent start with the suffix (form spm), the others with the prefix
    (psm). Texts that are empty or hold a marker stay as they are (plain).
    Returns the id, n (units), form, prefix_chars and middle_chars (null if
    plain) and output. A null text counts as empty, a null id as an empty one;
    rows that repeat an id are cut alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    part = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}")
    given = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), digest.alias("digest"))

    def rearranged(batch: dict) -> dict:
        texts = batch["text"].to_pylist()
        h1, h2, h3, h4 = (batch[f"h{i}"].to_numpy() for i in range(1, 5))
        units = Units(texts)
        one, two = h1 % (units.count + 1), h2 % (units.count + 1)
        head, tail = units.cut(np.minimum(one, two)), units.cut(np.maximum(one, two))
        whole = np.array([not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts], bool) | (h3 % 100 >= rate)
        form = np.where(whole, "plain", np.where(h4 % 100 < suffix_first, "spm", "psm"))
        output = []
        for text, kind, a, b in zip(texts, form, head.tolist(), tail.tolist()):
            if kind == "spm":
                text = b"".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]])
            elif kind == "psm":
                text = b"".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]])
            output.append(text)
        return {
            "id": batch["id"], "n": units.count, "form": pa.array(form.tolist(), pa.string()),
            "prefix_chars": pa.array(units.characters(np.zeros_like(head), head), mask=whole),
            "middle_chars": pa.array(units.characters(head, tail), mask=whole), "output": pa.array(output, pa.binary())}

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, len(batch["id"]), CHUNK):
                yield rearranged({name: column.slice(at, CHUNK) for name, column in batch.items()})

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary"
    made = map_rows(given.select("id", "text", *map(part, range(4))), rows, schema)
    return made.select(F.col("id").alias(id_column), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    after = lambda marker: F.substring_index(output, marker.decode(), -1)
    until = lambda part, marker: F.substring_index(part, marker.decode(), 1)
    middle = after(MIDDLE)
    spm = F.concat(until(after(PREFIX), MIDDLE), middle, until(after(SUFFIX), PREFIX))
    psm = F.concat(until(after(PREFIX), SUFFIX), middle, until(after(SUFFIX), MIDDLE))
    return F.when(form == "spm", spm).when(form == "psm", psm).otherwise(output)

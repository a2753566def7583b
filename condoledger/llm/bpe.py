"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton has one state per token: the last token read. It starts with
the 256 byte tokens, each allowed after any other. Merges are then compiled
in order. The gadget of a merge (u, v) -> w closes the arc from u to v and
adds state w, which is entered wherever u could be entered and left the way
v could be left. A token sequence is the BPE encoding of its text exactly if
the finished automaton accepts it, so there is one path for each text.

Words are encoded by a table of transitions on bytes, made from this
automaton: every prefix of a word has one encoding, so reading a byte leads to
one state, which knows the last token of the prefix and the tokens begun so
far. The tokens of a word are then read off backwards. Transitions are
compiled when they are first taken, and the table starts anew when it is
full. Whether one token may follow another is found by following the gadgets back.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoledger.llm.common import map_rows

# GPT-style split of text into words before merging. \s is spelled out as
# the White_Space property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

# Words whose ids are kept per Python process (about 200 bytes each).
CACHED_WORDS = 600_000

# States that the table of transitions holds (about 500 bytes each).
STATES = 200_000

# Texts that are encoded between two outputs.
CHUNK = 500


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level BPE files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Automaton:
    """Encoder and decoder compiled from the text of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, source: str) -> None:
        data = json.loads(source)
        model, chars = data["model"], byte_alphabet()
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        label = lambda token: bytes(chars[c] for c in token)
        self.ids = {label(t): i for t, i in model["vocab"].items() if t not in special}
        self.labels = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        self.size = {i: len(t) for t, i in self.ids.items()}
        self.grown: dict[int, int] = {}  # 256 * node + byte: the label that is a byte longer
        self.token_of: dict[int, int] = {}
        for token, i in self.ids.items():
            node = 0
            for byte in token:
                node = self.grown.setdefault(256 * node + byte, len(self.grown) + 1)
            self.token_of[node] = i
        self.inner = {key >> 8 for key in self.grown}
        self.closed: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            u, v = map(label, merge.split(" ") if isinstance(merge, str) else merge)
            self._add_gadget(rank, self.ids[u], self.ids[v], self.ids[u + v])
        self._clear_table()
        self.words: dict[str, bytes] = {}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(WORDS).findall

    def _add_gadget(self, rank: int, u: int, v: int, w: int) -> None:
        if w in self.made:
            raise ValueError("two merges make one token; this automaton needs one merge per token")
        self.closed[u, v] = rank
        self.made[w] = (rank, u, v)

    def follows(self, a: int, b: int) -> bool:
        """Whether token b may follow token a in an encoding."""
        time, byte = len(self.made), (-1, 0, 0)
        while (open_ := self.closed.get((a, b), time) >= time) and (a in self.made or b in self.made):
            (born_a, _, after), (born_b, before, _) = self.made.get(a, byte), self.made.get(b, byte)
            if born_a > born_b:
                a, time = after, born_a
            elif born_b > born_a:
                b, time = before, born_b + 1  # the gadget closes its arc before it adds entries
            else:
                a, b, time = after, before, born_a
        return open_

    def _clear_table(self) -> None:
        self.table: dict[int, int] = {}  # 256 * state + byte: next state
        self.states: dict[tuple, int] = {((0, -1),): 0}
        self.begun: list[tuple] = list(self.states)  # per state: begun labels, each with the token before it
        self.last: list[int] = [-1]  # per state: the last token of what was read

    def _compile(self, state: int, byte: int) -> int:
        """Add the transition from a state on a byte; returns the next state."""
        begun, last = [], -1
        for node, before in self.begun[state]:
            if (node := self.grown.get(256 * node + byte)) is None:
                continue
            if last < 0 and (token := self.token_of.get(node)) is not None and (before < 0 or self.follows(before, token)):
                last = token
            if node in self.inner:
                begun.append((node, before))
        reached = (*begun, (0, last))
        if len(self.last) >= STATES:
            self._clear_table()
            state = -1  # the state left is gone; only the one reached is kept
        to = self.states.setdefault(reached, len(self.last))
        if to == len(self.last):
            self.begun.append(reached)
            self.last.append(last)
        if state >= 0:
            self.table[256 * state + byte] = to
        return to

    def encode_word(self, word: str) -> bytes:
        """Ids of a pre-split word as little-endian unsigned 32-bit integers."""
        state, ends = 0, []
        for byte in word.encode():
            to = self.table.get(256 * state + byte)
            state = self._compile(state, byte) if to is None else to
            ends.append(self.last[state])
        path, at = [], len(ends)
        while at:
            path.append(ends[at - 1])
            at -= self.size[path[-1]]
        return np.array(path[::-1], "<u4").tobytes()

    def _encode_plain(self, text: str) -> bytes:
        words = self.split(text)
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            pass
        out, known = [], self.words
        for word in words:
            if (ids := known.get(word)) is None:
                ids = self.encode_word(word)
                if len(word) < 64:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.cut is None or not (found := self.cut.findall(text)):
            return self._encode_plain(text)
        plain = map(self._encode_plain, self.cut.split(text))
        return b"".join(chain.from_iterable(zip(plain, [*map(self.special.get, found), b""])))

    def decode(self, ids: bytes) -> str:
        """The text of ids, with malformed UTF-8 replaced."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_compiled: dict[str, Automaton] = {}


def compiled(source: str) -> Automaton:
    """The automaton of a tokenizer file's text, built once per Python process."""
    if source not in _compiled:
        _compiled.clear()
        _compiled[source] = Automaton(source)
    return _compiled[source]


def encode_documents(docs: DataFrame, source: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``source`` is the text of a byte-level BPE ``tokenizer.json``. Returns
    the id column, ``ids`` (binary, little-endian unsigned 32-bit integers)
    and ``decoded`` (the text of these ids). A null text counts as empty.
    Special tokens in a text become their own ids, as the file states them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        automaton = compiled(shared.value)
        for batch in batches:
            for at in range(0, len(batch["text"]), CHUNK):
                ids = [automaton.encode(t) for t in batch["text"].slice(at, CHUNK).to_pylist()]
                decoded = pa.array(map(automaton.decode, ids), pa.string())
                yield {"id": batch["id"].slice(at, CHUNK), "ids": pa.array(ids, pa.binary()), "decoded": decoded}

    kind = docs.schema[id_column].dataType.simpleString()
    out = map_rows(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), rows, f"id {kind}, ids binary, decoded string")
    return out.withColumnRenamed("id", id_column)

"""Fill-in-middle examples against a regular expression over code points, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from condoledger.llm import infill

SCHEMA = "doc_id long, text string, n long, form int, output string"


def plain_example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h4 % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def made_up_texts() -> list[tuple]:
    draw = random.Random(1)
    letters = [*"ab <SPM>\t\n\x0b\x0c\r\x0e\x1c\x08\x00!é漢", " ", " ", "\U0001d4d0", "  ", "word"]
    texts = [None, "", " ", "\n\n\t", "one", " one ", "<P>", "a <S> b", "ab<", "<P", "long " * 40_000, "x" * 100_000]
    texts += ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(700)]
    return [*enumerate(texts), (None, "no id here"), (5, "same id as another"), (700, texts[700])]


def test_examples_equal_a_plain_cut_and_can_be_undone(spark):
    docs = spark.createDataFrame([(i, t, 0, 1, "clash") for i, t in made_up_texts()], SCHEMA).repartition(3)
    made = infill.fill_in_middle(docs)
    rows = made.withColumn("restored", infill.restored_text(made.output, made.form)).collect()
    want = Counter(plain_example(i, t) for i, t in made_up_texts())
    assert Counter(tuple(r)[:-1] for r in rows) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    assert Counter((r.doc_id, r.restored) for r in rows) == Counter((i, t or "") for i, t in made_up_texts())
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_are_counted_and_found():
    draw = np.random.default_rng(2)
    high = draw.integers(0, 2, 800, np.uint8) * np.uint8(128)
    marks, places = infill.Marks(high.view("<u8")), np.flatnonzero(high)
    assert marks.select(np.arange(len(places))).tolist() == places.tolist()
    assert marks.rank(np.arange(800)).tolist() == [int((places < i).sum()) for i in range(800)]


def test_every_byte_is_told_apart():
    every = np.arange(256, dtype=np.uint8)
    found = infill.white_space(every.view("<u8")).view(np.uint8) > 0
    assert np.flatnonzero(found).tolist() == [9, 10, 11, 12, 13, 32]

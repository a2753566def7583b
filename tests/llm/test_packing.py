"""Windows of whole documents, filled up with the tails of long ones."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from condoledger.llm import packing

CAPACITY = 100


def pieces(sizes: list[int], long: bool = False) -> list[packing.Piece]:
    """Made-up documents; those of ``long`` ones are their tails."""
    start = CAPACITY if long else 0
    return [(i + 1000 * long, start, bytes([i % 251]) * 4 * n, start + n) for i, n in enumerate(sizes)]


def packed(whole: list[int], tails: list[int], last: bool) -> tuple[list[list[packing.Piece]], list[packing.Piece]]:
    """The windows and what is left of the tails, with every token found once."""
    documents, rest = pieces(whole), pieces(tails, long=True)
    want = {(d, start): ids for d, start, ids, _ in documents + rest}
    windows = list(packing.fill_windows(documents, rest, CAPACITY, last))
    assert all(0 < packing.tokens(w) <= CAPACITY for w in windows) and not documents
    found = defaultdict(list)
    for doc, start, ids, _ in [p for w in windows for p in w] + rest:
        found[doc].append((start, ids))
    assert {(d, min(parts)[0]): b"".join(ids for _, ids in sorted(parts)) for d, parts in found.items()} == want
    for parts in found.values():
        parts.sort()
        assert all(a + len(ids) // 4 == b for (a, ids), (b, _) in zip(parts, parts[1:]))
    return windows, rest


@pytest.mark.parametrize("seed", range(20))
def test_documents_stay_whole_while_tails_can_fill_the_windows(seed):
    draw = random.Random(seed)
    whole, tails = [draw.randint(1, 99) for _ in range(60)], [draw.randint(1, 99) for _ in range(60)]
    windows, rest = packed(whole, tails, last=False)
    assert sum(p[0] < 1000 for w in windows for p in w) == len(whole)
    assert packing.tokens(rest) < CAPACITY
    assert all(CAPACITY - packing.tokens(w) < packing.LEAST_ROOM for w in windows)


def test_documents_are_cut_only_where_tails_are_missing():
    windows, rest = packed([60] * 50, [], last=False)
    cut = {p[0] for w in windows for p in w + rest if len(p[2]) // 4 < 60}
    assert 0 < len(cut) <= 21  # 30 whole ones leave 40 tokens each, which 20 others fill
    assert len(packed([60] * 50, [], last=True)[0]) == 30


@pytest.mark.parametrize("whole, tails, count", [([], [], 0), ([30], [], 1), ([], [99, 99], 2), ([100, 1], [], 2), ([1] * 500, [], 5)])
def test_last_group(whole, tails, count):
    windows, rest = packed(whole, tails, last=True)
    assert len(windows) == count and not rest

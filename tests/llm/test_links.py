"""Scores that spread over links against a dense matrix, on a made-up branching graph."""

from __future__ import annotations

import numpy as np
import pytest

from condoledger.llm import links


def test_ranks_equal_a_dense_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(links, "LINKS", 7)  # several tasks
    draw = np.random.default_rng(6)
    weights = np.where(draw.random((12, 12)) < 0.2, draw.integers(1, 5, (12, 12)), 0) * (1 - np.eye(12, dtype=int))
    weights[5] = 0  # a dead end
    seeds = np.zeros((12, 2))
    seeds[:3, 0], seeds[7:9, 1] = (0.5, 0.25, 0.25), 0.5
    edges = [(str(a), str(b), float(weights[a, b])) for a, b in np.argwhere(weights).tolist()]
    found = links.personalised_rank(
        spark.createDataFrame(edges, "source string, target string, weight double"),
        spark.createDataFrame([(str(i), *map(float, s)) for i, s in enumerate(seeds) if s.any()], "host string, one double, two double")).collect()

    parts = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    want = np.linalg.solve(np.eye(12) - 0.85 * parts.T, 0.15 * seeds)
    got = np.zeros((12, 2))
    for r in found:
        got[int(r.host)] = r.one, r.two
    assert got == pytest.approx(want, abs=1e-5)

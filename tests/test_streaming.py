"""Streaming jobs: a stop and restart from the checkpoint changes nothing.

The feed is split by arrival time into several files; each run reads one
file per micro-batch, first over half of the files, then again over all of
them with the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from condoledger.operators import sql
from condoledger.plans.sinks import finished_folders
from condoledger.schema import BOLETO_CHANGES
from condoledger.sources.tables import read_table
from condoledger.streaming import feeds, logs
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PARTS = 6


@pytest.fixture(scope="module")
def split_feed(tmp_path_factory):
    """The sf0.01 feed cut by arrival time into PARTS files."""
    source = os.path.join(data_dir("sf0.01"), "boleto_changes.parquet")
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, [("loaded_at", "ascending")]))
    folder = tmp_path_factory.mktemp("feed_parts")
    size = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        # The file source takes files oldest first: stamp them in arrival order.
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        paths.append(str(path))
    return paths


def _stage(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copy2(p, folder)


def _run_twice(spark, split_feed, scratch, start):
    """Run over the first half, then restart over all files; return the work folder."""
    feed = os.path.join(scratch, "feed")
    _stage(split_feed[: PARTS // 2], feed)
    start(feeds.change_stream(spark, feed, max_files_per_trigger=1))
    _stage(split_feed[PARTS // 2 :], feed)
    start(feeds.change_stream(spark, feed, max_files_per_trigger=1))


def _applied(spark, output, keys):
    """The table that follows from the emitted updates alone."""
    table = {}
    for update in logs.updates(spark, output):
        for r in update.collect():
            key, row = tuple(r[k] for k in keys), tuple(r)[:-1]
            if r.removed:
                assert table.pop(key) == row
            else:
                table[key] = row
    return table


def test_daily_collections_restart(spark, split_feed, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run_twice(spark, split_feed, scratch, lambda s: feeds.run_daily_collections(s, out, ck))
    assert_same_rows(logs.published(spark, out), data_dir("sf0.01"), sql.load("daily_collections_stream"))
    assert set(_applied(spark, out, ["pay_date"]).values()) == {tuple(r) for r in logs.published(spark, out).collect()}


def test_open_balance_stream_restart_and_folded_log(spark, split_feed, scratch, monkeypatch):
    out, ck, root = os.path.join(scratch, "out"), os.path.join(scratch, "ck"), data_dir("sf0.01")
    monkeypatch.setattr(logs.fold, "__defaults__", (2,))  # fold after every two batches
    contas = read_table(spark, root, "contas")
    _run_twice(spark, split_feed, scratch, lambda s: feeds.run_open_balances(s, contas, out, ck))
    assert_same_rows(logs.published(spark, out), root, sql.load("open_balance_stream"))
    assert set(_applied(spark, out, ["IDCond", "NumLoja"]).values()) == {tuple(r) for r in logs.published(spark, out).collect()}
    log = os.path.join(out, "log")
    assert [n for n, _ in sorted(finished_folders(spark, log, "base_id"))] == [1, 3, 5]
    read = {os.path.basename(os.path.dirname(f)) for f in logs.read(spark, log).inputFiles()}
    assert read == {"base_id=5"}


def test_a_stop_while_folding_loses_nothing(spark, scratch):
    """Made-up batches; the newest base has no finished write."""
    for n in range(3):
        logs.append(spark.range(n, n + 1), n, scratch)
    logs.fold(spark, scratch, lambda log: log, every=3)
    logs.append(spark.range(3, 4), 3, scratch)
    spark.range(99).write.parquet(os.path.join(scratch, "base_id=3"))
    os.remove(os.path.join(scratch, "base_id=3", "_SUCCESS"))
    assert sorted(r.id for r in logs.read(spark, scratch).collect()) == [0, 1, 2, 3]


def test_overdue_alerts_do_not_depend_on_how_the_feed_is_cut(spark, split_feed, scratch):
    contas, found = read_table(spark, data_dir("sf0.01"), "contas"), []
    for name, files in (("single", 1), ("whole", 1000)):
        out, feed = os.path.join(scratch, name), os.path.join(scratch, name + "_feed")
        _stage(split_feed, feed)
        feeds.run_overdue_alerts(feeds.change_stream(spark, feed, max_files_per_trigger=files), contas, out, os.path.join(out, "ck"))
        found.append({tuple(r) for r in logs.published(spark, out).collect()})
    assert found[0] == found[1] and found[0]
    assert all(r[6] >= r[4] for r in found[0])


def test_alerts_are_raised_as_time_passes_and_taken_back(spark, scratch):
    """Made-up changes: paid in time but delivered late, paid too late, never due, and still open."""
    day = lambda d, m=1: dt.datetime(2025, m, d)
    far = dt.datetime(9999, 12, 31)

    def change(seq, number, at, due, paid=None, status=10, loaded=None):
        return (seq, "I" if paid is None else "U", at, loaded or at, number, "2025-01", due, paid, Decimal(5), paid and Decimal(5), status)

    batches = [
        [change(1, "in time", day(1), day(10)), change(3, "too late", day(1), day(10)), change(5, "far", day(1), far), change(6, "open", day(2), day(15))],
        [change(8, "clock", day(12), far)],
        [change(4, "too late", day(20), day(10), day(20), 40)],
        [change(2, "in time", day(9), day(10), day(9), 40, loaded=day(20, 3)), change(7, "clock", day(1, 2), far)],
    ]
    units = spark.createDataFrame([("open", 7, "101"), ("too late", 7, "102")], "NossoNumCNAB string, IDCond long, NumLoja string")
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    emitted = []
    for rows in batches:
        spark.createDataFrame(rows, BOLETO_CHANGES).coalesce(1).write.mode("append").parquet(feed)
        feeds.run_overdue_alerts(feeds.change_stream(spark, feed), units, out, os.path.join(out, "ck"))
        emitted.append({(r.NossoNumCNAB, r.alerted_at, r.removed) for r in [*logs.updates(spark, out)][-1].collect()})
    assert emitted == [
        set(),
        {("in time", day(10), False), ("too late", day(10), False)},
        {("open", day(15), False)},
        {("in time", day(10), True)},
    ]
    final = {(r.NossoNumCNAB, r.NumLoja, r.alerted_at) for r in logs.published(spark, out).collect()}
    assert final == {("too late", "102", day(10)), ("open", "101", day(15))}

"""Corpus operations against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from condoledger.llm import bpe, lattice, links, packing, quality, search, sharding, simhash, suffixes
from condoledger.llm.common import connected_components
from condoledger.llm.queries import URL_RULES, tokenizer_source

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards box near old quiet river banks at dawn".split()
SCHEMA = "doc_id long, text string, length int, key string"


def sentences(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(count)) + "."


def made_up_texts() -> list[tuple]:
    """Copies, near copies, nulls, empty, long and repeated rows, with columns whose names clash."""
    long = sentences(1, 300)
    texts = [None, "", " \n ", "one", "<|endoftext|> é 漢字\x1c", long, long, long + " extra", long[:700] + sentences(2, 90),
             "ab" * 4000, sentences(3, 9000), *(sentences(i, 40) for i in range(4, 30))]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id", None, None), (3, "same id", 0, "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizers_library(docs, no_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = bpe.encode_documents(docs, tokenizer_source()).collect()
    want = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, *_ in made_up_texts())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in rows) == want
    assert bpe.encode_documents(no_docs, tokenizer_source()).count() == 0


def test_packing_places_every_token_once(docs, no_docs):
    automaton = bpe.compiled(tokenizer_source())
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_source()).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    packed = Counter((i, b"".join(ids for _, ids in sorted(parts))) for (i, _), parts in pieces.items() if i != 5)
    assert packed == Counter((i, automaton.encode(t) + bytes(4)) for i, t, *_ in made_up_texts() if i != 5)
    assert packing.pack_documents(no_docs, tokenizer_source()).count() == 0


def test_differencing_balances_and_adds_windows():
    draw = random.Random(4)
    sizes = [draw.randint(1, 300) for _ in range(200)]
    sums = [sum(sizes[i] for i in w) for w in packing.differencing(sizes, 10)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= 3
    assert len(packing.balanced([600, 600, 600], 1024)) == 3


def test_simhash_groups_equal_brute_force(docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = [(i, simhash.fingerprint(t)) for i, t, *_ in made_up_texts()]
    group = list(range(len(prints)))
    for _ in group:
        for a, (_, x) in enumerate(prints):
            group[a] = min(group[b] for b, (_, y) in enumerate(prints) if (x ^ y).bit_count() <= 2)
    least = {g: min((prints[i][0] for i, h in enumerate(group) if h == g and prints[i][0] is not None), default=None) for g in group}
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows) == Counter(
        (i, f"{x:016x}", least[g]) for (i, x), g in zip(prints, group))
    kept = simhash.unique_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("crowded", [200, 1])
def test_close_fingerprints_are_linked_on_either_way(spark, crowded):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(30)}
    values |= {v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values for _ in range(4)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = connected_components(simhash.close_pairs(spark.createDataFrame(signed, "fingerprint long"), crowded=crowded)).collect()
    group = {v: v for (v,) in signed}
    for _ in range(6):
        for a in group:
            group[a] = min(group[b] for b in group if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2)
    assert {r.node: r.component for r in found} == {a: g for a, g in group.items() if a != g}


def unrepeated(texts: list[tuple[int | None, bytes]]) -> Counter:
    """Each text without the bytes that a repeated string of 200 bytes covers, and how many those are."""
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    want: Counter = Counter()
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        want[i, np.frombuffer(t, np.uint8)[~gone].tobytes(), int(gone.sum())] += 1
    return want


def test_repeated_passages_equal_brute_force(docs, no_docs):
    rows = suffixes.remove_repeats(docs).select("record.doc_id", "text", "n_removed").collect()
    want = unrepeated([(i, (t or "").encode()) for i, t, *_ in made_up_texts()])
    assert Counter((r.doc_id, bytes(r.text), r.n_removed) for r in rows) == want
    assert suffixes.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 5])
def test_common_passage_between_changing_neighbours(spark, monkeypatch, crowd):
    """A passage in many documents of many tasks, where some neighbours repeat and others do not."""
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    passage = sentences(0, 24)
    texts = [(i, " ".join((sentences(100 + i % 17, 30), passage, sentences(200 + i % 23, 30 + i % 3)))) for i in range(150)]
    rows = suffixes.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(7)).collect()
    assert Counter((r.record.doc_id, bytes(r.text), r.n_removed) for r in rows) == unrepeated([(i, t.encode()) for i, t in texts])


def test_cut_characters_go_and_replacement_characters_stay(spark):
    """Made-up texts whose common passage starts and ends within a character."""
    passage = sentences(0, 60)
    rows = [(0, f"first \ufffd here \u00e9{passage}\u00e9 one"), (1, f"second \u0129{passage}\u00e8 two")]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "first \ufffd here  one", 1: "second  two"}


def test_suffix_array_equals_sorted_suffixes():
    draw = random.Random(6)
    for _ in range(500):
        text = [draw.randint(1, draw.choice((1, 2, 9))) for _ in range(draw.randint(0, 30))]
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_monotony_counts_every_word():
    words = [f"w{i}" for i in range(20)] + ["again"] * 19
    assert quality.describe(" ".join(words))[0][-1] == pytest.approx(18 / 39)


def test_quality_on_held_out_documents(spark, docs, no_docs):
    shout = lambda i: " ".join(w.upper() + "!!" for w in sentences(i, 40).split())
    echo = lambda i: " ".join(w + " " + w + " " + w for w in sentences(i, 30).split())
    rows = [(i, (shout, echo)[i % 2](i) if i % 5 == 0 else sentences(i, 60), 1, "") for i in range(400)]
    judged = quality.classify_quality(spark.createDataFrame(rows, SCHEMA), train_rows=200)
    right = judged.where(F.col("keep") == (F.col("record.doc_id") % 5 != 0)).count()
    assert right >= 390
    odd = {r.record.doc_id: r.keep for r in quality.classify_quality(docs).collect()}
    assert not odd[0] and not odd[1] and odd[10]
    assert quality.classify_quality(no_docs).count() == 0


def test_toxic_documents_are_rejected(spark, docs, no_docs):
    """Made-up insults mark a fifth of the documents; half of the documents are labelled."""
    def text(i: int) -> str:
        words = sentences(i, 80).split()
        if i % 5 == 0:
            words[10::25] = [f"{('grumblehead', 'snotwaffle')[i % 2]}{'s' * (i % 3)}"] * len(words[10::25])
        elif i % 7 == 0:
            words[40] = "grumblehead"  # said once, not an attack
        return " ".join(words)

    frame = spark.createDataFrame([(i, text(i), 1, "") for i in range(600)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(3, None), (None, 1), (5, 1)], "doc_id long, toxic int")
    judged = quality.classify_quality(frame, labels).where("record.doc_id >= 300").collect()
    assert sum(r.keep == (r.record.doc_id % 5 != 0) for r in judged) >= 297
    for odd in (labels, labels.limit(0)):
        assert quality.classify_quality(docs, odd).count() == docs.count()
        assert quality.classify_quality(no_docs, odd).count() == 0


def test_shards_follow_weights_and_grow_in_place(spark, docs, no_docs):
    ids = spark.range(4000).select(sharding.rendezvous_shard(F.col("id"), [1, 3]).alias("s"))
    assert 2850 < ids.where("s = 1").count() < 3150
    rows = sharding.shard_documents(docs, [1.0] * 4).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in made_up_texts())
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(no_docs, [1.0] * 4).count() == 0


def test_trust_and_distrust_spread_over_links(spark):
    link = '<a href="https://{}/x">'
    pages = spark.createDataFrame([
        (1, "http://good.org/a", link.format("friend.net")), (2, "http://bad.com/de/1", ""), (3, "http://Farm.net/?q", link.format("bad.com") * 3),
        (4, "http://friend.net", None), (5, None, None), (6, "no host", ""), (7, "x://a.example.org/en/12#y", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in links.judge_urls(pages, links.host_edges(pages), URL_RULES).collect()}
    assert (rows[3].host, rows[3].path, rows[3].rule, rows[3].verdict) == ("farm.net", "/", None, "block")
    assert rows[4].verdict == "allow" and rows[4].trust > 0 and rows[4].path == ""
    assert (rows[5].host, rows[6].host, rows[6].path) == ("", "", "")
    assert (rows[7].rule, rows[7].verdict) == ("example.org/en/1", "block")
    assert links.judge_urls(pages.limit(0), links.host_edges(pages.limit(0)), URL_RULES).count() == 0


@pytest.mark.parametrize("copies", [1, 12_000])
def test_url_verdicts_do_not_depend_on_the_number_of_hosts(spark, copies):
    """Made-up farms that each link to a blocked host of their own."""
    rows = [row for i in range(copies) for row in (
        (2 * i, f"http://bad{i}.com/de/1", ""), (2 * i + 1, f"http://farm{i}.net/", f'<a href="http://bad{i}.com/">'))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = links.judge_urls(pages, links.host_edges(pages), URL_RULES)
    assert judged.where("verdict = 'block'").count() == 2 * copies


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [(0, "http://h0.com/de/1", ""), *((i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.{"net" if i > 1 else "com"}/">') for i in range(1, 31))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in links.judge_urls(pages, links.host_edges(pages), URL_RULES).collect()}
    assert found[15].verdict == "block"
    for i in range(31):
        assert found[i].distrust == pytest.approx(0.15 * 0.85**i)


def made_up_vectors() -> list[tuple]:
    draw = np.random.default_rng(7)
    base = draw.normal(size=(40, 16))
    near = [b + draw.normal(size=16) * s for b in base for s in (0.05, 0.12, 0.2)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate([*base, *near])]
    return [*rows, rows[0], (900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [math.nan] * 16, 1),
            (904, rows[1][1], None), (905, [2 * x for x in rows[3][1]], 1), (906, [1.0, 2.0], 1), (907, [], 1)]


def test_nearest_vectors_equal_brute_force(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = [(i, np.floor(256 * np.array(v))) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want: Counter = Counter()
    for a, (i, v) in enumerate(good):
        if i % 10 == 0:
            best = sorted((-int(v @ w), j) for b, (j, w) in enumerate(good) if a != b and len(v) == len(w))[:5]
            want.update((i, rank, j, -score) for rank, (score, j) in enumerate(best, 1))
    found = search.top_k(frame, F.col("vec_id") % 10 == 0)
    assert Counter(tuple(r) for r in found.collect()) == want
    assert search.top_k(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("block", [lattice.BLOCK, 3])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = lambda v, label: label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v) / np.linalg.norm(v) if usable(v, label) else None for _, v, label in rows]
    linked = lambda a, b: (a != b and unit[a] is not None and unit[b] is not None and rows[a][2] == rows[b][2]
                           and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98)
    want = {rows[a][0]: sum(linked(a, b) for b in range(len(rows))) for a in range(len(rows))}
    found = {r.vec_id: r for r in lattice.near_duplicate_vectors(frame).collect()}
    assert sum(want.values()) > 20 and set(found) == set(want)
    assert all(found[i].n_links <= n for i, n in want.items())
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(want.values())
    assert all(found[i].kept and found[i].n_links == 0 for i in (900, 901, 902, 903, 904, 907))

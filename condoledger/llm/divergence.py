"""How far the sources of each language diverge in the words they use.

Texts are factored into chunks between white space. Each document's chunks
are counted, every distinct chunk is split into terms once, and the terms are
joined back to the counts. White space never lies within a term, so the sums
are those of the whole texts, while far fewer strings are split.

A source's use of a term is its share of all terms, smoothed by one
occurrence and scaled to whole billionths, so results are exact integers. The
divergence of p from q is the sum of (p - q) ** 2 / q over all kept terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condoledger.llm.common import checkpointed, map_rows, written

# Runs of ASCII letters and of all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Counts that a task holds before it adds them up and passes them on. It takes about 150 bytes for each.
COUNTED = 3_000_000

# Shares (terms times sources) that one task compares.
CELLS = 200_000

SCALE = 1_000_000_000


SUMS = "lang string, docs long, first long, last long, sources array<string>, counts array<long>"


def numbers() -> defaultdict:
    """A dict that numbers its keys from 0 as they are looked up."""
    return defaultdict(count().__next__)


def added_up(names: list, entries: list[np.ndarray]) -> tuple[np.ndarray, dict]:
    """Add up counts by chunk, language and source: one row for each chunk and language.

    ``names`` are the languages and sources. ``entries`` are the numbers of
    chunk, language and source, occurrences, documents, and the first and
    last document. Returns each row's chunk, and its sums as in ``SUMS``.
    """
    langs, sources = (pa.array(list(n), pa.string()) for n in names)
    chunk, lang, source, *rest = entries
    key = (chunk * len(langs) + lang) * len(sources) + source
    order = np.argsort(key, kind="stable")
    key, (n, docs, first, last) = key[order], rest
    by_source = np.flatnonzero(np.diff(key, prepend=-1))
    pair, source = np.divmod(key[by_source], len(sources))
    starts = np.flatnonzero(np.diff(pair, prepend=-1))  # of each chunk and language, among their sources
    chunk, lang = np.divmod(pair[starts], len(langs))
    rows, ends = by_source[starts], pa.array(np.append(starts, len(source)), pa.int32())
    return chunk, {
        "lang": langs.take(pa.array(lang)), "docs": np.add.reduceat(docs[order], rows),
        "first": np.minimum.reduceat(first[order], rows), "last": np.maximum.reduceat(last[order], rows),
        "sources": pa.ListArray.from_arrays(ends, sources.take(pa.array(source))),
        "counts": pa.ListArray.from_arrays(ends, pa.array(np.add.reduceat(n[order], by_source)))}


def chunk_counts(docs: DataFrame) -> DataFrame:
    """Documents and occurrences of each chunk by language, from every task.

    ``docs`` has row (a number for each document), text, lang and source.
    Returns chunk, lang, docs, the first and last row with the chunk, and
    the sources that have it with their counts.
    """

    def table(vocabulary: dict, names: list, counted: list[tuple]) -> dict:
        sizes = [len(found[0]) for found in counted]
        chunk, n = (np.concatenate([found[i] for found in counted], dtype=np.int64) for i in (0, 1))
        lang, source, row = (np.repeat([found[i] for found in counted], sizes) for i in (2, 3, 4))
        chunk, sums = added_up(names, [chunk, lang, source, n, np.ones_like(n), row, row])
        return {"chunk": pa.array(list(vocabulary), pa.binary()).take(pa.array(chunk)), **sums}

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        vocabulary, langs, sources, counted, held = numbers(), numbers(), numbers(), [], 0
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("lang", "source", "row")]
            for lang, source, row, text in zip(*columns, batch["text"]):
                if found := Counter(text.as_py().split()):
                    chunks = np.fromiter(map(vocabulary.__getitem__, found), np.int32, len(found))
                    n = np.fromiter(found.values(), np.int32, len(found))
                    counted.append((chunks, n, langs[lang], sources[source], row))
                    held += len(found)
                if held >= COUNTED:
                    yield table(vocabulary, [langs, sources], counted)
                    vocabulary, langs, sources, counted, held = numbers(), numbers(), numbers(), [], 0
        if counted:
            yield table(vocabulary, [langs, sources], counted)

    given = docs.select("row", F.col("text").cast("binary").alias("text"), "lang", "source")
    return map_rows(given, rows, f"chunk binary, {SUMS}").withColumn("chunk", F.col("chunk").cast("string"))


def chunk_terms(parts: DataFrame) -> DataFrame:
    """Bring the tasks' counts of each chunk together, and split it into its terms once.

    Returns terms and the sums. A chunk's counts may take several rows, each
    of other documents, where they are too many to hold.
    """
    term, lower = re.compile(TERM), str.maketrans(UPPER, LOWER)

    def table(held: list[dict]) -> dict:
        column = lambda name: pa.chunked_array([b[name] for b in held]).combine_chunks()
        coded = {n: column(n).dictionary_encode() for n in ("chunk", "lang")}
        sources = column("sources")
        row, source = pc.list_parent_indices(sources).to_numpy(), sources.flatten().dictionary_encode()
        once = np.diff(row, prepend=-1) > 0  # a row's documents count with its first source
        chunk, lang, docs, first, last = (c.to_numpy()[row] for c in (
            coded["chunk"].indices, coded["lang"].indices, column("docs"), column("first"), column("last")))
        names = [coded["lang"].dictionary.to_pylist(), source.dictionary.to_pylist()]
        chunk, sums = added_up(names, [c.astype(np.int64) for c in (
            chunk, lang, source.indices.to_numpy(), column("counts").flatten().to_numpy(), docs * once, first, last)])
        terms = [term.findall(c.translate(lower)) for c in coded["chunk"].dictionary.to_pylist()]
        return {"terms": pa.array(terms, pa.list_(pa.string())).take(pa.array(chunk)), **sums}

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["sources"].flatten())
            if size >= COUNTED:
                yield table(held)
                held, size = [], 0
        if size:
            yield table(held)

    return map_rows(parts.repartition("chunk"), rows, f"terms array<string>, {SUMS}")


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences of the kept terms by language and source: lang, source, term, count.

    A language keeps the terms that at least ``min_docs`` (1 to 3) of its
    documents have. A chunk in fewer than three documents is in its first and
    its last one, which is all that is needed to count a rare term's
    documents without passing on every pair of term and document.
    """
    if not 1 <= min_docs <= 3:
        raise ValueError("min_docs must be 1, 2 or 3")
    chunks = written(chunk_terms(chunk_counts(docs)).where(F.size("terms") > 0))
    enough = F.array(*(F.lit(-i).cast("long") for i in range(1, min_docs + 1)))
    seen = F.when(F.col("docs") >= min_docs, enough).otherwise(F.array("first", "last"))
    kept = (
        chunks.select("lang", F.explode("terms").alias("term"), seen.alias("seen")).select("lang", "term", F.explode("seen").alias("doc"))
        .distinct().groupBy("lang", "term").count().where(F.col("count") >= min_docs)
    )
    counts = chunks.select("lang", F.explode("terms").alias("term"), "sources", "counts").join(kept, ["lang", "term"], "left_semi")
    return (
        counts.select("lang", "term", F.inline(F.arrays_zip("sources", "counts")))
        .groupBy("lang", F.col("sources").alias("source"), "term").agg(F.sum("counts").alias("count"))
    )


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exact for counts of any size."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", above, (total + terms).cast("decimal(19,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language.

    ``groups`` has lang, source, terms (how many its language keeps) and the
    share ``none`` of a term that the source lacks; ``shares`` has lang, source,
    term and p. Terms are dealt into blocks, in each of which all sources of
    one language are compared.
    """
    cells = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = cells // CELLS + 1

    def compare(given: pa.Table, found: pa.Table) -> pa.Table:
        source, none = given["source"].combine_chunks(), given["none"].to_numpy()
        terms = found["term"].combine_chunks().dictionary_encode()
        p = np.tile(none, (len(terms.dictionary), 1))
        p[terms.indices.to_numpy(), pc.index_in(found["source"].combine_chunks(), value_set=source).to_numpy()] = found["p"].to_numpy()
        values = [((p[:, [i]] - p) ** 2 // p).sum(axis=0) for i in range(len(source))]
        left, right = np.divmod(np.arange(len(source) ** 2), len(source) or 1)
        kept = left != right
        columns = [source.take(pa.array(left[kept])), source.take(pa.array(right[kept])), np.concatenate([*values, []])[kept].astype(np.int64)]
        return pa.table([pa.array([given["lang"][0].as_py()] * int(kept.sum()), pa.string()), *columns], ["lang", "source", "item", "value"])

    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    every = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = every.groupBy("lang", "block").cogroup(shares.withColumn("block", block).groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the words of every source with the other sources and with its whole language.

    ``docs`` has text, lang and source; nulls count as empty, and every row is
    a document of its own, so repeated rows and ids count again. Returns
    lang, source, part, item, value and rank (from 1, by value, ties to the
    smaller item). Part ``pair`` has the source's divergence from each other
    source of its language, 0 where the language keeps no term. Part ``term``
    has the ``top_terms`` terms that the source uses more than its language
    does, by what they add to the divergence from it. No documents, no rows.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), empty("text"), empty("lang"), empty("source"))
    counts = checkpointed(term_counts(docs, min_docs))

    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = checkpointed(groups.na.fill(0, ["total", "terms", "lang_total"]))

    size = F.greatest(F.col("terms"), F.lit(1))  # without terms there is nothing to share
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("terms")))
    none = groups.select("lang", "source", "terms", share(F.lit(0), F.col("total"), size).alias("none"))
    pairs = source_pairs(none, shares.select("lang", "source", "term", "p"))

    q = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    terms = shares.join(kept, ["lang", "term"]).withColumn("q", q).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).select(*columns("pair")).unionByName(ranked.select(*columns("term")))

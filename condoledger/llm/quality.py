"""Quality classifier trained on weak labels.

Overlapping heuristics each vote good, bad or nothing on every document.
Expectation-maximisation over the counts of vote patterns estimates how
accurate each heuristic is and what every pattern says about a document.
These posteriors train a linear scorer over hashed features, which judges
each document from its text.

Insults are well-formed words, so no heuristic on form sees them. Where
documents labelled toxic are given, a second scorer of the same kind learns
from them which beginnings of words mark such documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoledger.llm.common import checkpointed, map_rows

# Byte classes: white space, lower case, upper case, digits, sentence
# punctuation, other symbols, bytes of non-ASCII characters.
_CLASS = np.full(256, 6, np.uint8)
_CLASS[:128] = 5
for _bytes, _class in ((b" \t\n\r\v\f", 0), (range(97, 123), 1), (range(65, 91), 2), (range(48, 58), 3), (b".,;:'\"()-?", 4)):
    _CLASS[list(_bytes)] = _class
CLASS = _CLASS.tobytes()

FEATURES = 4096
CHUNK = 1 << 20

# Votes by statistic: good below the first bound, bad above the second,
# nothing between them.
HEURISTICS = {
    "capitals": (0.2, 0.4),  # upper-case share of ASCII letters
    "symbols": (0.03, 0.08),  # symbols per byte that is not white space
    "symbol_runs": (0.02, 0.1),  # adjacent symbols per word
    "symbol_ends": (0.1, 0.25),  # words that end in a symbol
    "echoes": (0.05, 0.15),  # words equal to the one before
    "monotony": (0.6, 0.8),  # words that repeat one of the 20 before
}

# Toxic words: hashed beginnings of this many bytes, lower-cased. A beginning
# counts as evidence if it is in at least MIN_TOXIC toxic sample documents and
# their share exceeds the share of clean ones by MIN_SIGMA standard errors.
BEGINNINGS = (4, 6, 8)
BUCKET_BITS = 18
MIN_TOXIC = 3
MIN_SIGMA = 5.0
_LETTER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256))


def describe(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' statistics and the hashed features of a text."""
    data = (text or "").encode()
    words = data.split()
    features = np.zeros(FEATURES, np.float32)
    if not words:
        return np.zeros(len(HEURISTICS)), features
    one, pair, ends = np.zeros(8), 0, 0
    for at in range(0, len(data), CHUNK):
        c = np.frombuffer(data[at : at + CHUNK + 4].translate(CLASS), np.uint8)
        one += np.bincount(c[:CHUNK], minlength=8)
        symbol = c == 5
        pair += np.count_nonzero(symbol[1:] & symbol[:-1])
        ends += np.count_nonzero(symbol[:-1] & (c[1:] == 0))
        if len(c) > 4:
            code = c.astype(np.uint32)
            code = (code[:-4] << 12) | (code[1:-3] << 9) | (code[2:-2] << 6) | (code[3:-1] << 3) | code[4:]
            features += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    count = len(words)
    least = max(20, count)  # one odd word says little in a short text
    echoes = sum(map(eq, words, words[1:])) / least
    varied = sum(len(set(words[i : i + 20])) for i in range(0, count, 20)) / count
    values = np.array([
        one[2] / max(1, one[1] + one[2]), one[5] / max(1, len(data) - one[0]), pair / least,
        (ends + (CLASS[data[-1]] == 5)) / least, echoes, 1 - varied])
    features = np.sqrt(features / max(1, len(data)))
    for i, value in enumerate(values):  # the statistics in steps of a tenth, hashed into the same space
        features[(i * 64 + int(value * 10)) * 2654435761 % FEATURES] += 1
    return values, features


def vote_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Posterior of "good" for each vote pattern, by expectation-maximisation.

    ``patterns`` holds a vote per heuristic: 0 bad, 1 good, 2 none. Each
    heuristic's votes depend on the document's true class only. The start is
    the share of good votes, which also fixes which class is "good".
    """
    votes = np.stack([patterns == v for v in range(3)]).astype(float)
    cast = votes[0].sum(axis=1) + votes[1].sum(axis=1)
    good = np.where(cast > 0, np.where(votes[0].sum(axis=1) > 0, 0.2, 0.9), 0.5)
    for _ in range(steps):
        weight = np.stack([(1 - good) * counts, good * counts])
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        rates = np.einsum("kp,vph->kvh", weight, votes) + 0.5
        rates /= rates.sum(axis=1, keepdims=True)
        log = np.log(share)[:, None] + np.einsum("kvh,vph->kp", np.log(rates), votes)
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 300, rate: float = 0.5) -> np.ndarray:
    """Weights and bias of a logistic regression on soft targets, both classes weighing the same."""
    weight = np.where(target >= 0.5, 0.5 / max(1, (target >= 0.5).sum()), 0.5 / max(1, (target < 0.5).sum())).astype(np.float32)
    w = np.zeros(features.shape[1] + 1, np.float32)
    squares = np.full(len(w), 1e-8, np.float32)
    for _ in range(steps):
        miss = weight * (1 / (1 + np.exp(-(features @ w[:-1] + w[-1]))) - target)
        gradient = np.append(miss @ features, miss.sum()) + 1e-6 * w
        squares += gradient**2
        w -= rate * gradient / np.sqrt(squares)
    return w


def fit_sample(sample: DataFrame) -> np.ndarray | None:
    """Fit the scorer in one task on a bounded sample of (target, features); None if it has one class only.

    ``features`` are bytes of 16-bit floats. Only the weights reach Spark's driver.
    """

    def fit(batches: Iterator[dict]) -> Iterator[dict]:
        targets, rows = [], []
        for b in batches:
            targets.append(b["target"].to_numpy())
            rows += [np.frombuffer(r.as_buffer(), np.float16) for r in b["features"]]
        target = np.concatenate([np.zeros(0), *targets])
        if len(target) and target.min() < 0.5 <= target.max():
            features = np.empty((len(rows), len(rows[0])), np.float32)
            for i, row in enumerate(rows):
                features[i] = row
            yield {"weights": pa.array([fit_linear(features, target.astype(np.float32)).tobytes()], pa.binary())}

    found = map_rows(sample.repartition(1), fit, "weights binary").first()
    return None if found is None else np.frombuffer(found.weights, np.float32)


def beginnings(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the beginnings of all words, one row per length, in chunks of the text."""
    data = b"\0" + (text or "").encode().translate(_LETTER) + b"\0" * max(BEGINNINGS)
    for at in range(0, len(data) - max(BEGINNINGS), CHUNK):
        c = np.frombuffer(data[at : at + CHUNK + max(BEGINNINGS)], np.uint8)
        ends = len(c) - max(BEGINNINGS)
        start = np.flatnonzero((c[:ends] == 0) & (c[1 : ends + 1] != 0)) + 1
        code, inside, found = np.zeros(len(start), np.uint64), np.ones(len(start), bool), []
        for k in range(max(BEGINNINGS)):
            byte = c[start + k]
            inside &= byte != 0
            code = code * np.uint64(257) + np.where(inside, byte, 0).astype(np.uint64)
            if k + 1 in BEGINNINGS:
                found.append((code + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS))
        yield np.array(found, np.int64)


def evidence_share(text: str | None, place: np.ndarray, size: int) -> np.ndarray:
    """How often each chosen beginning starts a word, per 50 words; ``place`` maps buckets to 1..size, others to 0."""
    seen, words = np.zeros(size + 1), 0
    for found in beginnings(text):
        seen += np.bincount(place[found.ravel()], minlength=size + 1)
        words += found.shape[1]
    return (seen[1:] * 50 / max(1, words)).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_rows: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Chosen beginnings (bucket to place) and weights of the toxicity scorer; None if nothing stands out."""
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    halves = [known.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows // 2) for v in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = checkpointed(texts.join(F.broadcast(halves[0].union(halves[1])), "doc_id").select("text", "toxic").limit(2 * label_rows))

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
            for text, toxic in zip(b["text"], b["toxic"].to_pylist()):
                present = np.zeros(1 << BUCKET_BITS, bool)
                for found in beginnings(text.as_py()):
                    present[found.ravel()] = True
                seen[toxic] += present
            used = np.flatnonzero(seen.any(axis=0))
            yield {"bucket": used, "clean": seen[0][used], "toxic": seen[1][used]}

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    counted = map_rows(sample, count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    table = counted.where(F.col("toxic") >= MIN_TOXIC).toArrow()  # at most 2 ** BUCKET_BITS rows
    bucket, clean, toxic = (table[n].to_numpy() for n in ("bucket", "clean", "toxic"))
    share = (clean + toxic) / (sizes[0] + sizes[1])
    error = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) + 1e-9
    chosen = np.sort(bucket[toxic / sizes[1] - clean / sizes[0] >= MIN_SIGMA * error])
    if not len(chosen):
        return None
    place = np.zeros(1 << BUCKET_BITS, np.int32)
    place[chosen] = np.arange(1, len(chosen) + 1)

    def shares(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            found = [evidence_share(t.as_py(), place, len(chosen)).astype(np.float16).tobytes() for t in b["text"]]
            yield {"target": b["toxic"].cast(pa.float64()), "features": pa.array(found, pa.binary())}

    weights = fit_sample(map_rows(sample, shares, "target double, features binary"))
    return None if weights is None else (place, weights)


def classify_quality(
    docs: DataFrame, labels: DataFrame | None = None, train_rows: int = 4000, label_rows: int = 6000,
    threshold: float = 0.5, toxic_threshold: float = 0.7,
) -> DataFrame:
    """Judge every document: record (its row), vote_posterior, score, toxicity (both 0 to 1) and keep.

    Vote patterns are counted over all documents. The linear scorer is fitted
    on ``train_rows`` documents, those with the smallest hash of their id
    and text. A text without words has score 0 and is not kept. If the votes
    never see a bad (or a good) document, nothing is there to learn and the
    posteriors decide.

    ``labels`` (doc_id, toxic 0 or 1; nulls are ignored) marks some documents.
    Up to ``label_rows`` of them, half of each kind, train the toxicity
    scorer. Without labels, or if no word stands out, toxicity is 0.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    names = list(HEURISTICS)

    def votes(batches: Iterator[dict]) -> Iterator[dict]:
        low, high = np.array(list(HEURISTICS.values())).T
        for b in batches:
            found = np.array([describe(t.as_py())[0] for t in b["text"]]).reshape(-1, len(names))
            vote = np.where(found < low, 1, np.where(found > high, 0, 2)).astype(np.int32)
            yield {"doc_id": b["doc_id"], "draw": b["draw"], **{n: vote[:, i] for i, n in enumerate(names)}}

    draw = F.xxhash64("doc_id", "text").alias("draw")
    cast = checkpointed(map_rows(rows.select("doc_id", "text", draw), votes, "doc_id long, draw long, " + ", ".join(f"{n} int" for n in names)))
    seen = cast.groupBy(*names).count().toPandas()  # at most 3 ** len(HEURISTICS) patterns
    patterns = seen[names].to_numpy().reshape(-1, len(names))
    posterior = vote_model(patterns, seen["count"].to_numpy(float))
    known = {tuple(p): float(g) for p, g in zip(patterns.tolist(), posterior)}

    chosen = cast.select("draw").orderBy("draw").limit(train_rows).agg(F.max("draw")).first()[0]
    sample = rows.where(F.xxhash64("doc_id", "text") <= F.lit(chosen)).limit(2 * train_rows)

    def described(batches: Iterator[dict]) -> Iterator[dict]:
        low, high = np.array(list(HEURISTICS.values())).T
        for b in batches:
            found = [describe(t.as_py()) for t in b["text"] if t.as_py() and t.as_py().strip()]
            target = [known[tuple(np.where(s < low, 1, np.where(s > high, 0, 2)).tolist())] for s, _ in found]
            yield {"target": pa.array(target, pa.float64()), "features": pa.array([f.astype(np.float16).tobytes() for _, f in found], pa.binary())}

    weights = fit_sample(map_rows(sample.select("text"), described, "target double, features binary"))
    toxic = None if labels is None else fit_toxicity(docs, labels, label_rows)

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        low, high = np.array(list(HEURISTICS.values())).T
        for b in batches:
            scores, posts, harm = [], [], []
            for text in b["record"].field("text"):
                text = text.as_py()
                values, features = describe(text)
                post = known.get(tuple(np.where(values < low, 1, np.where(values > high, 0, 2)).tolist()), 0.5)
                value = post if weights is None else 1 / (1 + np.exp(-float(features @ weights[:-1] + weights[-1])))
                scores.append(value if text and features.any() else 0.0)
                posts.append(post)
                if toxic is not None:
                    place, w = toxic
                    harm.append(1 / (1 + np.exp(-float(evidence_share(text, place, len(w) - 1) @ w[:-1] + w[-1]))))
                else:
                    harm.append(0.0)
            yield {"record": b["record"], "vote_posterior": pa.array(posts, pa.float64()), "score": pa.array(scores, pa.float64()),
                   "toxicity": pa.array(harm, pa.float64())}

    records = docs.select(F.struct("*").alias("record"))
    judged = map_rows(records, score, f"record {records.schema[0].dataType.simpleString()}, vote_posterior double, score double, toxicity double")
    return judged.withColumn("keep", (F.col("score") >= threshold) & (F.col("toxicity") < toxic_threshold))

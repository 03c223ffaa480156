"""A text quality classifier over learned vectors of words and character n-grams.

Every word and every run of three to five bytes is hashed to a vector. A document is the average of its
vectors, and a softmax over two classes reads it. Vectors and output weights are learned
together by stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that score at least this are taken for good ones.
KEPT_FROM = 0.3
N_GRAMS = (3, 4, 5)
#: Hash buckets; two more stand for a word that repeats the one before, and for one that does not.
BUCKET_BITS = 17
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - BUCKET_BITS)
_BASE = np.uint64(0x100000001B3)
#: Bytes hashed at a time; n-grams that straddle two parts belong to the first.
PART = 1 << 20


def hashed_features(text: str) -> Iterator[np.ndarray]:
    """Buckets of all words and n-grams of a text, in parts of bounded size."""
    raw = np.frombuffer(f" {text} ".encode("utf-8", "replace"), dtype=np.uint8)
    for at in range(0, len(raw), PART):
        part = raw[at : at + PART + N_GRAMS[-1] - 1].astype(np.uint64)
        code = part.copy()
        for n in range(2, N_GRAMS[-1] + 1):
            code = code[: len(part) - n + 1] * _BASE + part[n - 1 :]
            if n in N_GRAMS:
                yield _buckets(code[:PART], n)
    yield from _word_features(raw)


def _buckets(code: np.ndarray, kind: int) -> np.ndarray:
    return (((code + np.uint64(kind)) * _MIX) >> _SHIFT).astype(np.int32)


def _word_features(raw: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the words, and for each word whether it repeats the one before."""
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # A polynomial of each word's bytes, from differences of one running sum.
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(raw), _BASE, dtype=np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers)])
        inverse = np.cumprod(np.full(len(raw), pow(int(_BASE), -1, 2**64), dtype=np.uint64))
        code = (sums[ends] - sums[starts]) * inverse[starts]
    yield _buckets(code, 1)
    repeats = code[1:] == code[:-1]
    yield (1 << BUCKET_BITS) + np.concatenate([[False], repeats]).astype(np.int32)


def train(
    texts: list[str], labels: list[int], dimensions: int = 8, steps: int = 12_000, rate: float = 2.0, seed: int = 1
) -> np.ndarray:
    """Learns vectors and output weights; returns what each bucket adds to the log odds of label 1.

    Averaging and the output layer are linear, so a document's log odds are the average of
    these numbers. The last number is the constant.
    """
    rng = np.random.default_rng(seed)
    buckets = (1 << BUCKET_BITS) + 2
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (buckets, dimensions)).astype(np.float32)
    output, bias = np.zeros((2, dimensions), dtype=np.float32), np.zeros(2, dtype=np.float32)
    known = []
    for text in texts:
        counts = _counts(text)
        used = np.flatnonzero(counts)
        known.append((used.astype(np.int32), (counts[used] / max(1, counts.sum())).astype(np.float32)))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps // max(1, len(texts))))]) if texts else []
    for step, i in enumerate(order[:steps]):
        used, share = known[i]
        document = share @ vectors[used]
        logits = output @ document + bias
        odds = np.exp(logits - logits.max())
        error = odds / odds.sum()
        error[labels[i]] -= 1
        error *= rate * (1 - step / steps)
        vectors[used] -= np.outer(share, error @ output) * VECTOR_RATE
        output -= np.outer(error, document)
        bias -= 0.1 * error
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float32)


#: Vectors learn so much faster than the output layer, as each holds a small share of a document.
VECTOR_RATE = 20.0


def _counts(text: str) -> np.ndarray:
    counts = np.zeros((1 << BUCKET_BITS) + 2, dtype=np.int64)
    for part in hashed_features(text):
        counts += np.bincount(part, minlength=len(counts))
    return counts


def score(text: str, weights: np.ndarray) -> float:
    """The probability of label 1."""
    total, n = 0.0, 0
    for part in hashed_features(text):
        total += float(weights[part].sum(dtype=np.float64))
        n += len(part)
    return float(1 / (1 + np.exp(-(total / max(1, n) + weights[-1]))))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_chars: int = 200_000) -> np.ndarray:
    """Trains on documents `(doc_id, text)` whose label, 0 or 1, stands in `labels` `(doc_id, label)`.

    At most `max_rows` labels are used, chosen by a hash of the id, and of their documents those
    with at most `max_chars` characters; this bounds what the driver holds. Null texts count as empty,
    null labels are left out. Without any labels all documents score 0.5.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.where("label is not null").orderBy(*order, "label").limit(max_rows)
    text = F.coalesce("text", F.lit("")).alias("text")
    found = docs.select("doc_id", text).where(F.length("text") <= max_chars).join(F.broadcast(chosen), "doc_id")
    rows = found.orderBy(*order, "text").limit(max_rows).select("text", F.col("label").cast("int")).collect()
    return train([r.text for r in rows], [r.label for r in rows])


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds `score`, the probability of label 1, to documents with a `text`.

    Only the text is read. Null and empty texts score alike. All rows and other columns stay; a
    column named `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # half a megabyte, whatever the corpus

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(text or "", shared.value) for text in texts], dtype="float64")

    return docs.withColumn("score", scores("text"))

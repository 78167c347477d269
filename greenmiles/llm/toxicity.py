"""Toxicity by compression distance.

The words that labelled texts show to be typical of toxic ones make up a
zstandard dictionary; a second one holds filler in their place.  A window of
text that the first compresses better holds such words.  The bytes saved over
all windows become a probability by a logistic curve fitted to labelled texts.
Toxic texts made only of words that are common in ordinary texts too score low.

Before compression each word becomes a code of eight bytes, so that matches
cover whole words: endings that many words share save nothing.  Both
dictionaries hold the common words at the same place, so a window without a
telling word has the same length under both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

WINDOW_WORDS = 24
COMMON_WORDS = 256
#: A telling word is this many times as frequent in toxic texts.
TELLING_ODDS = 12.0
#: Evidence for that, as a log-likelihood ratio, that chance hardly reaches in a large vocabulary.
EVIDENCE = 9.0
_CODES_KEPT = 500_000
#: Both dictionaries end with these bytes and each window starts with them: zstandard
#: stores a window as it is if little can be saved on it, which would hide a single match.
_OPENING = b"".join(xxhash.xxh3_64_digest(f"\0opening {i}") for i in range(8))
#: zstandard looks for no match in the last bytes of what it compresses.
_CLOSING = bytes(8)
_WORD = re.compile(r"[^\W\d_]+")


class _Codes(dict):
    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CODES_KEPT:
            self.clear()
        code = self[word] = xxhash.xxh3_64_digest(word)
        return code


_codes = _Codes()


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Search trees find any place of a dictionary of any size, so lengths are free of chance misses."""
    reach = max(14, (2 * len(content)).bit_length())
    how = zstandard.ZstdCompressionParameters(
        window_log=reach, hash_log=reach, chain_log=reach, search_log=5, min_match=6, target_length=64,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=how)


@dataclass
class CompressionModel:
    """Two dictionaries and the curve that turns saved bytes into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)
    _ready: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_ready": []}

    def features(self, text: str | None) -> tuple[float, float]:
        """Bytes that the toxic dictionary saves, and saved bytes per window, both damped."""
        if not self._ready:
            self._ready.extend([_compressor(self.ordinary), _compressor(self.toxic)])
        plain, toxic = self._ready
        codes = list(map(_codes.__getitem__, _words(text)))
        windows = [_OPENING + b"".join(codes[i:i + WINDOW_WORDS]) + _CLOSING for i in range(0, len(codes), WINDOW_WORDS)]
        saved = sum(max(0, len(plain.compress(w)) - len(toxic.compress(w))) for w in windows)
        return float(np.log1p(saved)), float(np.log1p(saved / max(1, len(windows))))

    def probability(self, text: str | None) -> float:
        a, b = self.features(text)
        return float(1 / (1 + np.exp(-(self.weights[0] + self.weights[1] * a + self.weights[2] * b))))

    def score(self, text: Column | str) -> Column:
        """Column with the probability that the text is toxic; null counts as empty."""

        @F.pandas_udf(DoubleType())
        def scored(texts: pd.Series) -> pd.Series:
            return texts.map(self.probability).astype("float64")

        return scored(text)


def _curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton steps, with a light pull to zero."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    pull = np.diag([1e-3, 0.5, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + pull @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 8000) -> CompressionModel:
    """Fit a model on at most about ``rows_per_class`` labelled texts of each class.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0; other rows are ignored, of several labels for an id the
    highest counts).  The sample follows a hash of the id.  Without toxic or
    without ordinary examples every text scores 0.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return CompressionModel(b"\0" * 8, b"\0" * 8, (-30.0, 0.0, 0.0))
    share = {c: min(1.0, rows_per_class / n) for c, n in sizes.items()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    picked = known.filter(chance < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = list(set(_words(text)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([toxic] * len(words), pa.int64())], ["word", "toxic"])

    n_toxic, n_plain = sizes[1] * share[1], sizes[0] * share[0]
    counts = (
        sample.mapInArrow(distinct_words, "word string, toxic long").groupBy("word")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    )
    # Log-likelihood ratio against the word being as frequent in both classes.
    chance_toxic, both = n_toxic / (n_toxic + n_plain), F.col("t") + F.col("o")
    evidence = F.col("t") * F.log(F.col("t") / (both * chance_toxic)) + F.when(
        F.col("o") > 0, F.col("o") * F.log(F.col("o") / (both * (1 - chance_toxic)))).otherwise(0.0)
    frequent = F.col("t") / n_toxic >= TELLING_ODDS * F.col("o") / n_plain
    enough = (F.col("t") > 0) & frequent & (F.coalesce(evidence, F.lit(0.0)) >= EVIDENCE)
    telling = [r.word for r in counts.filter(enough).orderBy(F.desc("t"), "word").collect()]
    common = [r.word for r in counts.filter(~enough).orderBy(F.desc("o"), "word").limit(COMMON_WORDS).collect()]
    shared = b"".join(map(xxhash.xxh3_64_digest, common)) + _OPENING
    filler = b"".join(xxhash.xxh3_64_digest(f"\0{i}") for i in range(len(telling)))
    model = CompressionModel(filler + shared, b"".join(map(xxhash.xxh3_64_digest, telling)) + shared)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([a for a, _ in found], pa.float64()),
                 pa.array([b for _, b in found], pa.float64())], ["toxic", "a", "b"])

    seen = sample.mapInArrow(features, "toxic long, a double, b double").groupBy("toxic", "a", "b").count().collect()
    rows = np.array([(r.a, r.b, r.toxic, r["count"] / share[r.toxic]) for r in seen]).reshape(-1, 4)
    if len(set(rows[:, 2])) < 2:
        return CompressionModel(b"\0" * 8, b"\0" * 8, (-30.0, 0.0, 0.0))
    model.weights = _curve(rows[:, :2], rows[:, 2], rows[:, 3])
    return model

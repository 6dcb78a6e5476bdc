"""Toxicity by compression distance.

Text is cheap to compress with a dictionary that was trained on text like it.
Two zstandard dictionaries are trained, one on ordinary documents and one on
what is peculiar to toxic ones.  Every document is cut into short windows; each
is compressed with the ordinary dictionary alone and with the toxic one in
front of it, and the bytes saved are the window's evidence.  What a saving is
worth, and which total makes a document toxic, is calibrated on labelled
documents that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus, shared_value

ship_by_value(__name__)

# Bounds of the training sample: documents of each label, and characters of each
# document; a longer one is sampled in stretches from all over its text.
SAMPLE_DOCUMENTS = {0: 6000, 1: 2000}
SAMPLE_CHARACTERS, STRETCHES = 20_000, 20

WINDOW_BYTES = 96
ORDINARY_BYTES, TOXIC_BYTES = 8192, 1024
# Savings beyond these bounds count as the bound.
LEAST_SAVING, MOST_SAVING = -4, 8
# Pieces of words that tell toxic text: lengths, number, and standard errors
# between their shares of toxic and of ordinary documents: at least so many, and
# so many for the square root of the number of toxic documents.
PIECE_BYTES, MOST_PIECES, LEAST_ERRORS, LEAST_EFFECT = (4, 6), 700, 5.0, 0.26
TOXIC_FROM = 0.7

_WINDOWS = re.compile(rb"[\s\S]{1,%d}(?:\s|\Z)|\S{%d}" % (WINDOW_BYTES, WINDOW_BYTES))


@dataclass
class ToxicityModel:
    """Two dictionaries, the evidence of each saving, and the calibration of a document's total."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    slope: float
    offset: float

    def scorer(self) -> Callable[[str | None], float]:
        """Function from a text to its probability of being toxic."""
        savings = saving_counter(self.ordinary, self.toxic)

        def score(text: str | None) -> float:
            return float(1 / (1 + np.exp(-(self.slope * _total(savings(text), self.evidence) + self.offset))))

        return score


def saving_counter(ordinary: bytes, toxic: bytes) -> Callable[[str | None], np.ndarray]:
    """Function that counts the windows of a text by the bytes that ``toxic`` saves."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        3,
        source_size=WINDOW_BYTES,
        dict_size=len(ordinary) + len(toxic),
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )

    def compressor(content: bytes) -> Callable[[bytes], bytes]:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=known).compress

    plain, both = compressor(ordinary), compressor(toxic + ordinary)

    def count(text: str | None) -> np.ndarray:
        found = [0] * (MOST_SAVING - LEAST_SAVING + 1)
        for match in _WINDOWS.finditer((text or "").lower().encode()):
            window = match[0]
            saved = len(plain(window)) - len(both(window))
            found[min(max(saved, LEAST_SAVING), MOST_SAVING) - LEAST_SAVING] += 1
        return np.array(found, float)

    return count


def _total(counts: np.ndarray, evidence: np.ndarray) -> float:
    """Evidence of all windows of a document, in units of its expected spread."""
    return float(counts @ evidence / np.sqrt(max(1.0, counts.sum())))


def _words(text: str) -> list[bytes]:
    return [b" " + w + b" " for w in text.lower().encode().split()]


def _pieces(word: bytes) -> Iterator[tuple[int, bytes]]:
    return ((i, word[i : i + n]) for n in PIECE_BYTES for i in range(len(word) - n + 1))


def _peculiar(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Stretches of words in ``toxic`` that are far more common there than in ``ordinary``."""
    seen: list[Counter[bytes]] = []
    for texts in (toxic, ordinary):
        seen.append(Counter())
        for text in texts:
            seen[-1].update({piece for word in set(_words(text)) for _, piece in _pieces(word)})
    n, m = len(toxic), len(ordinary)

    def errors(piece: bytes) -> float:
        a, b = seen[0][piece], seen[1][piece]
        share = (a + b + 1) / (n + m + 2)
        return (a / n - b / m) / (share * (1 - share) * (1 / n + 1 / m)) ** 0.5

    ranked = sorted(((errors(p), p) for p, a in seen[0].items() if a * m >= 3 * seen[1][p] * n), reverse=True)
    telling = {piece for e, piece in ranked[:MOST_PIECES] if e >= max(LEAST_ERRORS, LEAST_EFFECT * n**0.5)}
    found = []
    for text in toxic:
        for word in _words(text):
            if places := [(i, i + len(piece)) for i, piece in _pieces(word) if piece in telling]:
                found.append(word[min(places)[0] : max(end for _, end in places)])
    return found


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on ``samples``; their most frequent ones if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        frequent = [sample for sample, _ in Counter(samples).most_common(size)]
        return b"".join(reversed(frequent))[-size:]


def fit(texts: list[str], labels: list[int], toxic_share: float) -> ToxicityModel | None:
    """Model from labelled texts; ``None`` without at least three texts of either label.

    Two thirds of the texts train the dictionaries, the others calibrate.
    ``toxic_share`` is the share of toxic documents where the model is used.
    """
    groups = {label: [t for t, x in zip(texts, labels, strict=True) if x == label] for label in (0, 1)}
    if min(map(len, groups.values())) < 3:
        return None
    train = {label: [t for i, t in enumerate(group) if i % 3] for label, group in groups.items()}
    rest = {label: group[::3] for label, group in groups.items()}
    ordinary = _dictionary([m[0] for t in train[0] for m in _WINDOWS.finditer(t.lower().encode())], ORDINARY_BYTES)
    peculiar = _peculiar(train[1], train[0])
    toxic = _dictionary(peculiar, TOXIC_BYTES) if peculiar else b" "
    savings = saving_counter(ordinary, toxic)
    counts = {label: np.array([savings(t) for t in group]) for label, group in rest.items()}
    shares = {label: c.sum(axis=0) + 2 for label, c in counts.items()}
    evidence = np.log(shares[1] / shares[1].sum()) - np.log(shares[0] / shares[0].sum())
    totals = np.array([_total(c, evidence) for label in (0, 1) for c in counts[label]])
    truth = np.repeat([0.0, 1.0], [len(counts[0]), len(counts[1])])
    slope, offset = _logistic(totals, truth)
    sampled = truth.mean()
    prior = min(max(toxic_share, 1e-6), 1 - 1e-6)
    return ToxicityModel(
        ordinary, toxic, evidence, slope, offset + np.log(prior / (1 - prior)) - np.log(sampled / (1 - sampled))
    )


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through ``(x, y)``, slightly drawn to zero."""
    rows, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 0.01 * weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1])


def _sampled(text: Column) -> Column:
    """The whole ``text``, or evenly spaced stretches of a long one."""
    size = SAMPLE_CHARACTERS // STRETCHES
    step = (F.length(text) - size) / (STRETCHES - 1)
    stretches = [F.substring(text, F.floor(step * i).cast("int") + 1, F.lit(size)) for i in range(STRETCHES)]
    return F.when(F.length(text) <= SAMPLE_CHARACTERS, text).otherwise(F.concat_ws("\n", *stretches))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit a model on a bounded sample of ``labels`` (``doc_id``, ``toxic``) and their documents.

    Rows without id or label are left out; a document with both labels is toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return None
    first = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in SAMPLE_DOCUMENTS.items()
    ]
    sample = (
        documents.where("text is not null")
        .select("doc_id", _sampled(F.col("text")).alias("text"))
        .join(F.broadcast(first[0].union(first[1])), "doc_id")
        .orderBy("doc_id", "text")
        .limit(sum(SAMPLE_DOCUMENTS.values()))
        .toPandas()
    )
    return fit(sample["text"].tolist(), sample["toxic"].tolist(), totals[1] / sum(totals.values()))


def toxicity_of(spark: SparkSession, model: ToxicityModel | None, text: str = "text") -> Column:
    """Column with the probability that the whole ``text`` is toxic; 0 without a model.

    A null text counts as an empty one, which gets what the model says of no evidence.
    """
    if model is None:
        return F.lit(0.0)
    shared = shared_value(spark, model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = shared().scorer()
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of documents that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents = read_corpus(spark, source_dir).select("doc_id", "text")
    model = train(documents, read_corpus(spark, source_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_of(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))

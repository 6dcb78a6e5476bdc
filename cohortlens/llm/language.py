"""Language identification, words first and character n-grams for the rest.

A known word adds its log frequency in each language.  An unseen word backs off
to the longest character n-grams of it that are known, and adds their mean.
The language with the greatest sum wins; its posterior is the score.

The model is counted from a bounded sample of labelled documents; prediction
reads every whole text and sees nothing but the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus, shared_value, unit_interval

ship_by_value(__name__)

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5

# Bounds of the model: labelled documents of each language that are counted (on
# average), words and n-grams that are kept.  Those most frequent in any one
# language come first, so that a rare language has its share of them.
SAMPLE_DOCUMENTS = 10_000
MODEL_WORDS = 100_000
MODEL_GRAMS = 200_000
# Unseen words whose scores a task remembers at a time.
REMEMBERED_WORDS = 200_000


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``*_scores`` for each word or n-gram."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Count a model from rows with ``doc_id``, ``text`` and ``lang``.

    Rows without a text or a language are left out.  About
    ``sample_documents`` of each language are counted, chosen by a hash of
    ``doc_id``, and all of a language that has no more.  Without any row the
    model knows no language.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    chosen = unit_interval(F.xxhash64("doc_id")) * F.col("size") < sample_documents
    sample = usable.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words: Counter[str] = Counter()
                for text in texts:
                    words.update(LETTERS.findall(text.lower()))
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter()
            for lang, word, n in batch.itertuples(index=False):
                for length in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, length):
                        found[lang, gram] += n
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "word", "n"])

    schema = "lang string, word string, n long"
    words = sample.mapInPandas(count, schema).groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    try:
        sizes = dict(sorted(words.groupBy("lang").agg(F.sum("n")).collect()))
        pieces = words.mapInPandas(grams, schema)
        return LanguageModel(list(sizes), *_frequent(words, sizes, MODEL_WORDS, 2), *_frequent(pieces, sizes, MODEL_GRAMS, 1))
    finally:
        words.unpersist()


def _frequent(counts: DataFrame, sizes: dict[str, int], most: int, least_count: int) -> tuple[list[str], np.ndarray]:
    """The ``most`` entries that are most frequent in a language, and their smoothed log frequencies by language.

    ``sizes`` has the number of words counted in each language.
    """
    if not sizes:
        return [], np.zeros((0, 0), np.float32)
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(sizes)]
    greatest = F.array_max(F.array(*[F.col(f"n{i}") / size for i, size in enumerate(sizes.values())]))
    table = counts.groupBy("word").agg(F.sum("n").alias("n"), *by_language).where(F.col("n") >= least_count)
    top = table.orderBy(greatest.desc(), "word").limit(most).toPandas()
    n = top[[f"n{i}" for i in range(len(sizes))]].to_numpy(np.float64)
    return top["word"].tolist(), np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * max(1, len(n)))).astype(np.float32)


class _Scorer(dict):
    """Row of ``scores`` for each word; unseen words are scored on first use."""

    def __init__(self, model: LanguageModel):
        super().__init__(zip(model.words, range(len(model.words)), strict=True))
        self.grams = dict(zip(model.grams, range(len(model.grams)), strict=True))
        self.gram_scores, self.known = model.gram_scores, len(model.words)
        room = np.zeros((REMEMBERED_WORDS, len(model.languages)), np.float32)
        self.scores, self.added = np.concatenate([model.word_scores, room]), []

    def __missing__(self, word: str) -> int:
        row = self.known + len(self.added)
        if row == len(self.scores):
            raise OverflowError
        self[word] = row
        self.added.append(word)
        self.scores[row] = 0
        for length in range(LONGEST_GRAM, 0, -1):
            rows = [r for g in _grams(word, length) if (r := self.grams.get(g)) is not None]
            if rows:
                self.scores[row] = self.gram_scores[rows].mean(axis=0)
                break
        return row

    def forget(self) -> None:
        for word in self.added:
            del self[word]
        self.added = []

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the words' scores; the memory of unseen words is emptied when it is full."""
        total = np.zeros(self.scores.shape[1])
        for start in range(0, len(words), REMEMBERED_WORDS // 2):
            part = words[start : start + REMEMBERED_WORDS // 2]
            try:
                rows = [self[w] for w in part]
            except OverflowError:
                self.forget()
                rows = [self[w] for w in part]
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        return total


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """Column ``struct(lang, score)`` predicted from the whole ``text``.

    A null text, one without letters or a model without languages gives
    ``und`` with score 0.  On a tie the first language in code-point order wins.
    """
    shared = shared_value(spark, model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared()
        scorer, languages = _Scorer(own), own.languages
        for texts in batches:
            found = []
            for value in texts:
                words = LETTERS.findall(value.lower()) if value and languages else []
                # Number signs such as fractions pass for letters in the pattern.
                if any(c.isalpha() for word in words for c in word):
                    sums = scorer.total(words)
                    best = int(sums.argmax())
                    found.append((languages[best], float(1 / np.exp(np.maximum(sums - sums[best], -700)).sum())))
                else:
                    found.append((UNKNOWN, 0.0))
            yield pd.DataFrame(found, columns=["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, "lang string, score double")(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    documents = read_corpus(spark, source_dir)
    model = train(documents.where(~held_out()).select("doc_id", "text", "lang"))
    return documents.select("doc_id", held_out().alias("held_out"), language_of(spark, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )

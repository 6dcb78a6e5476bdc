"""Token counts under a unigram vocabulary, computed over a trie of words.

A unigram tokenizer cuts a word into the pieces with the greatest sum of scores.
The best score of a prefix does not depend on what follows, so words that share
a prefix share its forward scores: the distinct words of a batch are walked in
order, as the paths of a trie, and only new characters are computed.  The count
at the end of each path is stored and added up by document.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus

ship_by_value(__name__)

WORD_START = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
# Distinct words whose counts a task remembers at a time.
REMEMBERED_WORDS = 400_000


def piece_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with a log probability each.

    The file lists its pieces from frequent to rare; their probabilities are
    taken to fall with the rank.  Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usable.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(usable))) or 1)
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(usable)}


class TrieCounter:
    """Number of pieces in the best segmentation of words.

    A character that is no piece becomes one token for each of its UTF-8 bytes,
    each scored below every piece.  Among equal scores the fewest pieces win.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """Terminal count of every word."""
        found, scores, longest = {}, self.scores, self.longest
        before, best, pieces = "", [0.0], [0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                top, fewest = best[end - 1] + size * self.byte_score, pieces[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or (score == top and pieces[start] < fewest):
                            top, fewest = score, pieces[start] + 1
                best.append(top)
                pieces.append(fewest)
            found[word], before = pieces[-1], word
        return found


def _pretokens(text: str | None) -> list[str]:
    return [WORD_START + word for word in text.split()] if text else []


def token_count(spark: SparkSession, scores: dict[str, float], text: str = "text") -> Column:
    """Column with the number of tokens of the whole ``text``; 0 if it is null or has no word."""
    shared = spark.sparkContext.broadcast(scores)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter, known = TrieCounter(shared.value), {}
        for texts in batches:
            new = {word for value in texts for word in _pretokens(value) if word not in known}
            if len(known) + len(new) > REMEMBERED_WORDS:
                known = {}
                new = {word for value in texts for word in _pretokens(value)}
            known.update(counter.count(new))
            totals = [sum(map(known.__getitem__, _pretokens(value))) for value in texts]
            yield pd.Series(totals, dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(F.col(text))


def document_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document.

    ``vocabulary`` is the path of a SentencePiece model; by default the 32,000
    pieces in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR")
    if not (vocabulary or folder):
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    scores = piece_scores(vocabulary or os.path.join(folder, VOCABULARY_FILE))
    return read_corpus(spark, source_dir).select("doc_id", token_count(spark, scores).alias("n_tokens"))

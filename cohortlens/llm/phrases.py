"""Phrases whose words stand together more often than chance would have it.

Phrases are counted in suffix trees cut off at three words.  A first pass counts
words.  Their counts tell how many suffixes start with each word, so first words
are gathered into groups that fit a memory budget before any suffix is moved; a
word with more suffixes than that is opened, and its suffixes are spread by the
words that follow.  Each group then builds its subtree by itself, from its sorted
suffixes: the leaves are distinct suffixes, and the count of a phrase is the total
of the leaves below it.

A phrase that is frequent has frequent words only.  A bit table of fixed size
recognizes nearly all rare words, and suffixes end before them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus
from cohortlens.session import materialize

ship_by_value(__name__)

LEAST_COUNT = 10
TOP_PHRASES = 2000
# A phrase goes if a longer one covers this share of its occurrences, in percent.
COVERED = 50
NO_LANGUAGE = "und"

# A-Z in lower case; signs that end a piece become a byte that no UTF-8 text holds.
PIECE_END = b"\xff"
SIGNS = bytes(0xFF if chr(i) in ".,;:!?\n\v\f\r" else i for i in range(256)).lower()

# Distinct words that a task holds, and words it cuts into suffixes at a time.
HELD_WORDS = 200_000
SLICE_WORDS = 250_000
GROUP_SUFFIXES = 2_000_000
SIEVE_BITS = 24
FIRST_WORD_BITS = 16
HASH_SEED = 42


def spaced_pieces(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text in lower case, with ``PIECE_END`` between its pieces."""
    return text.translate(SIGNS).replace(PIECE_END, b" \xff ").split() if text else []


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, phrase, n)``: occurrences of every single word, by language."""

    def table(counts: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(PIECE_END, None)
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, dict[bytes, int]] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                mine = counts.setdefault(lang, {})
                held -= len(mine)
                for word in spaced_pieces(text.as_py()):
                    mine[word] = mine.get(word, 0) + 1
                held += len(mine)
                if held > HELD_WORDS:
                    yield from table(counts)
                    counts, held = {}, 0
        yield from table(counts)

    return _texts(docs).mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_word_sieve(frequent: DataFrame) -> np.ndarray:
    """Bit table with the hash of every frequent word; at most 2 ** SIEVE_BITS bits."""
    bit = F.xxhash64("lang", "phrase").bitwiseAND(F.lit((1 << SIEVE_BITS) - 1))
    filled = frequent.select(F.shiftright(bit, 3).alias("byte"), bit.bitwiseAND(F.lit(7)).cast("int").alias("bit"))
    rows = filled.groupBy("byte").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("bits")).toPandas()
    table = np.zeros(1 << SIEVE_BITS - 3, np.uint8)
    table[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return table


def suffix_groups(frequent: DataFrame, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups for the suffixes of each hash range of first words.

    Neighbouring ranges share a group while their suffixes fit the budget; a
    range with more than that is opened and has groups of its own.
    """
    range_of = F.shiftrightunsigned(F.xxhash64("lang", "phrase"), 64 - FIRST_WORD_BITS).cast("int")
    sizes = dict(frequent.groupBy(range_of.alias("range")).agg(F.sum("n")).collect())
    first, parts = np.zeros(1 << FIRST_WORD_BITS, np.int64), np.ones(1 << FIRST_WORD_BITS, np.int64)
    group, filled = 1, 0
    for i in range(len(first)):
        size = sizes.get(i, 0)
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        first[i], filled = group, filled + size
        if size > budget:
            parts[i] = -(-size // budget)
            group, filled = group + int(parts[i]), 0
    return first, parts


class _Numbers(dict):
    """Number of every word of one language that may be frequent; 0 for the others."""

    def __init__(self, lang: str, words: _Words):
        super().__init__({PIECE_END: 0})
        self.lang, self.seed, self.words = lang, xxhash.xxh64_intdigest(lang.encode(), HASH_SEED), words

    def __missing__(self, word: bytes) -> int:
        digest = xxhash.xxh64_intdigest(word, self.seed)
        bit = digest & (1 << SIEVE_BITS) - 1
        number = self.words.add(self.lang, word, digest) if self.words.sieve[bit >> 3] >> (bit & 7) & 1 else 0
        self[word] = number
        return number


class _Words:
    """Words of all languages that a task holds; number 0 stands for a break."""

    def __init__(self, sieve: np.ndarray):
        self.sieve = sieve
        self.clear()

    def clear(self) -> None:
        self.by_language: dict[str, _Numbers] = {}
        self.langs, self.words, self.digests = [""], [b""], [0]

    def add(self, lang: str, word: bytes, digest: int) -> int:
        self.langs.append(lang)
        self.words.append(word)
        self.digests.append(digest)
        return len(self.words) - 1

    def numbers(self, lang: str, text: bytes | None) -> np.ndarray:
        """Word numbers of a text, and a break at its end."""
        known = self.by_language.get(lang)
        if known is None:
            known = self.by_language[lang] = _Numbers(lang, self)
        return np.array([*map(known.__getitem__, spaced_pieces(text)), 0], np.int64)


def suffixes(docs: DataFrame, sieve: np.ndarray, first: np.ndarray, parts: np.ndarray) -> DataFrame:
    """``(tree, lang, pair, third, n)``: distinct suffixes of two or three words with their group.

    Groups that hold only a part of the suffixes of their first words have negative numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast((sieve, first, parts))

    def table(words: _Words, texts: list[np.ndarray]) -> pa.RecordBatch:
        _, first, parts = shared.value
        run, width = np.concatenate([*texts, [0, 0]]), len(words.words)
        a, b, c = run[:-2], run[1:-1], run[2:]
        starts = (a > 0) & (b > 0)
        pairs, place = np.unique(a[starts] * width + b[starts], return_inverse=True)
        keys, counts = np.unique(place * width + c[starts], return_counts=True)
        a, b, c = pairs[keys // width] // width, pairs[keys // width] % width, keys % width
        digests, spelled = np.array(words.digests, np.uint64), pa.array(words.words, pa.binary()).cast(pa.string())
        bucket = (digests[a] >> np.uint64(64 - FIRST_WORD_BITS)).astype(np.int64)
        spread = ((digests[b] * np.uint64(0x9E3779B97F4A7C15) + digests[c]) >> np.uint64(1)).astype(np.int64) % parts[bucket]
        tree = np.where(parts[bucket] > 1, -(first[bucket] + spread), first[bucket])
        columns = [
            pa.array(tree),
            pa.array(words.langs, pa.string()).take(pa.array(a)),
            pc.binary_join_element_wise(spelled.take(pa.array(a)), spelled.take(pa.array(b)), " "),
            spelled.take(pa.array(c)),
            pa.array(counts.astype(np.int64)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["tree", "lang", "pair", "third", "n"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, texts, size = _Words(shared.value[0]), [], 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                texts.append(words.numbers(lang, text.as_py()))
                size += len(texts[-1])
                if size > SLICE_WORDS:
                    yield table(words, texts)
                    texts, size = [], 0
                    if sum(map(len, words.by_language.values())) > HELD_WORDS:
                        words.clear()
        if texts:
            yield table(words, texts)

    return _texts(docs).mapInArrow(cut, "tree long, lang string, pair string, third string, n long")


def subtree_counts(suffixes: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, n)`` for phrases of two and three words that occur ``least`` times or more.

    A task reads the suffixes of its groups in order, so the leaves below a
    phrase are neighbours.  Only phrases cut by the end of a batch, or
    in a group that holds a part of their suffixes, are added up afterwards.
    """

    def ends(*columns: pa.Array) -> np.ndarray:
        """Whether each row is the last of a run of equal values."""
        last = np.zeros(len(columns[0]), bool)
        for column in columns:
            last[:-1] |= np.array(pc.not_equal(column[1:], column[:-1]))
        last[-1] = True
        return last

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, lang, pair, third = (batch.column(k) for k in ("tree", "lang", "pair", "third"))
            reached, parted = np.cumsum(np.array(batch.column("n"))), np.array(tree) < 0
            of_pair = ends(lang, pair, tree)
            for last, words, partial in (
                (of_pair, pair, parted),
                (of_pair | ends(third), pc.binary_join_element_wise(pair, third, " "), np.zeros(len(parted), bool)),
            ):
                at = np.flatnonzero(last)
                counts = np.diff(reached[at], prepend=0)
                keep = (counts >= least) | partial[at]
                keep[[0, -1]] = True
                if words is not pair:  # suffixes that end after two words are no phrases of three
                    keep &= np.array(pc.not_equal(third, ""))[at]
                rows = pa.array(at[keep])
                yield pa.RecordBatch.from_arrays([lang.take(rows), words.take(rows), pa.array(counts[keep])], ["lang", "phrase", "n"])

    grouped = suffixes.repartition("tree").sortWithinPartitions("tree", "lang", "pair", "third")
    counted = grouped.mapInArrow(total, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)``: each phrase at the cut in two where it scores least.

    The score compares the phrase with what its parts would do by chance:
    ``floor(1000000 * a * a / (l * r))``, in whole numbers of up to 38 digits.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    part = [F.array_join(F.slice("words", 1, F.col("k")), " "), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")]
    cuts = cuts.select("lang", "phrase", "a", "k", part[0].alias("left"), part[1].alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(1000000 as decimal(38,0)) * cast(a as decimal(38,0)) * a div (cast(l as decimal(38,0)) * r)")
    cut = F.struct(score.alias("score"), "k", "a", "l", "r")
    return cuts.groupBy("lang", "phrase").agg(F.min(cut).alias("cut")).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    Phrases have two or three words and don't cross punctuation or line ends.
    ``a`` counts the phrase, ``l`` and ``r`` its parts and ``n`` all words of the
    language.  Pairs that stand mostly within one frequent phrase of three words
    are left out.  Documents without a language form one of their own, ``und``;
    null texts have no words, and repeated documents count each time.
    """
    words = materialize(word_counts(docs))
    frequent = words.where(F.col("n") >= least)
    cut = suffixes(docs, frequent_word_sieve(frequent), *suffix_groups(frequent, budget))
    phrases = materialize(subtree_counts(cut, least))
    triple = F.size(F.split("phrase", " ")) == 3
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    covering = phrases.where(triple).select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= COVERED * F.col("n"), F.lit(False))
    kept = phrases.join(covering, ["lang", "phrase"], "left").where(~covered).drop("longer")
    found = scored(kept, frequent.unionByName(phrases.where(~triple)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_corpus(spark, source_dir))

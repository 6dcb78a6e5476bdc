"""Documents that contain benchmark passages, words substituted or not.

A spaced seed is a fixed mask over consecutive words that hashes some positions
and ignores the others, so a substituted word at an ignored position does no
harm.  Every position of every benchmark item and of every document is hashed
under each mask; where hashes agree, the words around the hit are compared one
by one and the passage counts if enough of them are equal.  Words are compared by
their 64-bit hashes.

The corpus is read once per block of benchmark seeds, without a shuffle of its
text: positions are enumerated in place, the seeds of one block are broadcast
(their number is bounded), and a hit is verified where it is found.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.text import ascii_lower, read_corpus
from cohortlens.session import materialize

# 1: the word must agree, 0: it is ignored.  However the words that LEAST_EQUAL
# lets differ are spread over an item of 12 to 20 words, one mask avoids them all.
MASKS = ("1110111", "11010001011", "101101011")
SPAN, MASKED_FROM = min(map(len, MASKS)), 12
# Words that are compared around a hit, and the share that must be equal.
OVERLAP_WORDS = 20
LEAST_EQUAL = 0.8
# Benchmark seeds that are broadcast at a time (about 400 bytes each).
SEEDS_PER_BLOCK = 100_000
# Places in one stretch of a text, and the words kept before them.
STRETCH, LEAD = 32, OVERLAP_WORDS - SPAN

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def short_masks(n: int) -> list[str]:
    """Masks for items of ``n`` words, fewer than ``MASKED_FROM``.

    The words are cut into one block more than LEAST_EQUAL lets differ, so one
    block always agrees; each mask looks at one.
    """
    blocks = int(n * (1 - LEAST_EQUAL) + 1e-9) + 1
    edges = [n * i // blocks for i in range(blocks + 1)]
    return ["0" * a + "1" * (b - a) + "0" * (n - b) for a, b in zip(edges, edges[1:], strict=False)]


def plain_words(text: Column) -> Column:
    """Words of ``text`` in lower case: ASCII letters and digits, and all non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def _hashed(text: Column) -> Column:
    return F.transform(plain_words(text), lambda word: F.xxhash64(word))


def _stretches(rows: DataFrame, *kept: str, shortest: int) -> DataFrame:
    """Cut ``hashes`` into stretches of ``STRETCH`` places, each with the words around them.

    A place has at least ``shortest`` words from it to the end of the text.

    A stretch is small, so the places exploded from it stay small rows however
    long the text is.  ``around`` starts ``LEAD`` words before place ``first``
    and is null outside the text.
    """
    starts = F.explode(F.sequence(F.lit(0), F.size("hashes") - shortest, F.lit(STRETCH))).alias("first")
    begin = F.col("first") - LEAD
    around = F.transform(
        F.sequence(F.lit(0), F.lit(LEAD + STRETCH + OVERLAP_WORDS - 1)), lambda j: F.get("hashes", begin + j)
    )
    cut = rows.where(F.size("hashes") >= shortest).select(*kept, F.size("hashes").alias("n"), "hashes", starts)
    return cut.select(*kept, "n", "first", around.alias("around"))


def _seeds(
    rows: DataFrame, *kept: str, masks: Sequence[str] = MASKS, sieve: Callable[[Column], Column] | None = None
) -> DataFrame:
    """One row ``(seed, at, n, first, around, *kept)`` for each mask and place of rows with ``hashes``.

    A mask that sticks out of the text gives no seed.
    ``sieve`` says which seeds are wanted at all.
    """
    shortest = min(map(len, masks))
    last = F.least(F.lit(STRETCH - 1), F.col("n") - shortest - F.col("first"))
    placed = _stretches(rows, *kept, shortest=shortest).select("*", F.explode(F.sequence(F.lit(0), last)).alias("step"))
    at = F.col("first") + F.col("step")
    seeds = [
        F.when(
            at + len(mask) <= F.col("n"),
            F.xxhash64(F.lit(mask), *[F.get("around", F.col("step") + LEAD + j) for j, used in enumerate(mask) if used == "1"]),
        )
        for mask in masks
    ]
    if sieve:
        placed = placed.where(reduce(Column.__or__, map(sieve, seeds)))
    columns = [*kept, "n", "first", "around", at.alias("at")]
    return placed.select(*columns, F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _sieve(seeds: DataFrame, count: int) -> Callable[[Column], Column]:
    """Test that all of ``seeds`` pass and few others: one bit for each hash value, 16 bits for each seed."""
    words = 1 << max(4, (count // 4).bit_length())
    slot, bit = F.shiftrightunsigned("seed", 6) % words, F.expr("shiftleft(1L, cast(seed & 63 as int))")
    table = dict(seeds.groupBy(slot.alias("slot")).agg(F.bit_or(bit)).collect())
    # A foldable expression, so that every task holds one array of ``words`` longs.
    bits = F.from_json(F.lit(json.dumps([table.get(i, 0) for i in range(words)])), "array<bigint>")
    return lambda seed: F.getbit(F.get(bits, (F.shiftrightunsigned(seed, 6) % words).cast("int")), seed.bitwiseAND(F.lit(63)).cast("int")) == 1


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents, as ``(doc_id, item_id, first_word, last_word, equal_share)``.

    One row per document and item: the words of the document that the verified
    overlaps span (counted from 0) and the greatest share of equal words in
    one overlap.  Texts that are null or have no words match nothing.
    Repeated rows are reported once.
    """
    items = benchmark.where("text is not null").select("item_id", _hashed(F.col("text")).alias("hashes")).distinct()
    lead = F.col("at") - F.greatest(F.lit(0), F.least(F.col("at") - (OVERLAP_WORDS - SPAN) // 2, F.col("n") - OVERLAP_WORDS))
    begin = F.col("at") - F.col("first") + LEAD - F.col("lead")
    short = items.where(F.size("hashes").between(1, MASKED_FROM - 1)).select(F.size("hashes")).distinct()
    own = {n: short_masks(n) for n in sorted(r[0] for r in short.collect())}
    by_length = [_seeds(items.where(F.size("hashes") == n), "item_id", masks=masks) for n, masks in own.items()]
    seeds = (
        reduce(DataFrame.union, by_length, _seeds(items.where(F.size("hashes") >= MASKED_FROM), "item_id"))
        .withColumn("lead", lead)
        .select("seed", "item_id", "lead", F.slice("around", begin + 1, F.least(F.lit(OVERLAP_WORDS), F.col("n"))).alias("passage"))
        .distinct()
    )
    seeds = materialize(seeds)
    count = seeds.count()
    blocks = max(1, -(-count // SEEDS_PER_BLOCK))
    texts = documents.where("text is not null").select("doc_id", _hashed(F.col("text")).alias("hashes"))
    equal = F.aggregate(
        F.transform("passage", lambda word, i: F.when(F.get("around", begin + i) == word, 1).otherwise(0)),
        F.lit(0),
        lambda total, x: total + x,
    )
    found = []
    for block in range(blocks):
        part = seeds.where(F.pmod(F.xxhash64("seed", "item_id"), F.lit(blocks)) == block)
        found.append(
            _seeds(texts, "doc_id", masks=[*MASKS, *chain(*own.values())], sieve=_sieve(part, count // blocks))
            .join(F.broadcast(part), "seed")
            .select(
                "doc_id",
                "item_id",
                F.greatest(F.lit(0), F.col("at") - F.col("lead")).alias("first_word"),
                (F.least(F.col("at") - F.col("lead") + F.size("passage"), F.col("n")) - 1).alias("last_word"),
                (equal / F.size("passage")).alias("equal_share"),
            )
            .where(F.col("equal_share") >= LEAST_EQUAL)
        )
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "item_id")
        .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("equal_share").alias("equal_share"))
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the place."""
    return find_passages(read_corpus(spark, source_dir), read_corpus(spark, source_dir, "benchmark"))

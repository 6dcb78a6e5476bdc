"""License notices in documents, by an exact set-similarity join.

A text block carries a license if it contains at least ``LEAST_SHARE`` of the
distinct words of one of the license's notices.  Blocks are the lines and, as a
notice may be wrapped, stretches of about the notice's length across lines.  The
join that finds all such blocks looks at few words: with words ordered from rare
to frequent in the corpus, a block that reaches the share must contain one of
the first words of the notice (the prefix).  In a line, the number of notice
words and how many of them can still follow the shared one rule out most of the
rest before the share itself is computed; a stretch is only cut out around a
prefix word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import SEPARATORS, plain_words
from cohortlens.llm.text import ascii_lower, read_corpus

# Phrases whose words must stand next to each other, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Customary notices of licenses, one (label, wording) each.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
LEAST_SHARE = 0.9
# Words on either side of a prefix word that are searched, as a multiple of the
# notice's length: more than 1, as comment marks such as "rem" are words too.
REACH = 1.25
# Where the next word of a notice may stand: marks at a line's start come between.
NEAR_WORDS = 3


def rarest_first(documents: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` ordered by the number of documents that contain each word, then by the word."""
    within = F.array_intersect(F.array(*map(F.lit, vocabulary)), plain_words(F.col("text")))
    counts = dict(documents.select(F.explode(within).alias("word")).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def notice_blocks(documents: DataFrame, notices: list[tuple[str, str]], least_share: float = LEAST_SHARE) -> DataFrame:
    """Notices of which a stretch of words has ``least_share``, in order, as ``(doc_id, label, share)``.

    Every stretch of every text is considered, across line ends.  A null text has none.
    """
    order = rarest_first(documents, sorted({w for _, text in notices for w in text.split()}))
    index = []
    for label, text in notices:
        words = sorted(set(text.split()), key=order.index)
        need, reach = math.ceil(least_share * len(words) - 1e-9), math.ceil(REACH * len(text.split()))
        index += [(w, label, text.split(), need, reach) for w in words[: len(words) - need + 1]]
    prefixes = F.broadcast(
        documents.sparkSession.createDataFrame(
            index, "word string, label string, words array<string>, need int, reach int"
        )
    )
    # A text without any prefix word cannot match: most end here.
    first_words = sorted({entry[0] for entry in index})
    edge = SEPARATORS.removesuffix("+")
    any_prefix = f"(?:^|{edge})(?:{'|'.join(first_words)})(?:{edge}|$)"
    texts = documents.select("doc_id", ascii_lower(F.col("text")).alias("lowered")).where(F.col("lowered").rlike(any_prefix))

    farthest = max((entry[-1] for entry in index), default=0)

    def around(at: Column) -> Column:
        """The prefix word at place ``at``, and the words near it from ``place`` words before."""
        before = F.least(at, F.lit(farthest))
        near = F.slice("all_words", at - before + 1, before + farthest + 1)
        return F.struct(F.get("all_words", at).alias("word"), before.alias("place"), near.alias("near"))

    places = F.filter(F.sequence(F.lit(0), F.size("all_words")), lambda at: F.get("all_words", at).isin(first_words))
    start = F.greatest(F.lit(0), F.col("place") - F.col("reach"))
    blocks = (
        texts.select("doc_id", plain_words(F.col("lowered")).alias("all_words"))
        .select("doc_id", F.inline(F.transform(places, around)))
        .join(prefixes, "word")
        .select("doc_id", "label", "words", "need", F.slice("near", start + 1, F.col("place") - start + F.col("reach") + 1).alias("block"))
    )
    shared = F.size(F.array_intersect("words", "block"))
    found = blocks.where(shared >= F.col("need")).where(_in_order("words", "block") >= 1 - 2 * (1 - least_share) - 1e-9)
    return found.select("doc_id", "label", (shared / F.size(F.array_distinct("words"))).alias("share")).distinct()


def _in_order(words: str, block: str) -> Column:
    """Share of neighbours in ``words`` that follow one another in ``block``, with up to two words between them.

    A missing word parts two pairs of neighbours.
    """

    def follows(i: Column) -> Column:
        after = F.get(words, i + 1)
        return F.exists(
            F.sequence(F.lit(0), F.size(block) - 1),
            lambda at: (F.get(block, at) == F.get(words, i)) & F.array_contains(F.slice(block, at + 2, NEAR_WORDS), after),
        )

    pairs = F.size(words) - 1
    return F.size(F.filter(F.sequence(F.lit(0), pairs - 1), follows)) / pairs


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Places in the array ``words`` where the words of ``phrase`` follow one another."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for j, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + j) == part)
        return F.coalesce(found, F.lit(False))

    return F.filter(F.sequence(F.lit(0), F.size(words)), here)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of every document, from phrases and from notices.

    ``score`` is the greatest share of a notice that one stretch of words
    contains, 1 if a phrase stands in the text, and 0 without any label.
    """
    documents = read_corpus(spark, source_dir).select("doc_id", "text")
    lowered = ascii_lower(F.coalesce("text", F.lit("")))
    empty = F.array().cast("array<int>")
    texts = documents.select("doc_id", lowered.alias("lowered"), plain_words(F.coalesce("text", F.lit(""))).alias("words"))
    starts = {
        label: F.when(F.col("lowered").contains("license"), _phrase_starts(F.col("words"), phrase)).otherwise(empty)
        for phrase, label in PHRASES.items()
    }
    places = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), *[c.alias(label) for label, c in starts.items()])
    every = F.concat(*PHRASES.values())
    base = places.select(
        "doc_id",
        "n_words",
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        F.array_compact(F.array(*[F.when(F.size(x) > 0, F.lit(x)) for x in sorted(PHRASES.values())])).alias("base"),
    )
    found = (
        notice_blocks(documents, NOTICES)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    )
    labels = F.array_sort(F.array_union("base", F.coalesce("noticed", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0)))
    return base.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.concat_ws(",", "base").alias("base_labels"),
        F.concat_ws(",", labels).alias("labels"),
        score.alias("score"),
    )

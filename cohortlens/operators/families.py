"""Spellings of one name, gathered under the most popular of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import SIMILARITY_CUTOFF
from cohortlens.operators.ranking import dense_rank_desc
from cohortlens.operators.similarity import HIGH_CUTOFF, search_blocks, similarity_join
from cohortlens.session import materialize

# Names among which heads are looked for at a time: so many, or this share of those left if it is more.
_BLOCK_ROWS = 10_000
_BLOCK_SHARE = 32


def _joined_names(matches: DataFrame) -> DataFrame:
    """``(name)`` of all names that join a head, from ``(name, head)`` with each name's more popular look-alikes.

    A name is a head once none of its look-alikes can be one.  All names that
    can be decided are decided at once, so the number of passes is that of
    names in the longest chain in which each waits for the next, not the
    number of names.
    """
    open_pairs = materialize(matches.select("name", "head"))
    joined = open_pairs.select("name").limit(0)
    while not open_pairs.isEmpty():
        waiting = open_pairs.select(F.col("name").alias("head"))
        settled = open_pairs.join(waiting, "head", "left_anti").select("name").distinct()
        settled = materialize(settled)
        joined = joined.union(settled)
        left = open_pairs.join(settled, "name", "left_anti").join(settled.toDF("head"), "head", "left_anti")
        open_pairs = materialize(left.select("name", "head"))
    return joined


def _place() -> Column:
    """The order in which names are taken: by births, equal ones by name."""
    return F.struct((-F.col("overall_count")).alias("births"), "name").alias("place")


def _earlier(matches: DataFrame, totals: DataFrame) -> DataFrame:
    """``(name, head, score, head_place)`` of the matches whose candidate is taken before the name."""
    own = totals.select("name", _place())
    ranked = matches.join(own, "name").join(own.toDF("candidate", "head_place"), "candidate")
    return ranked.where("head_place < place").select("name", F.col("candidate").alias("head"), "score", "head_place")


def head_matches(totals: DataFrame, cutoff: float = SIMILARITY_CUTOFF, block_rows: int = _BLOCK_ROWS) -> DataFrame:
    """``(name, candidate, score)`` of all names with the heads that they resemble, for :func:`spelling_families`.

    Heads are few, but matches grow with the square of the names.  So the most
    popular names are compared with each other first, names that resemble one
    of their heads are left out, and the next most popular ones follow.
    """
    totals = materialize(totals.where(F.char_length("name") > 0).select("name", "overall_count"))
    if cutoff >= HIGH_CUTOFF:
        return similarity_join(totals, cutoff)
    left, heads = totals, totals.select("name").limit(0)
    while rows := left.count():
        block = materialize(left.orderBy(F.desc("overall_count"), "name").limit(max(block_rows, rows // _BLOCK_SHARE)))
        names = block.select("name")
        found = names.join(_joined_names(_earlier(search_blocks(names, names, cutoff), block)), "name", "left_anti")
        found = materialize(found)
        heads = heads.union(found)
        later = materialize(left.join(names, "name", "left_anti"))
        alike = search_blocks(later.select("name"), found, cutoff, 1).select("name").distinct()
        left = materialize(later.join(alike, "name", "left_anti"))
    return search_blocks(totals.select("name"), materialize(heads), cutoff)


def spelling_families(totals: DataFrame, matches: DataFrame) -> DataFrame:
    """Names with the head of their family and the family's births and rank.

    ``totals`` is ``(name, overall_count)`` and ``matches`` is ``(name,
    candidate, score)``.  Names are taken by births, equal ones by name.  One
    that resembles no earlier head becomes a head; any other joins the earlier
    head that it resembles most, of equal ones the earliest.  Matches whose
    candidate is no head may be missing (see :func:`head_matches`).
    """
    totals = materialize(totals)
    earlier = materialize(_earlier(matches, totals))
    joined = materialize(_joined_names(earlier))
    order = Window.partitionBy("name").orderBy(F.desc("score"), "head_place")
    heads = (
        earlier.join(joined, "name", "left_semi")
        .join(joined.toDF("head"), "head", "left_anti")
        .withColumn("choice", F.row_number().over(order))
        .where("choice = 1")
        .select("name", "head", "score")
    )
    members = materialize(
        totals.join(heads, "name", "left").select(
            "name", F.coalesce("head", "name").alias("head"), F.coalesce("score", F.lit(1.0)).alias("score"), F.col("overall_count").alias("births")
        )
    )
    families = members.groupBy("head").agg(F.sum("births").alias("family_births"))
    return members.join(dense_rank_desc(families, "family_births", "family_rank"), "head").select(
        "name", "head", "score", "births", "family_births", F.col("family_rank").cast("bigint").alias("family_rank")
    )

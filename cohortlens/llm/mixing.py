"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A document whose source is to appear
``r`` times is taken ``floor(r)`` times for certain; the fraction left over is
its inclusion probability for one more copy.  Those extra copies are an order
sample: each document draws random odds, divides them by its inclusion odds,
and the documents with the smallest quotients are taken until the source's
words are used up.  Unlike independent draws this fixes the size of the sample,
so a source misses its target by half a document at most.

The running total that ends the sample would need a source in one task.  The
quotients are therefore cut into narrow bands, by the random number behind them,
as it orders a source's documents in the same way; totals per band are summed first
and only rows of the same band are ordered, so a source that holds most of the
corpus is spread over as many tasks as there are bands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.text import SPACED_WORD, read_corpus, unit_interval
from cohortlens.session import materialize, small_side

ROWS_PER_BAND = 4096
MAX_BANDS = 65536
MAX_COPIES = 3.0
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, ceiling: float = MAX_COPIES) -> DataFrame:
    """Words wanted from each source, as ``(source, source_size, target)``.

    ``sizes`` has ``(source, source_size)``, one row per source.  Sources in
    code-point order, null last, weigh 1, 2, 3, 1, 2, ... and share all words.
    No target exceeds ``ceiling`` times its source; what that frees is shared
    among the others by weight.

    With sources sorted by ceiling per weight, the level that would be left if
    all before a source were full is greatest at the final level.
    """
    every = Window.partitionBy()
    weighed = sizes.withColumn("weight", (F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    most = F.col("source_size") * F.lit(ceiling)
    before = every.orderBy(most / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max("level").over(every)
    return weighed.withColumn("level", rest / weights).select(
        "source", "source_size", F.least(most, F.greatest(F.lit(0.0), level * F.col("weight"))).alias("target")
    )


def pareto_copies(rows: DataFrame, stratum: str, key: str, size: str, expected: str, seed: int = 29) -> DataFrame:
    """Add ``copies``: how often each row is taken so that strata meet their expected size.

    ``expected`` is the wanted number of copies of the row (a double, not null,
    the same for all rows of a stratum), ``size`` its size (a long) and
    ``stratum`` a non-null group.  Every
    row gets the whole part of ``expected``; one more copy goes to the rows
    that come first by random odds over inclusion odds, until the stratum's
    expected size is reached.  Equal keys are ordered by size.
    """
    bands = min(MAX_BANDS, max(16, rows.count() // ROWS_PER_BAND))
    whole = F.floor(expected)
    chance = F.col(expected) - whole
    u = unit_interval(F.xxhash64(F.lit(seed), key))
    quotient = (u / (1 - u)) * (1 - chance) / chance
    place = F.when(chance > 0, quotient / (1 + quotient)).otherwise(F.lit(1.0))
    ranked = rows.withColumns(
        {"whole_": whole, "chance_": chance, "place_": place}
    ).withColumn("band_", F.least(F.floor(u * bands), F.lit(bands - 1)).cast("int"))

    candidate = F.when(F.col("chance_") > 0, F.col(size)).otherwise(0)
    totals = ranked.groupBy(stratum, "band_").agg(
        F.sum(candidate).alias("band_size"), F.max("chance_").alias("share_")
    )
    in_stratum = Window.partitionBy(stratum)
    earlier = in_stratum.orderBy("band_").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        stratum,
        "band_",
        F.coalesce(F.sum("band_size").over(earlier), F.lit(0)).alias("before_"),
        (F.sum("band_size").over(in_stratum) * F.max("share_").over(in_stratum)).alias("goal_"),
    )
    in_band = Window.partitionBy(stratum, "band_").orderBy("place_", key, size).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before_") + F.sum(candidate).over(in_band) - F.col(size) / 2
    extra = F.when((F.col("chance_") > 0) & (middle <= F.col("goal_")), 1).otherwise(0)
    return (
        ranked.join(totals, [stratum, "band_"])
        .withColumn("copies", (F.col("whole_") + extra).cast("int"))
        .drop("whole_", "chance_", "place_", "band_", "before_", "goal_")
    )


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def mix_to_targets(rows: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    A null source is a source of its own.  If all sizes are 0 every document
    is left out; an empty table gives an empty table.  Input columns with the
    names of the new ones are replaced.
    """
    rows = rows.drop("source_size", "target", "copies")
    targets = small_side(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), BROADCAST_SOURCES
    ).withColumnRenamed("source", "source_")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
    joined = joined.withColumns({"rate_": rate, "stratum_": F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))})
    return pareto_copies(joined, "stratum_", "doc_id", "size", "rate_").drop("rate_", "stratum_")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    rows = materialize(read_corpus(spark, source_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_to_targets(rows).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )

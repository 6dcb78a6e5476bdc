"""How likely a delivered count is wrong, judged by the counts around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Years to either side that tell what to expect, and their weights.  Spans lie
# within each other, so near years count in several of them.
SPANS = {1: 0.4, 3: 0.3, 8: 0.2, 20: 0.08, 1_000: 0.02}
# Weight of the mean of all counts, on which a name without other counts is judged.
PRIOR = 0.05
# Share of the doubt that stays if the release before had the same count.
CONFIRMED = 0.25
# Weight of a count that is too small against one too large: names fade, so small counts are common.
FADING = 0.5


def count_suspicion(births: DataFrame) -> DataFrame:
    """Add ``suspicion`` (0 or more) to ``(source_id, state, gender, year, name, count, old_count)``.

    A count is expected to be like those of the same name and gender in other
    states and near years of the feed, allowing for the usual size of each
    state.  ``old_count`` is the count in the release before, or null: a change
    against it adds to the doubt, and an unchanged count keeps only a part.
    All comparisons are of logarithms, so a factor weighs the same for common
    and rare names.
    """
    series = ["source_id", "name", "gender"]
    sized = births.withColumn("size", F.log1p("count"))
    usual = sized.groupBy(*series).agg(F.avg("size").alias("usual"))
    states = sized.join(usual, series).groupBy("state").agg(F.avg(F.col("size") - F.col("usual")).alias("of_state"))
    sized = sized.join(states, "state").withColumn("size", F.col("size") - F.col("of_state"))

    # One row per name, gender and year, so a window never holds more than the years.
    years = sized.groupBy(*series, "year").agg(F.sum("size").alias("sizes"), F.count(F.lit(1)).alias("n"))
    near = {span: Window.partitionBy(*series).orderBy("year").rangeBetween(-span, span) for span in SPANS}
    around = [sum(F.sum(c).over(near[span]) * weight for span, weight in SPANS.items()).alias(c) for c in ("sizes", "n")]
    years = years.select(*series, "year", *around)
    mean = sized.agg(F.avg("size").alias("mean"))

    own = sum(SPANS.values())
    others = F.greatest(F.col("n") - own, F.lit(0.0))
    expected = (F.col("sizes") - own * F.col("size") + PRIOR * F.col("mean")) / (others + PRIOR)
    gap = F.col("size") - expected
    doubt = F.greatest(gap, -FADING * gap)
    change = F.abs(F.log1p("count") - F.log1p("old_count"))
    suspicion = F.when(F.col("old_count").isNull(), doubt).when(change == 0, CONFIRMED * doubt).otherwise(doubt + change)
    return sized.join(years, [*series, "year"]).join(F.broadcast(mean)).select(*births.columns, suspicion.alias("suspicion"))

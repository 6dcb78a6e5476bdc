"""Typical courses of popularity, found by clustering yearly histories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.histories import unit_histories
from cohortlens.session import materialize

# Clusterings from different starts, of which the closest one is kept.
STARTS = 4


def popularity_shapes(yearly: DataFrame, axis: list[int], k: int = 8) -> DataFrame:
    """``(name, shape, distance)``: each name's course of popularity, one of ``k``, and how far it is from it.

    ``yearly`` is ``(name, year, births)``.  Histories are scaled to length 1,
    so only the course counts and not how common a name is.  A shape's curve
    is the mean history of its names.  Names without births are left out.
    """
    histories = materialize(unit_histories(yearly, axis).withColumn("features", array_to_vector("history")))
    if histories.isEmpty():
        return yearly.sparkSession.createDataFrame([], "name string, shape int, distance double")
    if k == 1:  # nothing to choose
        shaped = histories.withColumn("shape", F.lit(0))
    else:
        found = [KMeans(k=k, seed=start, maxIter=100, tol=1e-6, predictionCol="shape").fit(histories) for start in range(STARTS)]
        shaped = min(found, key=lambda model: model.summary.trainingCost).transform(histories)
    shaped = materialize(shaped)
    # One curve for each shape: at most k rows.
    curves = shaped.groupBy("shape").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("curve"))
    gaps = F.zip_with("history", "curve", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap))
    return shaped.join(F.broadcast(curves), "shape").select("name", F.col("shape").cast("int").alias("shape"), distance.alias("distance"))

"""Families of spellings, courses of popularity and doubtful counts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators.families import head_matches, spelling_families
from cohortlens.operators.shapes import popularity_shapes
from cohortlens.operators.suspicion import count_suspicion
from cohortlens.plans import jobs

MATCHES = "name string, candidate string, score double"
YEARLY = "name string, year int, births long"


def expected_families(totals, matches):
    """Names taken one by one, as the rule is stated."""
    scores = {(n, c): s for n, c, s in matches}
    heads, found = [], {}
    for name, births in sorted(totals, key=lambda t: (-t[1], t[0])):
        near = [(-scores[name, h], i, h) for i, h in enumerate(heads) if (name, h) in scores]
        if near:
            found[name] = (min(near)[2], -min(near)[0])
        else:
            heads.append(name)
            found[name] = (name, 1.0)
    sums = {h: sum(b for n, b in totals if found[n][0] == h) for h in heads}
    order = sorted(set(sums.values()), reverse=True)
    return {n: (*found[n], b, sums[found[n][0]], order.index(sums[found[n][0]]) + 1) for n, b in totals}


@pytest.mark.parametrize("seed", [1, 2])
def test_families_equal_taking_names_one_by_one(spark, seed):
    rng = random.Random(seed)
    totals = [(f"n{i:02d}", rng.randrange(0, 30)) for i in range(60)]
    matches = [(a, b, rng.choice([0.7, 0.8])) for a, _ in totals for b, _ in totals if a != b and rng.random() < 0.08]
    got = spelling_families(spark.createDataFrame(totals, "name string, overall_count long"), spark.createDataFrame(matches, MATCHES))
    assert {r["name"]: tuple(r)[1:] for r in got.collect()} == expected_families(totals, matches)


def test_families_of_staged_names(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    totals = [tuple(r) for r in jobs.overall_count(spark, folder).collect()]
    matches = [tuple(r) for r in jobs.similarity_join(spark, folder).collect()]
    got = jobs.spelling_families(spark, folder).collect()
    assert len(got) == len(totals)
    assert {r["name"]: tuple(r)[1:] for r in got} == expected_families(totals, matches)


def test_no_names_give_no_families_and_no_shapes(spark):
    none = spark.createDataFrame([], "name string, overall_count long")
    assert spelling_families(none, spark.createDataFrame([], MATCHES)).count() == 0
    assert head_matches(none).count() == 0
    assert popularity_shapes(spark.createDataFrame([], YEARLY), []).count() == 0


def test_shapes_tell_courses_apart(spark):
    rows = [(f"{peak}-{i}", y, (i + 1) * max(0, 5 - abs(y - peak))) for peak in (1950, 1990) for i in range(6) for y in range(1940, 2001)]
    rows += [("none", 1990, 0)]
    got = {r["name"]: r for r in popularity_shapes(spark.createDataFrame(rows, YEARLY), list(range(1940, 2001)), 2).collect()}
    assert len(got) == 12 and all(r["distance"] == pytest.approx(0, abs=1e-6) for r in got.values())
    shapes = {peak: {r["shape"] for n, r in got.items() if n.startswith(peak)} for peak in ("1950", "1990")}
    assert sorted(map(len, shapes.values())) == [1, 1] and shapes["1950"] != shapes["1990"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_shapes_of_staged_names_fit_better_than_generations(spark, data_dir, scale):
    folder = str(data_dir / scale)
    dense = jobs.dense_yearly(spark, folder).toPandas()
    table = dense.pivot(index="name", columns="year", values="count")
    table = table[table.sum(axis=1) > 0]
    histories = table.div(np.sqrt((table.astype(float) ** 2).sum(axis=1)), axis=0)
    got = jobs.popularity_shapes(spark, folder).toPandas().set_index("name").loc[histories.index]
    curves = histories.groupby(got["shape"]).mean()
    gaps = np.sqrt(((histories.to_numpy()[:, None] - curves.to_numpy()[None]) ** 2).sum(axis=2))
    own = gaps[np.arange(len(got)), curves.index.get_indexer(got["shape"])]
    assert np.allclose(own, got["distance"], atol=1e-6)
    assert (own <= gaps.min(axis=1) + 1e-9).mean() >= 0.97
    generation = jobs.peak_generation(spark, folder).toPandas().set_index("name").iloc[:, 0].fillna("").loc[histories.index]
    means = histories.groupby(generation).transform("mean")
    assert (own**2).sum() <= 0.96 * ((histories - means) ** 2).to_numpy().sum()


def found_first(rows) -> float:
    """Share of pairs of a changed and an unchanged count in which the changed one is more suspicious."""
    ranks = rows["suspicion"].rank()
    changed = rows["changed"].sum()
    return (ranks[rows["changed"]].sum() - changed * (changed + 1) / 2) / (changed * (len(rows) - changed))


@pytest.mark.parametrize("known", [True, False])
def test_counts_made_ten_times_too_large_are_suspicious(spark, data_dir, out_dir, known):
    facts = jobs.newest_release_facts(spark, str(data_dir / "sf0.1"), out_dir=out_dir)
    births = facts.groupBy("source_id", *jobs.GROUP).agg(F.sum("count").alias("right"))
    latest = births.agg(F.max("year")).first()[0]
    dice = F.pmod(F.xxhash64(*jobs.GROUP), F.lit(100))
    for changed, least in ((dice == 0, 0.98), ((dice < 5) & (F.col("year") == latest), 0.9)):
        old = F.when((F.col("year") < latest) & F.lit(known), F.col("right"))
        rows = births.withColumn("changed", changed).withColumn("count", F.col("right") * F.when(changed, 10).otherwise(1))
        rated = count_suspicion(rows.withColumn("old_count", old)).toPandas()
        assert np.isfinite(rated["suspicion"]).all() and (rated["suspicion"] >= 0).all()
        if least == 0.9:
            rated = rated[rated["year"] == latest]
        assert found_first(rated) >= least, (known, least)


def test_every_count_of_the_newest_release_is_rated(spark, data_dir, out_dir):
    folder = str(data_dir / "sf0.001")
    key = ["source_id", *jobs.GROUP]
    facts = jobs.newest_release_facts(spark, folder, out_dir=out_dir).groupBy(*key).agg(F.sum("count").alias("count"))
    rated = jobs.suspicious_counts(spark, folder)
    assert rated.columns == [*key, "count", "suspicion"]
    assert sorted(map(tuple, rated.drop("suspicion").collect())) == sorted(map(tuple, facts.collect()))

"""The filtered similarity join equals brute-force scoring of every pair."""

from __future__ import annotations

import difflib
import random
from pathlib import Path

import numpy as np
import pytest
from cohortlens.operators.aggregates import distinct_names
from cohortlens.plans.profile import stored_matches


def brute_force(names, cutoff):
    out = {}
    for query in names:
        for candidate in names:
            if candidate == query:
                continue
            score = difflib.SequenceMatcher(None, candidate, query).ratio()
            if score >= cutoff:
                out[(query, candidate)] = score
    return out


TRICKY = [
    "Anna", "Hanna", "Ann", "Anne", "Jan", "Jon", "John", "Jordan", "Ana-Maria", "Anna Maria",
    "Zoë", "Zoe", "Zoey", "aaaa", "aaab", "abab", "baba", "Ólaf", "Olaf", "O", "Oo", "Ooo",
    "Mississippi", "Missisippi", "Mary-Kate", "Marykate", "Lee", "Leé", "Xavier-Alexander-Maximilian",
    "Xavier-Alexander-Maximillian", "na", "NA", "None", "Nan", "Null",
]


def test_stored_matches_follow_the_names(spark, out_dir):
    for some in (TRICKY[:20], TRICKY, TRICKY, TRICKY[5:]):
        names = spark.createDataFrame([(n,) for n in some], "name string")
        got = [(r["name"], r["candidate"], r["score"]) for r in stored_matches(names, out_dir).collect()]
        assert sorted(got) == sorted((*pair, score) for pair, score in brute_force(some, 0.65).items())
    assert len(list(Path(f"{out_dir}/matches_0.65").iterdir())) == 2  # later runs had no new name


def best_of_all(names, cutoff, size):
    """The ``size`` closest names of each, in order, from all pairs."""
    out = {}
    for (name, candidate), score in brute_force(names, cutoff).items():
        out.setdefault(name, []).append((score, candidate))
    return {name: [(c, s) for s, c in sorted(found, reverse=True)[:size]] for name, found in out.items()}


def in_order(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["pos"]):
        out.setdefault(r["name"], []).append((r["candidate"], r["score"]))
    return out

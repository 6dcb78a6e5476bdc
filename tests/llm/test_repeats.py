"""Removal of repeated passages, compared with a search over all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from cohortlens.llm.repeats import remove_repeats

LENGTH = 24


def expected(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone, strict=True) if not g)).hexdigest()))
    return rows


@pytest.mark.parametrize("group_rows", [50_000, 2])
def test_equals_search_over_all_windows(spark, group_rows):
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choice("abcde é") for _ in range(n))

    passage, copied = noise(60), noise(200)
    texts = [None, "", "short", copied, copied, noise(500), "a" * 90, "xy" * 40]
    texts += [noise(rng.randint(0, 80)) + passage[rng.randint(0, 30) :] + noise(rng.randint(0, 80)) for _ in range(12)]
    texts += [copied[:100] + "#" + copied[100:], passage * 3]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), LENGTH, group_rows).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == expected(texts)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

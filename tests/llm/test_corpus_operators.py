"""The corpus operators on small made-up tables, compared with plain Python.

All texts, words and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import language, toxicity
from cohortlens.llm.decontamination import LEAST_EQUAL, MASKS, find_passages, short_masks
from cohortlens.llm.licenses import NOTICES, document_licenses, notice_blocks
from cohortlens.llm.mixing import mix_to_targets
from cohortlens.llm import neighbours
from cohortlens.llm.neighbours import BEAM, beam_search, build_graph, nearest
from cohortlens.llm import sharding
from cohortlens.llm.sharding import communication_matrix, shuffle_into_shards
from cohortlens.llm.simhash import fingerprint, near_duplicates
from cohortlens.llm.tokens import TrieCounter, token_count
from cohortlens.session import materialize
from corpus_pipeline import drop_benchmark_passages, keep_one_of_each_group, mix_sources

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "pra") for b in ("do", "vel", "rin", "sha", "gomp", "x")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_shards_are_exact_complete_and_stable(spark):
    rows = [(i if i % 9 else 7, f"t{i}", "mine") for i in range(1003)] + [(None, None, "mine")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shuffle_into_shards(docs, "doc_id", 16).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((a, b) for a, b, _ in rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    again = shuffle_into_shards(docs.repartition(5), "doc_id", 16).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert shuffle_into_shards(docs.limit(0), "doc_id").count() == 0


def test_communication_matrix_has_exact_sums_and_the_right_spread(spark):
    sizes, cells = [800, 0, 1500, 1220, 1800, 660, 1160, 860], [20] * 400
    table = spark.createDataFrame([(b, n) for b, n in enumerate(sizes) if n], "block int, count long")
    matrix = {r["block"]: r["counts"] for r in communication_matrix(table, 8, cells, 5).collect()}
    counts = np.array([matrix[b] for b in range(8)])
    assert counts.min() >= 0 and counts.sum(axis=1).tolist() == sizes and counts.sum(axis=0).tolist() == cells
    for size, row in zip(sizes, counts):
        share = size / sum(sizes)
        assert row.var() == pytest.approx(20 * share * (1 - share), rel=0.3)


def test_shards_of_many_blocks_are_exact_and_uniform(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 64)
    monkeypatch.setattr(sharding, "ROWS_PER_COUNT", 1)
    n = 4099  # 64 blocks and cells
    docs = spark.range(n).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").alias("row"))
    got = sorted(shuffle_into_shards(docs, "doc_id", 16).collect(), key=lambda r: (r.shard, r.slot))
    assert sorted(r.row for r in got) == list(range(n))
    places = [(r.shard, r.slot) for r in got]
    assert places == [(s, i) for s in range(16) for i in range(n // 16 + (s < n % 16))]
    again = shuffle_into_shards(docs.repartition(7), "doc_id", 16).collect()
    assert sorted(map(tuple, again), key=lambda r: r[2:]) == [tuple(r) for r in got]
    # In uniform order the place tells nothing about the row, and neighbours nothing about each other.
    order = np.array([r.row for r in got])
    assert abs(np.corrcoef(order, np.arange(n))[0, 1]) < 0.07
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.07


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    sources = ["a"] * 900 + ["b"] * 60 + [None] * 300 + ["c"] * 200
    rows = [(i, s, rng.randint(0, 50), 1.0) for i, s in enumerate(sources)]
    got = mix_to_targets(spark.createDataFrame(rows, "doc_id long, source string, size long, target double")).collect()
    assert len(got) == len(rows)
    total = sum(r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(total)
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 50
        assert mine[0].target <= 3 * mine[0].source_size and max(r.copies for r in mine) <= 3


def test_a_source_taken_whole_is_spread_over_tasks(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'only' as source", "id % 7 as size")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join small partitions again
    try:
        got = mix_to_targets(docs).select("copies", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(got) == 4000 and {r.copies for r in got} == {1}
    assert max(Counter(r.task for r in got).values()) < 2500


def test_simhash_groups_equal_search_over_all_pairs(spark):
    rng = random.Random(2)
    base = [prose(rng, 120) for _ in range(6)]
    texts = [None, "", " ", "Two words", "two WORDS"] + base
    for text in base:
        words = text.split()
        for _ in range(5):
            changed = list(words)
            changed[rng.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
    prints = [fingerprint(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            smallest[i] = min(smallest[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(smallest))


def test_documents_without_an_id_of_their_own_stay(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 120) for _ in range(5))
    leaked = " ".join(f"q{i}" for i in range(30))
    rows = [(1, a), (1, b), (None, c), (None, c), (None, d), (None, a), (2, e), (3, e), (None, leaked), (1, leaked + " end")]
    docs = spark.createDataFrame([(*row, "only") for row in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (keep_one_of_each_group, drop_benchmark_passages, mix_sources):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter([(1, a), (1, b), (None, c), (None, d), (2, e)])


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    parts = {"one": ["ka", "lo", "mi", "da"], "two": ["schre", "pfu", "ung", "lich"]}
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(["one", "two"] * 40)
    ]
    docs = spark.createDataFrame([*rows, (98, None, "one"), (99, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60 or doc_id > 90"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.language_of(spark, model).alias("p")).collect()}
    assert all(got[i].lang == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert got[98].lang == got[99].lang == "und"
    signs = spark.createDataFrame([("½ ①② 7",), ("½ ka",)], "text string")
    assert [r.p.lang == "und" for r in signs.select(language.language_of(spark, model).alias("p")).collect()] == [True, False]


def test_a_rare_language_is_learned_beside_a_common_one(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_WORDS", 60)
    monkeypatch.setattr(language, "MODEL_GRAMS", 200)
    rng = random.Random(8)
    parts = {"common": ["ka", "lo", "mi", "da"], "rare": ["schre", "pfu", "ung", "lich"]}
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(["common"] * 4000 + ["rare"] * 20)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 2 = 0"), sample_documents=40)
    assert model.languages == ["common", "rare"]
    assert sum(any(part in word for part in parts["rare"]) for word in model.words) >= 20
    unseen = docs.where("doc_id % 2 = 1 and doc_id > 3900")
    got = unseen.select("lang", language.language_of(spark, model)["lang"].alias("found")).collect()
    assert all(r.found == r.lang for r in got)


def test_passages_with_substituted_words_are_found(spark):
    rng = random.Random(4)
    item = [f"q{i}" for i in range(40)]
    changed = ["other" if i % 13 == 6 else w for i, w in enumerate(item)]
    long = " ".join(["filler"] * 5000 + item)
    texts = [None, "", prose(rng, 300), prose(rng, 50) + " " + " ".join(changed), " ".join(item).upper(), long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in find_passages(docs, items).collect()}
    assert set(got) == {3, 4, 5}
    assert (got[4].first_word, got[4].last_word, got[4].equal_share) == (0, 39, 1.0)
    assert got[5].last_word == 5039


@pytest.mark.parametrize("n", range(1, 21))
def test_a_mask_avoids_every_accepted_substitution(n):
    most = max(k for k in range(n) if (n - k) / n >= LEAST_EQUAL)
    placed = [{at + j for j, used in enumerate(m) if used == "1"} for m in (MASKS if n >= 12 else short_masks(n)) for at in range(n - len(m) + 1)]
    missed = [changed for changed in combinations(range(n), most) if not any(p.isdisjoint(changed) for p in placed)]
    assert not missed


@pytest.mark.parametrize("n, differ", [(5, 1), (7, 1), (10, 2), (15, 3)])
def test_short_items_with_substituted_words_are_found(spark, n, differ):
    item = [f"q{i}" for i in range(n)]
    changes = list(combinations(range(n), differ))
    texts = [" ".join(["before", *("other" if i in c else w for i, w in enumerate(item)), "after"]) for c in changes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = find_passages(docs, items).collect()
    assert len(got) == len(changes)
    assert {(r.first_word, r.last_word, r.equal_share) for r in got} == {(1, n, (n - differ) / n)}


def test_items_of_few_words_are_found_where_they_stand_whole(spark):
    texts = ["say who wrote it then", "who wrote them", "Who wrote it?", "it", "then a b c d e f g", "a b c d e f", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    questions = ["Who wrote it?", "a b c d e f g", "then", "?!"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.last_word, r.equal_share) for r in find_passages(docs, items).collect()}
    assert got == {(0, 0, 1, 3, 1.0), (2, 0, 0, 2, 1.0), (4, 1, 1, 7, 1.0), (0, 2, 4, 4, 1.0), (4, 2, 0, 0, 1.0)}


def test_license_labels(spark, tmp_path):
    texts = [
        "Under the MIT License. GNU General Public License, mit\nlicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        None,
        "a license to drive",
        "The code was released under the Apache License by the MIT group",
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [r for _, r in sorted((r.doc_id, r) for r in document_licenses(spark, str(tmp_path)).collect())]
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (10, 3, 2, 8, "gpl,mit")
    assert (got[1].n_base, got[1].base_labels, got[1].labels) == (0, "", "mit")
    assert (got[2].n_words, got[2].labels, got[2].score) == (0, "", 0.0)
    assert got[3].labels == ""
    assert got[4].labels == "apache"


def test_wrapped_license_notices(spark):
    marks, rows, wanted = ["", "# ", " * ", "// ", "rem "], [], set()
    for label, notice in NOTICES:
        for mark in marks:
            for width in (30, 80):
                lines = textwrap.wrap("Copyright of the authors, all years. " + notice.capitalize() + ". More text.", width - len(mark))
                wanted.add((len(rows), label))
                rows.append((len(rows), "int x;\n\n" + "\n".join(mark + line for line in lines) + "\n\nint y;"))
    apart = "\n".join(f"{word} {'other ' * 9}" for word in NOTICES[1][1].split())
    beside = " ".join(f"{word} other other" for word in NOTICES[1][1].split())
    docs = spark.createDataFrame([*rows, (1000, apart), (1001, beside), (1002, None), (1003, "")], "doc_id long, text string")
    got = {(r.doc_id, r.label) for r in notice_blocks(docs, NOTICES).collect()}
    assert got == wanted | {(1001, "bsd")}


def test_toxic_words_are_learned():
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        words = prose(rng, 150).split()
        if i % 4 == 0:
            for _ in range(8):
                words.insert(rng.randrange(150), rng.choice(["nastyword", "vileperson", "ugh-you"]))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    score = toxicity.fit(texts[:300], labels[:300], 0.25).scorer()
    found = [score(t) >= 0.7 for t in texts[300:]]
    assert np.mean([f == bool(x) for f, x in zip(found, labels[300:], strict=True)]) > 0.95
    assert 0 <= score(None) <= 1 and 0 <= score("x" * 100_000) <= 1
    assert toxicity.fit(["only one"], [1], 0.5) is None


def test_long_texts_are_sampled_all_over(spark):
    text = "".join(f"{i:09d} " for i in range(5_000))
    short, long = [r[0] for r in spark.createDataFrame([("ab",), (text,)], "text string").select(toxicity._sampled(F.col("text"))).collect()]
    stretches = long.split("\n")
    assert short == "ab" and len(stretches) == toxicity.STRETCHES and all(s in text for s in stretches)
    assert text.startswith(stretches[0]) and text.endswith(stretches[-1])


def test_token_counts_equal_the_unigram_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(6)
    pieces = {"▁", *"abcde"} | {"".join(rng.choices("▁abcde", k=rng.randint(2, 5))) for _ in range(200)}
    scores = {p: -rng.uniform(1, 12) for p in sorted(pieces)}
    plain = tokenizers.Tokenizer(tokenizers.models.Unigram([("?", -99.0), *scores.items()], unk_id=0, byte_fallback=False))
    words = ["▁" + "".join(rng.choices("abcde", k=rng.randint(1, 15))) for _ in range(300)]
    assert TrieCounter(scores).count(words) == {w: len(plain.encode(w).ids) for w in words}
    docs = spark.createDataFrame([(None,), ("",), (" ab\tab ",), ("é",)], "text string")
    got = [r[0] for r in docs.select(token_count(spark, scores)).collect()]
    assert got[:2] == [0, 0] and got[2] == 2 * len(plain.encode("▁ab").ids) and got[3] == 3


def test_every_node_of_a_graph_can_be_reached():
    rng = np.random.default_rng(3)
    for n in [*range(1, 40), 64]:
        points = np.repeat(rng.normal(size=(n, 2)), 1 + n % 2, axis=0)[:n].astype(np.float32)
        graph, entry = build_graph(points)
        assert (np.sort(beam_search(graph, points, points[:3], entry, BEAM), axis=1)[:, -n:] == np.arange(n)).all()


@pytest.mark.parametrize("shard_rows", [8192, 150])
def test_neighbours_against_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, 8))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (620, [0.0] * 8), (640, [float("nan")] * 8), (660, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = nearest(table, table.where("vec_id % 20 = 0"), 10).collect()
    found = {q: [r for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 600, 20)}
    assert len(got) == 300
    hits = 0
    for q, mine in found.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        hits += len(set(best) & {r.vec_id for r in mine})
        assert all(r.score == pytest.approx(scores[r.vec_id]) for r in mine)
    assert hits / 300 >= 0.9

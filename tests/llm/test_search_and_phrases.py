"""Lexical search, phrase mining and byte-pair encoding against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cohortlens.llm import lexical, phrases
from cohortlens.llm.bpe import TOKENIZER_FILE, decoded_text, encoded_documents, load_tokenizer, token_ids

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
DOCUMENTS = "doc_id long, text string, lang string, rank int, terms string, n int"


def odd_texts(rng: random.Random, count: int, words: int) -> list[str | None]:
    """Prose over few words, with missing, empty, repeated and very long texts among it."""
    common = ["The", "of", "tide", "ñandú", "x1", "mill", "Stone", "é", "under"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(common))]

    def prose(n: int) -> str:
        return "".join(w + rng.choice([" "] * 12 + [", ", ".\n", "\t", "-", "  "]) for w in rng.choices(common, weights, k=n))

    texts = [prose(rng.randint(1, words)) for _ in range(count)]
    return [*texts, *texts[:15], None, None, "", " \n", "...", prose(20_000), "the " * 500]


def table(spark, texts):
    rng = random.Random(5)
    return spark.createDataFrame(
        [(i, t, rng.choice(["aa", "bb", None, "und"]), 1, "mine", 2) for i, t in enumerate(texts)], DOCUMENTS
    ).repartition(5)


def best_documents(documents, items, top):
    """Every item against every document."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(d, Counter(pattern.findall((t or "").translate(LOWER)))) for d, t in documents]
    filled, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        terms, ranked = Counter(pattern.findall((text or "").translate(LOWER))), []
        for doc, counts in counted:
            length, score = 75 + 25 * sum(counts.values()) * filled // total, 0
            for term, n in terms.items():
                if tf := counts[term]:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1)))
                    score += n * weight * (1_000_000_000 * tf // (1000 * tf + 12 * length))
            if score > 0:
                ranked.append((-score, doc))
        found |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(ranked)[:top])}
    return found


@pytest.mark.parametrize("shard_rows, queries", [(8192, 2000), (70, 3)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard_rows, queries):
    monkeypatch.setattr(lexical, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(lexical, "BLOCK_ROWS", 4)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", queries)
    rng = random.Random(4)
    texts = odd_texts(rng, 400, 60)
    items = [(i, t) for i, t in enumerate(odd_texts(rng, 12, 9))] + [(None, "tide mill")]
    got = lexical.ranked_documents(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert {tuple(r) for r in got.collect()} == best_documents(list(enumerate(texts)), items, 7)


def test_search_without_documents_or_items(spark):
    docs = table(spark, ["tide mill", None])
    items = spark.createDataFrame([(1, "tide"), (1, "tide"), (1, "stone")], "item_id long, text string")
    assert [r.rank for r in lexical.ranked_documents(docs, items).collect()] == [1]
    assert lexical.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical.ranked_documents(docs, items.limit(0)).count() == 0


def strongest_phrases(rows, least, top):
    """Every phrase counted in one table, each language by itself."""
    counts, found = {}, set()
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                mine.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, mine in counts.items():
        total, ranked = sum(n for p, n in mine.items() if len(p) == 1), []
        candidates = {p: a for p, a in mine.items() if len(p) > 1 and a >= least}
        for phrase, a in candidates.items():
            longer = [n for p, n in candidates.items() if len(p) > len(phrase) and phrase in (p[:-1], p[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, k = min((10**6 * a * a // (mine[phrase[:k]] * mine[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), mine[phrase[:k]], mine[phrase[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return found


@pytest.mark.parametrize("budget", [2_000_000, 50])
def test_phrases_equal_counting_them_all(spark, monkeypatch, budget):
    monkeypatch.setattr(phrases, "HELD_WORDS", 20)
    monkeypatch.setattr(phrases, "SLICE_WORDS", 3_000)
    docs = table(spark, odd_texts(random.Random(6), 300, 50))
    rows = [(r.lang, r.text) for r in docs.collect()]
    got = phrases.collocations(docs, least=4, top=100, budget=budget)
    assert {tuple(r) for r in got.collect()} == strongest_phrases(rows, 4, 100)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame(
        [("aa", "a", 9_000_000_000_001), ("aa", "b", 8_000_000_000_003), ("aa", "a b", 7_000_000_000_009)], "lang string, phrase string, n long"
    )
    got = phrases.scored(counts.where("phrase = 'a b'"), counts).first()
    assert got.score == 10**6 * 7_000_000_000_009**2 // (9_000_000_000_001 * 8_000_000_000_003)


def test_encoding_equals_the_tokenizers_library(spark, tmp_path):
    rng, path = random.Random(7), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    signs = [chr(c) for c in range(32, 0x3000)] + [chr(c) for c in range(0x1F300, 0x1F700)] + ["\U0002ebf0", "\U00011f02", "՘", "\U000323b0"]
    texts = odd_texts(rng, 60, 80) + ["".join(rng.choices("etaoinshrdlu BC12'\n", k=400)) for _ in range(60)]
    texts += ["".join(rng.choices(signs, k=200)) for _ in range(60)] + ["a" * n for n in range(1, 40)]
    texts += ["before<|endoftext|>  after<|endoftext|>", "we'll  \n\n  they'LL ", "\x00\x1c\x85　x"]
    library = Tokenizer.from_file(path)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    docs, tables = table(spark, texts), load_tokenizer(path)
    encoded = docs.select("doc_id", "text", token_ids(spark, tables).alias("ids"))
    got = encoded.withColumn("back", decoded_text(spark, tables)).collect()
    assert {r.doc_id: r.ids for r in got} == expected
    assert all(r.back == (r.text or "") for r in got)

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in encoded_documents(spark, str(tmp_path), path).collect():
        ids = expected[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_decoding_ids_that_are_no_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library, rows = Tokenizer.from_file(path), [[170, 200, 4000], [], [50256, 98], [255, 254, 17]]
    ids = spark.createDataFrame([(i, r) for i, r in enumerate(rows)] + [(9, None)], "i int, ids array<int>")
    got = {r.i: r.t for r in ids.select("i", decoded_text(spark, load_tokenizer(path)).alias("t")).collect()}
    assert got == {i: library.decode(r, skip_special_tokens=False) for i, r in enumerate(rows)} | {9: ""}

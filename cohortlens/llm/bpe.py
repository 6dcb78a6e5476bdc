"""Byte-pair encoding with an automaton over tokens, and its reverse.

A byte-pair tokenizer applies its merges in order: wherever ``a`` and ``b``
stand side by side they become ``ab``.  The token sequences that can result are
the paths of a deterministic automaton.  It starts as one state with an arc for
every byte; each merge then adds one gadget: the state that ``a`` leads to is
copied without its arc ``b``, ``a`` leads to the copy, and a new arc ``ab`` leads
to where ``b`` led.  All arcs of one token lead to one state, so the token names
the state, and a copy is stored as its difference from the original.

A word has exactly one path that spells it, and that path is its encoding.
Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.shipping import ship_by_value
from cohortlens.llm.text import read_corpus

ship_by_value(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
# Contractions, then letters, digits or other signs with at most one blank before them, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words and arcs that a task remembers, and characters or tokens it turns into arrays at a time.
REMEMBERED_WORDS = 400_000
REMEMBERED_ARCS = 200_000
SLICE = 400_000
ALWAYS = 1 << 40


def byte_alphabet() -> dict[str, int]:
    """Character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes are numbered from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_tokenizer(path: str) -> dict:
    """Merges, labels and special tokens of a byte-level tokenizer file, as plain tables.

    The file has the JSON layout of the ``tokenizers`` library.  Settings that
    this module doesn't implement raise a ``ValueError``.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, split = stored["model"], stored["pre_tokenizer"] or {}
    unusual = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
    if model["type"] != "BPE" or split.get("type") != "ByteLevel" or stored["normalizer"] or unusual:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} splits words in another way")
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    if any(t[k] for t in stored["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has special tokens that take up their surroundings")
    byte_of, ids = byte_alphabet(), model["vocab"]
    labels = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in special}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    if len({ab for _, _, ab in merges}) < len(merges):
        raise ValueError(f"{path} has two merges that make the same token")
    return {"labels": labels, "merges": merges, "special": special, "unsure": unsure_characters()}


def unsure_characters() -> frozenset[str]:
    """Letters and digits so new that libraries of different Unicode versions may disagree on them."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


class TokenAutomaton:
    """The automaton of a list of merges ``(a, b, ab)``.

    Times are merge numbers, doubled, so that odd numbers lie between merges.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.cut: dict[tuple[int, int], int] = {}  # arc b that the state of a lost: when
        self.copied: dict[int, tuple[int, int]] = {}  # state of ab: copy of the state of b, when
        self.beside: dict[int, tuple[int, int]] = {}  # arc ab: runs where arc a runs, since when
        self.arcs: dict[tuple[int, int], bool] = {}  # table of the arcs met so far
        unused = set()
        for number, (a, b, ab) in enumerate(merges):
            now = 2 * number
            if a in unused or b in unused or not self._has(a, b, now):
                unused.add(ab)  # earlier merges never leave a and b side by side
                continue
            self.cut[a, b] = now
            self.copied[ab] = b, now
            self.beside[ab] = a, now
        self.tokens = {label: token for token, label in labels.items() if token not in unused}
        self.labels = labels
        self.reach: dict[bytes, int] = {}  # first four bytes of longer tokens: length of the longest
        for label in self.tokens:
            if len(label) > 3:
                self.reach[label[:4]] = max(len(label), self.reach.get(label[:4], 0))

    def _has(self, state: int, token: int, until: int) -> bool:
        """Whether the state had an arc for ``token`` before time ``until``."""
        while True:
            at, before = state, until
            while True:
                if self.cut.get((at, token), ALWAYS) < before:
                    return False
                if at not in self.copied:
                    break
                at, copied = self.copied[at]
                before = min(before, copied)
            if token not in self.beside:
                return True
            token, since = self.beside[token]
            until = min(until, since + 1)

    def follows(self, state: int, token: int) -> bool:
        """Whether the finished automaton has an arc for ``token`` at this state."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) > REMEMBERED_ARCS:
                self.arcs.clear()
            known = self.arcs[state, token] = self._has(state, token, ALWAYS)
        return known

    def encode(self, word: bytes) -> list[int]:
        """The path that spells ``word``.

        Longer arcs are tried first.  A place that turns out to lead nowhere is
        never entered again: it can be reached by one path only.
        """
        tokens, reach, arcs = self.tokens, self.reach, self.arcs
        whole = tokens.get(word)
        if whole is not None:
            return [whole]
        path: list[int] = []
        closed: set[int] = set()
        start, end, last = 0, len(word), None
        size = reach.get(word[:4], 3)
        while start < end:
            size = min(size, end - start)
            while size:
                token = tokens.get(word[start : start + size])
                if token is not None and start + size not in closed:
                    if last is None or arcs.get((last, token)) or self.follows(last, token):
                        break
                size -= 1
            if size:
                path.append(token)
                start, last = start + size, token
                size = reach.get(word[start : start + 4], 3)
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte of the word")
                closed.add(start)
                size = len(self.labels[path.pop()])
                start, size, last = start - size, size - 1, path[-1] if path else None
        return path


class _Words(dict):
    """Number of each word met so far; tokens of new words are added to ``flat``."""

    def __init__(self, automaton: TokenAutomaton, special: dict[str, int], unsure: frozenset[str]):
        super().__init__()
        self.automaton, self.special, self.unsure = automaton, special, unsure
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.flat, self.ends = array("i"), array("q", [0])
        for text, token in self.special.items():
            self._add(text, [token])

    def _add(self, word: str, tokens: list[int]) -> int:
        self[word] = number = len(self.ends) - 1
        self.flat.extend(tokens)
        self.ends.append(len(self.flat))
        return number

    def __missing__(self, word: str) -> int:
        if not word.isascii() and not self.unsure.isdisjoint(word):
            raise LookupError(word)
        return self._add(word, self.automaton.encode(word.encode()))

    def spell(self, word: str) -> int:
        """Number of a word that needs no further look at its characters."""
        return self[word] if word in self else self._add(word, self.automaton.encode(word.encode()))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + size - 1`` of all runs, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Encoder:
    """Encodes whole texts, remembering the words it has met."""

    def __init__(self, tables: dict):
        automaton = TokenAutomaton(tables["labels"], tables["merges"])
        self.words = _Words(automaton, tables["special"], tables["unsure"])
        self.split = regex.compile(WORDS).findall
        self.special = re.compile("|".join(map(re.escape, sorted(tables["special"], key=len, reverse=True))) or r"(?!)")

    def _numbers(self, text: str) -> list[int]:
        try:
            return [*map(self.words.__getitem__, self.split(text))]
        except LookupError:  # split by the library that defines the tokenizer
            from tokenizers.pre_tokenizers import ByteLevel

            spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
            return [self.words.spell(text[a:b]) for _, (a, b) in spans]

    def word_numbers(self, text: str) -> list[int]:
        """Numbers of the words of ``text``; special tokens are words of their own."""
        found, at = [], 0
        for match in self.special.finditer(text):
            found += self._numbers(text[at : match.start()])
            found.append(self.words[match.group()])
            at = match.end()
        return found + self._numbers(text[at:] if at else text)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, one after the other, and their number in each text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.reset()
        numbers = [np.array(self.word_numbers(text or ""), np.int64) for text in texts]
        flat, ends = np.array(self.words.flat, np.int32), np.array(self.words.ends, np.int64)
        sizes = np.diff(ends)
        counts = np.array([int(sizes[n].sum()) for n in numbers], np.int64)
        every = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        return flat[ragged(ends[every], sizes[every])], counts


def _slices(sizes: list[int]) -> Iterator[slice]:
    """Cut rows into runs of about ``SLICE`` units."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > SLICE:
            yield slice(start, i)
            start, total = i, 0
        total += size
    yield slice(start, len(sizes))


def token_ids(spark: SparkSession, tables: dict, text: str = "text") -> Column:
    """Column with the token ids of the whole ``text``; an empty array if it is null or empty."""
    shared = spark.sparkContext.broadcast(tables)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts, ids, counts = batch.to_pylist(), [], []
            for part in _slices([len(t or "") for t in texts]):
                found, sizes = encoder.encode(texts[part])
                ids.append(found)
                counts.append(sizes)
            ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(ids))

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Marked so that the optimizer never runs the encoder once for each use of its result.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text))


def decoded_text(spark: SparkSession, tables: dict, ids: str = "ids") -> Column:
    """Column with the text that token ids spell; special tokens are written out.

    Bytes that are no UTF-8 become U+FFFD, ids that the vocabulary lacks are left out.
    """
    shared = spark.sparkContext.broadcast(tables)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = shared.value["labels"] | {i: text.encode() for text, i in shared.value["special"].items()}
        rows = [labels.get(i, b"") for i in range(max(labels, default=0) + 2)]  # the last row is no token
        flat, sizes = np.frombuffer(b"".join(rows), np.uint8), np.array([*map(len, rows)], np.int64)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            texts = []
            counts = np.array(batch.value_lengths().fill_null(0), np.int64)
            for part in _slices(counts.tolist()):
                mine = np.array(batch[part].flatten().fill_null(-1), np.int64)
                mine[(mine < 0) | (mine >= len(rows))] = len(rows) - 1
                spelled = flat[ragged(starts[mine], sizes[mine])].tobytes()
                reached = np.concatenate([[0], np.cumsum(sizes[mine])])
                cuts = reached[np.concatenate([[0], np.cumsum(counts[part])])].tolist()
                texts += [spelled[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.array(texts, pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string").asNondeterministic()(F.col(ids))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, with hashes of its token ids and of the text they decode to.

    ``tokenizer`` is the path of a tokenizer file; by default ``byte_bpe_50k.json``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.  Null
    and empty texts have no tokens; repeated documents are encoded each.
    """
    folder = os.environ.get("TOKENIZER_DIR")
    if not (tokenizer or folder):
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    tables = load_tokenizer(tokenizer or os.path.join(folder, TOKENIZER_FILE))
    encoded = read_corpus(spark, source_dir).select("doc_id", token_ids(spark, tables).alias("ids"))
    decoded = encoded.withColumn("decoded", decoded_text(spark, tables))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

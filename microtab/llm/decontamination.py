"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to words: A-Z in lower case, and every ASCII character
that is neither letter nor digit is a separator.  Each benchmark word gets a
code of three characters, so a run of words is a short string, one automaton
holds the windows of all items, and its match positions give word numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WINDOW_WORDS = 10
#: Benchmark words that one automaton holds; a larger benchmark is scanned in several.
AUTOMATON_WORDS = 200_000

#: Bytes of UTF-8 text to bytes of words: A-Z to a-z, other ASCII signs to spaces.
_TO_WORDS = bytes(
    c if c > 127 or chr(c).isdigit() or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: The code of a word that no item holds.
_OTHER = "\x00" * 3

RESULT = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:long,end:long>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


def _code(number: int) -> str:
    """Three characters for a word's number, each place with characters of its own.

    A match can thus start only at the start of a word.  The first two places
    have 64 values, as the automaton tries the branches of a node one by one.
    """
    return chr(1 + number % 64) + chr(65 + number // 64 % 64) + chr(129 + number // 4096)


class _Automaton:
    """All windows of some items, each word written as its code."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set[str | None]] = {}
        for item_id, words in items:
            for w in words:
                self.codes.setdefault(w, _code(len(self.codes)))
            coded = [self.codes[w] for w in words]
            for i in range(max(1, len(coded) - window + 1)):
                owners.setdefault("".join(coded[i : i + window]), set()).add(item_id)
        self.trie = ahocorasick.Automaton()
        for text, ids in owners.items():
            self.trie.add_word(text, (len(text) // 3, ids))
        self.trie.make_automaton()

    def scan(self, words: list[bytes], hit: np.ndarray, found: set[str | None]) -> None:
        for end, (length, ids) in self.trie.iter("".join(map(self.codes.get, words, repeat(_OTHER)))):
            after = end // 3 + 1
            hit[after - length : after] = True
            found |= ids


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges in the original text of the runs of hit words."""
    places = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def benchmark_matches(text: Column, items: DataFrame, window: int = WINDOW_WORDS) -> Column:
    """What a text shares with a benchmark: a struct of ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``items`` has ``item_id`` and ``text``.  A window is ``window`` consecutive
    words of an item; an item with fewer words is one window, and an item
    without words has none.  ``n_hit`` counts the text's words inside any window
    that occurs, ``item_ids`` names the items found (as strings, sorted), and
    ``spans`` are the hit passages as character ranges of the original text.
    Null and empty texts have no words and no hits; items without an id count
    as hits and spans but have no name to list.

    The benchmark, a set of test questions and answers, is sent to every task
    as text; a task holds one automaton of at most ``AUTOMATON_WORDS`` words (or
    one longer item) at a time.
    """
    groups: list[list[tuple[str | None, list[bytes]]]] = [[]]
    held = 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = _words(row["text"])
        if not words:
            continue
        if held and held + len(words) > AUTOMATON_WORDS:
            groups.append([])
            held = 0
        groups[-1].append((row["item_id"], words))
        held += len(words)

    @pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        only = _Automaton(groups[0], window) if len(groups) == 1 and groups[0] else None
        for texts in batches:
            words = [_words(t) for t in texts]
            hits = [np.zeros(len(w), bool) for w in words]
            found: list[set[str | None]] = [set() for _ in words]
            for group in groups:
                if group:
                    automaton = only or _Automaton(group, window)
                    for w, h, f in zip(words, hits, found):
                        automaton.scan(w, h, f)
            yield pd.DataFrame(
                {
                    "n_words": [len(w) for w in words],
                    "n_hit": [int(h.sum()) for h in hits],
                    "item_ids": [sorted(f - {None}) for f in found],
                    "spans": [_spans(t, h) if h.any() else [] for t, h in zip(texts, hits)],
                }
            )

    return scan(text)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and the fields of ``benchmark_matches`` for every document.

    The documents are read once and never shuffled; repeated ones each get a row.
    """
    return docs.select("doc_id", benchmark_matches(F.col("text"), items, window).alias("matches")).select("doc_id", "matches.*")


def overlap_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Counts of hit words and a digest of the items found, for every document."""
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; each is judged by its own text."""
    return docs.filter(benchmark_matches(F.col("text"), items)["n_hit"] == 0)

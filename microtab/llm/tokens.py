"""Token counts of documents and of their sections.

A document is encoded once as a whole, so its tokens are those a model would
see.  The tokens' positions are then joined with the sections' character
ranges, and a token that crosses a boundary goes to one section by a rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space after which a text is cut.
LONG_RUN = re.compile(r"\s{500000}")
#: Sections that a boundary-crossing token can go to.
RULES = ("first", "last")


def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and the length in bytes of each of its tokens."""
    tokens = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, rank in tokens.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}), lengths


def _parts(text: str) -> Iterator[str]:
    """``text`` cut inside very long runs of white space, which overflow the splitting pattern."""
    start = 0
    for run in LONG_RUN.finditer(text):
        yield text[start : run.end()]
        start = run.end()
    yield text[start:]


def _section_counts(data: bytes, token_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each line of a text; a line ends after its line feed."""
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1, len(data))
    starts = np.concatenate(([0], token_ends[:-1])) if rule == "first" else token_ends - 1
    # Both sides are sorted: a token's section is the first that ends after the byte that decides.
    return np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(ends))[: len(ends)]


def token_counts(docs: DataFrame, rank_file: str | None = None, rule: str = "first") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_sections`` and ``section_tokens`` of every document.

    Sections are the lines of ``text``, each with the line feed that ends it.
    A token that crosses a boundary counts for the section of its first byte
    (``rule="first"``) or its last one (``"last"``), so the sections' counts
    always add up to ``n_tokens``.  A null or empty text has no tokens and one
    empty section; repeated documents each get a row.  White space is cut
    after every 500,000 characters in a row before it is encoded, which can add
    a token there.

    ``rank_file`` names a byte-pair vocabulary as lines of a token in base64
    and its rank; by default the one in the folder ``TOKENIZER_DIR``.  The
    driver reads it (about a megabyte) and sends it to the tasks.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}")
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, lengths = _encoding(ranks.value)
        for batch in batches:
            sections = []
            for text in batch["text"]:
                tokens = np.asarray([t for part in _parts(text or "") for t in encoder.encode_ordinary(part)], np.int64)
                sections.append(_section_counts((text or "").encode(), np.cumsum(lengths[tokens]), rule))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "section_tokens": sections})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInPandas(count, f"doc_id {id_type}, section_tokens array<long>")
    return counted.select(
        "doc_id",
        F.aggregate("section_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"),
        F.size("section_tokens").cast("long").alias("n_sections"),
        "section_tokens",
    )

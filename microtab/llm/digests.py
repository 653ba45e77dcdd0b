"""Checksums of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def joined_sha256(pieces: DataFrame, key: str, order: str, piece: str, separator: str, out: str) -> DataFrame:
    """``key`` and ``out``: the SHA-256, in lower-case hexadecimal, of each key's pieces in order.

    ``pieces`` are strings, joined by ``separator``.  Rows arrive sorted and
    each is forgotten once it is hashed, so a key may hold any number of rows.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch[key].tolist(), batch[piece].tolist()):
                if state is None or name != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(text.encode())
            yield pd.DataFrame(done, columns=[key, out])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[key, out])

    rows = pieces.select(key, order, piece).repartition(key).sortWithinPartitions(key, order)
    return rows.mapInPandas(digest, f"{key} {pieces.schema[key].dataType.simpleString()}, {out} string")

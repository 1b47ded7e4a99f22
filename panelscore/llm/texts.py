"""Small helpers shared by the text operators."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that are broadcast at most, about 25 MB.
FEW_ROWS = 500_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one byte array, with the offsets where each begins and ends."""
    if not pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, one after another."""
    ends = np.cumsum(lengths)
    shift = starts - (ends - lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, lengths)


def slices(offsets: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes each, and one row at least."""
    out, row = [], 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        out.append((row, end))
        row = end
    return out


def of_few(rows: DataFrame) -> DataFrame:
    """``rows`` (a few numbers each), marked for broadcast if a count shows that they are few; else a join shuffles them."""
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def join_some(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found in some texts (one row per ``id``) to ``texts``; ``how`` is inner or left.

    Only texts with a row in ``found`` are shuffled, as long as their ids are few enough to broadcast.
    """
    ids = found.select("id")
    if ids.count() > FEW_ROWS:
        return texts.join(found, "id", how)
    joined = texts.join(F.broadcast(ids), "id", "left_semi").join(found.hint("merge"), "id")
    if how == "inner":
        return joined
    others = texts.join(F.broadcast(ids), "id", "left_anti")
    return joined.unionByName(others, allowMissingColumns=True)

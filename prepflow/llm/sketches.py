"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
What is kept depends on the shingle alone, so a short text can be looked for in
a very long one. A text with few hashes there keeps its ``LEAST`` smallest, or
all it has. Two sketches are compared only in the range that both keep whole.
The sketch of a union follows from the sketches.

A sketch is stored as its hashes in ascending order, eight bytes each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from prepflow.llm.shingles import shingle_hashes

# Half of all hashes: of a text with n shingles, a long one shows none with probability 1 / 2^n.
FRACTION = 1 / 2
LEAST = 32

_CUT = np.uint64(int(FRACTION * 2 ** 64) - 1)
_ALL = np.uint64(2 ** 64 - 1)


def _kept(hashes: np.ndarray) -> np.ndarray:
    return hashes[:max(LEAST, np.searchsorted(hashes, _CUT, "right"))]


def sketch(text: str | None) -> bytes:
    """The sketch of a whole text; empty for a text without words."""
    return _kept(shingle_hashes(text)).astype("<u8").tobytes()


def merged(sketches: list[bytes]) -> bytes:
    """The sketch of several texts together."""
    return _kept(np.unique(np.frombuffer(b"".join(sketches), "<u8"))).tobytes()


def _comparable(one: bytes, other: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of two sketches up to where both have all of their text's."""
    both = [np.frombuffer(x, "<u8") for x in (one, other)]
    end = min(max(_CUT, x[-1]) if len(x) >= LEAST else _ALL for x in both)
    return tuple(x[:np.searchsorted(x, end, "right")] for x in both)


def containment(part: bytes, whole: bytes) -> float:
    """Estimated share of the first text's shingles that the second has; 0 if it has none.

    NaN if the first text is so short that none of its hashes can be compared.
    """
    a, b = _comparable(part, whole)
    if not len(a):
        return float("nan") if part else 0.0
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a)


def likeness(one: bytes, other: bytes) -> float:
    """Estimated Jaccard similarity; 1 for two texts without words."""
    a, b = _comparable(one, other)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


@F.pandas_udf(BinaryType())
def sketch_column(texts: pd.Series) -> pd.Series:
    """``sketch`` for a text column."""
    return pd.Series([sketch(t) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness_column(one: pd.Series, other: pd.Series) -> pd.Series:
    """``likeness`` for two sketch columns."""
    return pd.Series([likeness(a or b"", b or b"") for a, b in zip(one, other)], dtype="float64")


def as_text(packed: Column) -> Column:
    """A sketch as printable text."""
    return F.translate(F.base64(packed), "\r\n", "")

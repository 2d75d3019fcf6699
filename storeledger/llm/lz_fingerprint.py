"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as LZ78 does: each phrase is the longest phrase seen before
plus one character.  Texts that compress well together share many phrases, so
the overlap of their phrase sets measures compression-like similarity.  The
fingerprint keeps, for each of ``SLOTS`` parts of the hash range, 16 bits of
the smallest phrase hash in it; the share of equal slots estimates the overlap.

A null text counts as empty.  Texts without phrases have a fingerprint of empty
slots only, and are fully like each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from storeledger.llm.substrings import SubstringHashes

SLOTS = 128
EMPTY = 0xFFFF
#: Texts hashed together, in characters; bounds the memory beside the longest text.
CHUNK_CHARS = 500_000


def phrase_ends(text: str, offset: int = 0) -> list[int]:
    """Where each phrase of the text ends, plus ``offset``; the last may repeat an earlier one."""
    seen: set[str] = set()
    ends: list[int] = []
    phrase, end = "", offset
    for end, character in enumerate(text, offset + 1):
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            ends.append(end)
            phrase = ""
    return [*ends, end] if phrase else ends


def sign(texts: list[str], hashes: SubstringHashes) -> list[str]:
    """The fingerprints of some texts, hashed together."""
    ends, counts, length = [], [], 0
    for text in texts:
        found = phrase_ends(text, length)
        ends += found
        counts.append(len(found))
        length += len(text)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    phrases = hashes.of(codes, np.array([0, *ends[:-1]], np.int64)[: len(ends)], np.array(ends, np.int64))
    at = np.repeat(np.arange(len(texts)) * SLOTS, counts) + (phrases % np.uint64(SLOTS)).astype(np.int64)
    least = np.full(len(texts) * SLOTS, ~np.uint64(0))
    np.minimum.at(least, at, phrases)
    # Bits that neither chose the slot nor made the hash the smallest.
    slots = np.full(len(least), EMPTY, ">u2")
    slots[at] = (least[at] >> np.uint64(8)) % np.uint64(EMPTY)
    return [row.tobytes().hex() for row in slots.reshape(-1, SLOTS)]


@F.pandas_udf(StringType())
def lz_fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of a text column as hexadecimal digits."""
    hashes, text = SubstringHashes(), text.fillna("")
    chunks = text.groupby((text.str.len().cumsum() // CHUNK_CHARS).to_numpy())
    return pd.Series([s for _, chunk in chunks for s in sign(chunk.tolist(), hashes)], dtype=object)


def _slots(column: pd.Series) -> np.ndarray:
    empty = f"{EMPTY:04x}" * SLOTS
    return np.frombuffer(bytes.fromhex("".join(column.fillna(empty))), ">u2").reshape(-1, SLOTS)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated overlap (0 to 1) of the phrase sets behind two fingerprints.

    A null fingerprint counts as that of an empty text.
    """
    a, b = _slots(left), _slots(right)
    used = (a != EMPTY) | (b != EMPTY)
    equal = ((a == b) & used).sum(axis=1)
    total = used.sum(axis=1)
    return pd.Series(np.where(total == 0, 1.0, equal / np.maximum(total, 1)))

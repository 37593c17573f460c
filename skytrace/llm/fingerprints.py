"""Document fingerprints: scaled sketches of character shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Sketches of two
documents of any lengths can be merged or compared for resemblance and containment, because
both kept the same part of the range. Texts too short to leave enough hashes there keep their
smallest ones, which are comparable up to the largest kept."""

import hashlib
from base64 import b64encode

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters in a shingle.
WIDTH = 16
#: Hashes below this are kept: one in 16 of the 32-bit range.
BELOW = 1 << 28
#: A text keeps at least this many of its smallest hashes, or all it has.
LEAST = 16


def shingle_hashes(text: str) -> np.ndarray:
    """Distinct 32-bit hashes of all shingles, ascending. A text of fewer characters is one
    shingle; an empty text has none."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    width, factor = 1, 0x9E3779B1
    code = (chars + np.uint32(1)) * np.uint32(0x85EBCA6B)
    if len(chars) < WIDTH:
        code = np.bitwise_xor.reduce(code * np.arange(1, 2 * len(chars), 2, dtype=np.uint32), keepdims=True) if len(chars) else code
    while width < WIDTH and len(code) > width:
        code = code[:-width] * np.uint32(factor) + code[width:]
        width, factor = 2 * width, factor * factor & 0xFFFFFFFF
    code = (code ^ (code >> np.uint32(16))) * np.uint32(0xC2B2AE35)
    return code ^ (code >> np.uint32(13))


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes of a text, distinct and ascending."""
    hashes = shingle_hashes(text or "")
    kept = np.unique(hashes[hashes < BELOW])
    return kept if len(kept) >= LEAST else np.unique(hashes)[:LEAST]


def encode(kept: np.ndarray) -> str:
    """A sketch as text: its hashes in base 64."""
    return b64encode(kept.astype("<u4").tobytes()).decode()


def _reach(kept: np.ndarray) -> int:
    """Up to which hash value a sketch is complete."""
    if len(kept) < LEAST:
        return 1 << 32
    return max(BELOW - 1, int(kept[-1])) if len(kept) == LEAST else BELOW - 1


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together."""
    both, reach = np.union1d(a, b), min(_reach(a), _reach(b))
    both = both[both <= reach]
    below = both[both < BELOW]
    return below if len(below) >= LEAST else both[:LEAST]


def likeness(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Estimated resemblance (shared of all shingles) and containment (shared of the smaller
    side's), 0 to 1. Two texts without shingles are alike."""
    if len(a) == len(b) and (a == b).all():
        return 1.0, 1.0
    reach = min(_reach(a), _reach(b))
    a, b = a[a <= reach], b[b <= reach]
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(len(a) + len(b) - shared, 1), shared / max(min(len(a), len(b)), 1)


def _edit_rows(text: pd.Series, following: pd.Series) -> pd.DataFrame:
    """Fingerprints of a text and of its edit, in which the start of the following text
    replaces the last third (characters, rounded down), and how alike they are."""
    rows = []
    for own, other in zip(text, following, strict=True):
        own, other = own or "", other or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + other[:third]
        a, b = sketch(own), sketch(edited)
        near_next, contained = likeness(a, sketch(other))
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        rows.append((len(own), digest, encode(a), encode(b), likeness(a, b)[0], near_next, contained))
    return pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "contained_next"])


def fingerprint_edit(text: Column | str, following: Column | str) -> Column:
    """The columns of ``_edit_rows`` as one struct."""
    return F.pandas_udf(_edit_rows, "struct<n_chars: long, edited_sha256: string, "
        "fingerprint: string, edited_fingerprint: string, near_edited: double, near_next: double, contained_next: double>")(text, following)

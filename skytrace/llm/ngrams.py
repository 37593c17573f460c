"""Hashed character n-grams of a text as NumPy arrays."""

import numpy as np

_MULTIPLIER = np.uint32(0x9E3779B1)
_MIXER = np.uint32(0x85EBCA6B)


def ngram_buckets(text: str, sizes: range, bits: int, within_words: bool = False) -> np.ndarray:
    """Bucket (0 .. 2**bits - 1) of every character n-gram of ``text``, for each size in
    ``sizes``, repeats included.

    ``within_words`` puts one space around each word and keeps the n-grams with no space
    inside, so a word shares most of its n-grams with its misspellings. A text shorter than
    the smallest size gives an empty array."""
    if within_words:
        text = f" {' '.join(text.split())} "
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = chars == 32
    out = []
    code = np.zeros(len(chars), np.uint32)
    crosses = np.zeros(len(chars), bool)
    for n in range(1, sizes.stop):
        left = len(chars) - n + 1
        if left <= 0:
            break
        if within_words and n > 2:
            crosses = crosses[:left] | space[n - 2 : n - 2 + left]
        code = code[:left] * _MULTIPLIER + chars[n - 1 :]
        if n in sizes:
            mixed = (code ^ (code >> np.uint32(15))) * _MIXER
            mixed = (mixed ^ (mixed >> np.uint32(13))) * _MULTIPLIER >> np.uint32(32 - bits)
            out.append(mixed[~crosses[:left]] if within_words else mixed)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)

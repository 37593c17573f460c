"""Hashing the words of whole texts at once, against splitting them in plain Python."""

import numpy as np
import pytest

from skytrace.llm import line_dedup


@pytest.mark.parametrize("chunk", [1, 40, 1 << 20])
def test_words_by_line_match_plain_splitting(monkeypatch, chunk):
    monkeypatch.setattr(line_dedup, "CHUNK", chunk)
    texts = ["a b a\tc\r\n\n x  y\vz \nb a", None, "", "\n\n", "été ab ba é\nab", "one two three " * 30 + "\nlast words here", " a b c"]
    expected = []
    for k, text in enumerate(texts):
        for number, line in enumerate((text or "").encode().split(b"\n")):
            expected += [(k, number, word) for word in line.split() if len(line.split()) >= 2]
    found, names = [], {}
    for of, number, words, code in line_dedup._words_by_line(texts, 2):
        found += zip(np.repeat(of, words).tolist(), np.repeat(number, words).tolist(), code.tolist(), strict=True)
    assert [x[:2] for x in found] == [x[:2] for x in expected]
    for (*_, code), (*_, word) in zip(found, expected, strict=True):
        assert names.setdefault(word, code) == code
    assert len({*names.values()}) == len(names)


def test_rare_words_come_first_and_once():
    line = np.array([0, 0, 0, 2, 2])
    code = np.array([5 << 46, 9 << 46, 5 << 46, 9 << 46, (9 << 46) + 1], np.uint64)
    rank = np.arange(1 << line_dedup.BITS, dtype=np.uint64)[::-1].copy()
    lines, codes = line_dedup._rare_first(line, code, rank)
    assert lines.tolist() == [0, 0, 2, 2]
    assert codes.tolist() == [9 << 46, 5 << 46, 9 << 46, (9 << 46) + 1]

"""Cached tokenization: texts are cut into pre-tokens and each distinct one is encoded once.

The library tokenizers encode every pre-token on its own, so a cache gives the same ids. Texts
that need more than that (special strings, or characters whose class may differ between
Unicode versions) go to the library whole."""

import os
import re
from collections.abc import Callable, Iterable

import regex
from tokenizers import Tokenizer

#: Characters outside these ranges make a text go to the library whole.
RARE = re.compile(r"[^\x00-˿Ѐ-҂Ҋ-ԧ‐-‧一-龥]")
#: Characters that only some libraries take for white space.
SEPARATORS = re.compile(r"[\x1c-\x1f\x85]")
#: Byte-level tokenizers write the bytes that aren't printable characters of Latin-1 as the
#: letters from U+0100 on, in order.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
#: A cache of pre-tokens starts a new generation beyond this many entries, to bound the memory that
#: a worker keeps between tasks. Most words are seen once and go; frequent ones are carried over.
CACHE = 150_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file's text, read once where the job starts and sent to the tasks.
    ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PretokenCache(dict):
    """What ``value`` gives for the token ids of each part of a text, kept for later texts.

    ``split`` cuts a text into parts that are encoded on their own, ``pattern`` finds the
    pre-tokens of a part as the tokenizer itself does, ``join`` puts their values together, and
    ``fixed`` holds values known
    beforehand."""

    def __init__(self, tokenizer: Tokenizer, split: Callable[[str], list[str]], pattern: str, value: Callable[[list[int]], object], join: Callable[[Iterable], object], fixed: dict | None = None):
        super().__init__(fixed or {})
        self.tokenizer, self.split, self.value, self.join, self.fixed = tokenizer, split, value, join, fixed or {}
        self.older: dict = {}
        self.find, self.merge = regex.compile(pattern).findall, tokenizer.model.tokenize
        special = [re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")

    def __missing__(self, part: str):
        found = self.older.get(part)
        if found is None:
            pretokens = self.find(part)
            if len(pretokens) == 1:
                x = pretokens[0]
                letters = x if x.isascii() and x.isalnum() else x.encode().decode("latin-1").translate(BYTE_LETTERS)
                found = self.value([token.id for token in self.merge(letters)])
            else:  # a word and the marks around it
                found = self.join(self[x] for x in pretokens)
        if len(self) > CACHE:
            self.older = dict(self)
            self.clear()
            self.update(self.fixed)
        self[part] = found
        return found

    def is_plain(self, text: str) -> bool:
        return not (SEPARATORS.search(text) or "<" in text and self.special.search(text) or not text.isascii() and RARE.search(text))

    def of(self, text: str) -> Iterable:
        """The values of the text's parts, in order."""
        return map(self.__getitem__, self.split(text))

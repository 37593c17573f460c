"""Token counts of whole texts under a byte-level BPE tokenizer.

Most pre-tokens of ordinary text are vocabulary entries that encode alone to one token. Which
ones is settled once, before any text is read; they count as one without any merging, and only
the rest are merged."""

from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm.tokens import PretokenCache

PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that the tokenizer encodes, alone, to exactly one token."""
    strings = sorted({tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())})
    strings = [s for s in strings if s and "�" not in s]
    return [s for s, x in zip(strings, tokenizer.encode_batch_fast(strings, add_special_tokens=False), strict=True) if len(x.ids) == 1]


@lru_cache(2)
def _counter(tokenizer_json: str, whole: tuple[str, ...]) -> PretokenCache:
    return PretokenCache(Tokenizer.from_str(tokenizer_json), regex.compile(PRETOKENS).findall, r"(?s).+", len, sum, dict.fromkeys(whole, 1))


def token_count(tokenizer_json: str) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its number of tokens, as the tokenizers library
    counts them without begin, end or other added tokens. Null and empty texts have none."""
    whole = tuple(whole_tokens(Tokenizer.from_str(tokenizer_json)))

    @F.pandas_udf("long")
    def count(text: pd.Series) -> pd.Series:
        counter = _counter(tokenizer_json, whole)
        return pd.Series([0 if not x else sum(counter.of(x)) if counter.is_plain(x) else len(counter.tokenizer.encode(x, add_special_tokens=False).ids) for x in text], dtype="int64")

    return count

"""SentencePiece encoding and decoding of whole texts for BPE models.

Encoding runs once over a text. For every position it finds the one piece that can end there,
judged by which pieces may stand side by side, and keeps a pointer back to where that piece
starts. Only the last few positions, as many as the longest piece has characters, can still
matter; when the paths back from all of them meet, everything before the meeting point is
final and its ids are given out. Short words are encoded many at a time in alphabetical order, as
those that begin alike also share their first positions."""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Caches are emptied beyond this many entries, to bound a worker's memory.
CACHE = 500_000
#: Characters of texts whose words are looked up together.
CHUNK = 1 << 20
#: Longer words are encoded on their own and not remembered.
SHORT = 64


class Piece(dict):
    """A piece with its ids, and for each piece that was asked about whether it may follow."""

    def __init__(self, model: "PieceModel", text: str):
        super().__init__()
        self.model, self.text, self.size = model, text, len(text)
        own = model.ids.get(text)
        ids = [model.bytes[b] for b in text.encode("utf-8", "surrogatepass")] if own is None else [own]
        self.ids = np.array(ids, "<u4").tobytes()

    def __missing__(self, right: str) -> bool:
        self.model.make_room()
        found = self[right] = self.model.stay_apart(self.text, right)
        return found


class PieceModel:
    """Encoder and decoder for the bytes of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: self.library.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        #: What each id stands for; bytes of longer characters are put together first.
        self.texts = [p.replace(SPACE, " ") for p in self.pieces]
        self.byte_of = np.zeros(len(self.pieces), np.int64)
        for b, i in self.bytes.items():
            self.texts[i] = chr(b)
            self.byte_of[i] = b
        self.longest = max(map(len, self.ids))
        #: Lengths of the pieces that end with three characters, longest first, and 2 for shorter ones.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for size, end in sorted({(len(p), p[-3:]) for p in self.ids if len(p) > 2}):
            self.lengths[end] = (size, *self.lengths.get(end, (2,)))
        #: If no piece has a space mark after another character, all paths meet before each
        #: run of space marks, and words can be encoded (and remembered) one by one.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.met: dict[str, Piece] = {}
        self.n_beside = 0
        self.steps: dict[str, list | None] = {}
        self.words: dict[str, bytes] = {}

    def _steps(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that make a piece out of its characters, in order: the score of each, and the
        first and last part after it. None if they don't end in the piece itself."""
        parts, steps, score = [*piece], [], self.scores.get
        while len(parts) > 1:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                found = score(parts[i] + parts[i + 1])
                if found is not None and found > best:
                    best, at = found, i
            if at < 0:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((best, parts[0], parts[-1]))
        return steps

    def make_room(self) -> None:
        """Count one more pair of pieces; beyond CACHE pairs all are forgotten."""
        self.n_beside += 1
        if self.n_beside > CACHE:
            for piece in self.met.values():
                piece.clear()
            self.n_beside = 1

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave these two pieces side by side.

        Both sides are merged as they would be alone, the better merge first, as long as no merge
        over the border between them is better still."""
        for piece in (left, right):
            if piece not in self.steps:
                self.steps[piece] = self._steps(piece)
        ours, theirs = self.steps[left], self.steps[right]
        if ours is None or theirs is None:
            return False
        if not left:
            return True
        last, first, i, j = left[-1], right[0], 0, 0
        while True:
            over = self.scores.get(last + first, -np.inf)
            a = ours[i][0] if i < len(ours) else -np.inf
            b = theirs[j][0] if j < len(theirs) else -np.inf
            if over > a and over >= b and over > -np.inf:  # of equal merges the first goes first
                return False
            if a == b == -np.inf:
                return True
            if a >= b:
                last, i = ours[i][2], i + 1
            else:
                first, j = theirs[j][1], j + 1

    def _piece(self, text: str) -> Piece:
        found = self.met.get(text)
        if found is None:
            found = self.met[text] = Piece(self, text)
        return found

    def _extend(self, text: str, ends: list[Piece | None]) -> None:
        """``ends`` has the piece that ends at each of the first positions of the text; add those of
        all others."""
        ids, met, lengths = self.ids, self.met.get, self.lengths.get
        for end in range(len(ends), len(text) + 1):
            for size in lengths(text[end - 3 : end], (2,)) if end > 2 else (2,):
                if size <= end and (piece := text[end - size : end]) in ids and (before := ends[end - size]) is not None and before[piece]:
                    ends.append(met(piece) or self._piece(piece))
                    break
            else:
                piece, before = text[end - 1], ends[end - 1]
                ends.append(self._piece(piece) if before is not None and before[piece] else None)  # None: no piece ends here

    def stream(self, chars: Iterator[str]) -> Iterator[bytes]:
        """The ids of a normalised text, a few at a time, as soon as they are final."""
        window, ends = "", [self._piece("")]  # text not given out; piece that ends at each of its positions
        while some := "".join(islice(chars, 4 * self.longest)):
            window += some
            self._extend(window, ends)
            end = len(window)
            alive = {i for i in range(max(0, end - self.longest + 1), end + 1) if ends[i] is not None}
            while len(alive) > 1:
                i = max(alive)
                alive.remove(i)
                alive.add(i - ends[i].size if i else 0)
            meet = alive.pop()
            if meet:
                yield self._back(ends, meet)
                window, ends = window[meet:], ends[meet:]
        yield self._back(ends, len(window))

    @staticmethod
    def _back(ends: list[Piece | None], end: int) -> bytes:
        out = []
        while end > 0:
            piece = ends[end]
            out.append(piece.ids)
            end -= piece.size
        return b"".join(out[::-1])

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words. In alphabetical order each goes on from where it departs from
        the one before."""
        before, ends = "", [self._piece("")]
        for word in sorted(words):
            if len(word) > SHORT:
                self.words[word] = b"".join(self.stream(iter(word)))
                continue
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del ends[same + 1 :]
            self._extend(word, ends)
            self.words[word] = self._back(ends, len(word))
            before = word

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; null and empty texts have none."""
        texts = iter(texts)
        while True:
            held, size = [], 0
            for text in texts:
                marked = self.library.normalize(text or "")
                held.append(re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", marked) if self.by_word else marked)
                size += len(marked)
                if size >= CHUNK:
                    break
            if not held:
                return
            if not self.by_word:
                yield from (np.frombuffer(b"".join(self.stream(iter(x))), "<u4") for x in held)
                continue
            if len(self.words) > CACHE:
                self.words.clear()
            new = set().union(*held).difference(self.words)
            self._learn(new)
            found = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4") for words in held]
            for word in new:
                if len(word) > SHORT:
                    del self.words[word]
            yield from found

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for. Runs of byte ids are read as UTF-8."""
        byte = self.byte_of[ids]
        if (byte < 128).all():
            return "".join(map(self.texts.__getitem__, ids.tolist())).removeprefix(" ")
        out, run = [], bytearray()
        for i, b in zip(ids.tolist(), byte.tolist(), strict=True):
            if b >= 128:
                run.append(b)
                continue
            if run:
                out.append(run.decode("utf-8", "replace"))
                run.clear()
            out.append(self.texts[i])
        out.append(run.decode("utf-8", "replace"))
        return "".join(out).removeprefix(" ")


@lru_cache(1)
def piece_model(model: bytes) -> PieceModel:
    """The model, made once per worker."""
    return PieceModel(model)


def encode_pieces(model: bytes) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its token ids as an array."""
    return F.pandas_udf(lambda text: _encoded(model, text), "array<int>")


def _encoded(model: bytes, text: pd.Series) -> pd.Series:
    return pd.Series([ids.astype(np.int32) for ids in piece_model(model).encode_all(text)])


def decode_pieces(model: bytes) -> Callable[[Column | str], Column]:
    """A function of an id array column that gives its text. Null counts as no ids."""
    return F.pandas_udf(lambda ids: _decoded(model, ids), "string")


def _decoded(model: bytes, ids: pd.Series) -> pd.Series:
    return pd.Series([piece_model(model).decode(np.asarray(x if x is not None else [], np.int64)) for x in ids])


def piece_digest(model: bytes) -> Callable[[Column | str], Column]:
    """A function of a text column that encodes each text, decodes the ids again, and gives
    n_pieces, ids_crc32 (of little-endian unsigned 32-bit ids) and round_trip: whether the
    decoded text is the text itself."""

    @F.pandas_udf("n_pieces long, ids_crc32 long, round_trip boolean")
    def digest(text: pd.Series) -> pd.DataFrame:
        own, rows = piece_model(model), []
        for x, ids in zip(text, own.encode_all(text), strict=True):
            rows.append((len(ids), zlib.crc32(ids.tobytes()), own.decode(ids) == (x or "")))
        return pd.DataFrame(rows, columns=["n_pieces", "ids_crc32", "round_trip"])

    return digest

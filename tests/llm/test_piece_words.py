import os

import pytest

from skytrace.llm import pieces


@pytest.fixture
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return pieces.PieceModel(f.read())


class Counted(dict):
    """Counts how often it is asked."""

    asked = 0

    def get(self, *args):
        self.asked += 1
        return super().get(*args)


def test_words_that_begin_alike_share_their_first_positions(model):
    texts = [f"international{end}" for end in ("", "s", "ly", "ity", "ist", "isation")]
    model.lengths = Counted(model.lengths)
    got = [ids.tolist() for ids in model.encode_all(texts)]
    assert got == [model.library.encode(x) for x in texts]
    assert model.lengths.asked < 2 * len("international")


@pytest.mark.parametrize("cache, chunk", [(3, 1), (3, 40), (500_000, 1 << 20)])
def test_full_caches_and_cut_batches_change_no_ids(model, monkeypatch, cache, chunk):
    monkeypatch.setattr(pieces, "CACHE", cache)
    monkeypatch.setattr(pieces, "CHUNK", chunk)
    texts = ["The theatre, then the THEME", None, "", "wolk wolken \u96f2\u96f2 \U0001f600 na\u00efve", "ab" * 400 + " end", "  two  spaces ", "the theatre again"]
    assert [ids.tolist() for ids in model.encode_all(texts)] == [model.library.encode(x or "") for x in texts]
    assert all(len(word) <= pieces.SHORT for word in model.words)

import os

import pytest

from footfall.llm import byte_bpe

RANKS = "byte_bpe_multi_50k.tiktoken"
ODD = ["", None, "a", "  two  spaces \n\n end ", "naïve Straße 東京 🙂", "don't <|endoftext|>", "\x1c a b c", "ab " * 9000]


def test_round_trip_and_ids_of_odd_texts(documents):
    docs = documents([*ODD, "a"])
    encoded = byte_bpe.encode(docs, RANKS)
    rows = {r.doc_id: r for r in byte_bpe.decode(encoded, RANKS).collect()}
    bpe = byte_bpe.encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    assert encoded.columns == ["doc_id", "source", "doc", "ids"] and len(rows) == len(ODD) + 1
    for i, text in enumerate(ODD):
        assert rows[i].ids == bpe.encode_ordinary(text or "")
        assert rows[i].decoded == (text or "").encode()


@pytest.mark.parametrize("text", ["word, another\n\n  line 's 12  ", "\x1c a\x1c\x1cb   c ", "nospaces"])
def test_parts_encode_like_the_whole(text):
    bpe, text = byte_bpe.encoding(RANKS), text * 40
    found = list(byte_bpe.parts(text, 7))
    assert "".join(found) == text and (len(found) > 5 or " " not in text)
    assert [i for p in found for i in bpe.encode_ordinary(p)] == bpe.encode_ordinary(text)


def test_empty_table(documents):
    assert byte_bpe.decode(byte_bpe.encode(documents(["x"]).limit(0), RANKS), RANKS).count() == 0

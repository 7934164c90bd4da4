import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from footfall.llm import id_store
from footfall.session import fresh_folder

FILE = "word_bpe_49k.json"
ODD = [None, "", " ", "One, two. THREE's 12th", "naïve Straße, 東京 🙂. İ", "a <|endoftext|> b", "é x.́ ́a", "x.y,, ...  a\t\r\nb\x1cc\x85d", "ΑΣ ΑΣ."]


@lru_cache(maxsize=1)
def plain_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(text):
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def test_store_round_trip_in_id_order(spark, documents, make_text, monkeypatch):
    texts = [*ODD, *(make_text(n) for n in (1, 30, 3000)), *ODD]
    rows = [(i * 7 % 1000 - 50, t) for i, t in enumerate(texts)]
    path = fresh_folder(spark, "ids")
    id_store.write_ids(documents(rows), path, FILE, end_id=1)
    found, start = {r.doc_id: r for r in id_store.read_ids(spark, path).collect()}, 0
    for key, text in sorted(rows):
        ids = plain_ids(text)
        assert (found[key].start, np.frombuffer(found[key].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_cache_that_overflows(monkeypatch, make_text):
    monkeypatch.setattr(id_store, "CACHED_PIECES", 20)
    words = id_store.Words(FILE)
    for text in [make_text(15), make_text(15), make_text(60), *ODD]:
        assert words.encode(pa.array([text or ""]), 1)[0].tolist() == plain_ids(text)


def test_every_latin_letter_and_sign():
    marks = [chr(c) for c in (*range(33, 127), *range(0xA0, 0x260), 0x301)]
    texts = [t for m in marks for t in (m, f"a{m}", f"{m}b.", f"A{m}! c", f"{m}'s")]
    ids, lengths = id_store.Words(FILE).encode(pa.array(texts)[1:], 1)
    found = np.split(ids, np.cumsum(lengths))
    assert [f.tolist() for f in found[:-1]] == [plain_ids(t) for t in texts[1:]]


def test_empty_table(spark, documents):
    path = fresh_folder(spark, "ids")
    id_store.write_ids(documents(["x"]).limit(0), path, FILE, end_id=1)
    assert id_store.read_ids(spark, path).count() == 0

import random
from collections import Counter

import numpy as np
import pytest

from footfall.llm.repeats import drop_repeats, sort_by_tokens


def by_hand(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if count[d[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[i] = (len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("length", [20, 200])
def test_matches_every_string_compared(documents, make_text, length):
    rng = random.Random(length)
    passages = [make_text(rng.randint(2, 100)) for _ in range(6)] + ["é" * 150]
    texts = [None, "", "short", "ab " * 300, "ab " * 200, "x" * (length - 1), "y" * length, "z" * (length + 1), make_text(300)]
    for _ in range(60):
        texts.append(make_text(rng.randint(0, 9)).join([rng.choice(passages) for _ in range(rng.randint(1, 4))] + [make_text(30)]))
    changed = list(texts[8])
    changed[700] = "#"
    rows = list(enumerate([*texts, "".join(changed), texts[20], passages[0]]))
    found = drop_repeats(documents(rows), length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == by_hand(rows, length)


def test_rows_without_id_and_empty_table(documents):
    rows = drop_repeats(documents([(None, "a" * 300), (None, None), (1, "b" * 100)])).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in rows) == [(0, 0), (100, 0), (300, 0)]
    assert drop_repeats(documents(["x"]).limit(0)).count() == 0


def test_rows_that_share_an_id_are_texts_of_their_own(documents, make_text):
    passage, other = make_text(80), make_text(90)
    rows = [(5, other), (5, f"{passage} a"), (5, f"{passage} a"), (5, None), (3, f"b {passage}"), (3, make_text(400) * 60)]
    found = sorted((r.doc_id, bytes(r.kept)) for r in drop_repeats(documents(rows)).collect())
    assert found == sorted([(5, other.encode()), (5, b""), (5, b""), (5, b""), (3, b"b "), (3, b"")])


def test_sort_by_tokens():
    tokens = [np.random.default_rng(k).integers(0, 4, 500) for k in range(4)]
    rows = np.array(tokens)[:, sort_by_tokens(tokens)].T.tolist()
    assert rows == sorted(np.array(tokens).T.tolist())

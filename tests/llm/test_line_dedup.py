from collections import defaultdict

from footfall.llm.line_dedup import drop_shared_lines


def by_hand(docs, min_chars, min_docs):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = ("\n".join(kept) if text is not None or len(kept) < len(lines) else None, len(lines), len(lines) - len(kept))
    return out


def test_matches_plain_python(documents, make_text):
    shared = [make_text(6) for _ in range(4)]
    texts = ["\n".join([make_text(3), f"  {shared[i % 4].upper()}\t", "é" * 9 + "É", shared[0], "", shared[i % 3]]) for i in range(12)]
    texts += [None, "", "\n", shared[0], f"{shared[0]}\n\n{shared[0]}\n", "x\r\n" + shared[1], "É" * 10, "é" * 10]
    rows = list(enumerate(texts))
    found = drop_shared_lines(documents(rows), min_chars=10, min_docs=3)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == by_hand(rows, 10, 3)
    assert found.columns == ["doc_id", "text", "source", "doc", "n_lines", "n_dropped"]


def test_rows_without_or_with_repeated_ids(documents):
    line = "a line that several documents share"
    found = drop_shared_lines(documents([(None, line), (1, line), (1, line), (2, line), (3, line)]), min_chars=10, min_docs=3)
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, line), (1, ""), (1, ""), (2, ""), (3, line)]
    assert drop_shared_lines(documents(["x"]).limit(0)).count() == 0

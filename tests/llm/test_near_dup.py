import random
import re

from footfall.llm.near_dup import _confirmed, near_duplicates


def by_hand(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_matches_all_pairs(documents, make_text):
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one", "two words", "Two  WORDS", "É é", "é é", "a b c d", "a b c d e"]
    common = make_text(40)
    for n in (5, 12, 30, 80, 300):
        for _ in range(6):
            base = make_text(n).split()
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 5)):  # near copies, some of them in chains of small changes
                for _ in range(rng.randint(0, max(1, n // 40))):
                    base[rng.randrange(len(base))] = make_text(1)
                texts.append(" ".join(base).upper() if rng.random() < 0.2 else " ".join(base))
    texts += [f"{common} {make_text(n)}" for n in range(1, 40, 2)] + [texts[-1]] * 4 + ["x " * 30_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_duplicates(documents(rows), shingle_words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == by_hand(rows, 4, 80)


def test_odd_ids_and_empty_table(documents, make_text):
    text = make_text(20)
    found = near_duplicates(documents([(None, text), (5, text), (5, text), (3, text), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.doc_id) == [(3, 3, True), (5, 3, False), (5, 3, False)]
    assert all(r.kept and r.component_id is None for r in found if not r.doc_id) and len(found) == 5
    assert near_duplicates(documents(["x"]).limit(0)).count() == 0


def test_many_variants_of_one_text(documents, make_text):
    """Variants close to the limit: most are linked to the text that they come from, if at all, and not to each other."""
    rng = random.Random(4)
    rows = []
    for n_words, source in ((90, True), (90, False), (150, False)):
        base = make_text(n_words).split()
        for k in range(70):
            words = base.copy()
            for _ in range(rng.randint(2, 1 + n_words // 22)):
                words[rng.randrange(n_words)] = make_text(1)
            rows.append(" ".join(words))
        rows += [" ".join(base)] * source
    rng.shuffle(rows)
    rows = list(enumerate(rows)) + [(500, None)]
    expected = by_hand(rows, 4, 80)
    assert 10 < sum(kept for _, _, kept in expected.values()) < 200
    found = near_duplicates(documents(rows + rows[:9]), shingle_words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected


def test_full_sets_stay_in_spark(spark):
    """Batches of full sets would take much memory in Python beside Spark's own."""
    sets = spark.createDataFrame([(1, list(range(-4, 5))), (2, list(range(-4, 4))), (3, list(range(-2, 7))), (4, [7])], "id long, items array<long>")
    found = _confirmed(spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4)], "a long, b long"), sets, 80)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert "InArrow" not in found._jdf.queryExecution().toString()

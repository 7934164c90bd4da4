import random

from footfall.llm import benchmark_leaks
from footfall.llm.benchmark_leaks import find_leaks, least_distance, plain


def table_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_distance_matches_the_edit_table():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in item}
        assert least_distance(masks, len(item), text) == table_distance(item, text)


def test_finds_what_comparing_everything_finds(spark, documents, make_text, monkeypatch):
    rng = random.Random(8)
    items = [make_text(20) for _ in range(6)]
    texts = [None, "", "short"]
    for k in range(60):
        leak = list(items[k % 6])
        for _ in range(k // 6):  # edits of all three kinds
            at = rng.randrange(len(leak))
            leak[at] = rng.choice(["", "#", leak[at] + "#"])
        texts.append(f"{make_text(k % 9)} {''.join(leak).upper()}\n {make_text(8)}")
    table = spark.createDataFrame([*enumerate(items), (90, None), (None, items[0]), (91, "too short"), (0, items[0])], "item_id long, text string")
    expected = {(i, k, d, len(item)) for i, t in enumerate(texts) for k, item in enumerate(items)
                if (d := table_distance(item, plain(t or ""))) <= len(item) * 5 // 100}
    assert {tuple(r) for r in find_leaks(documents(texts), table).collect()} == expected and len(expected) > 20
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 300)
    assert {tuple(r) for r in find_leaks(documents(texts), table).collect()} == expected


def test_short_items_are_found_as_whole_words(spark, documents):
    table = spark.createDataFrame([(1, "Who wrote  Emma?"), (2, "art"), (3, " ")], "item_id long, text string")
    texts = ["So: who wrote emma? Austen.", "who wrote emme?", "a party, then art", "party"]
    assert {tuple(r) for r in find_leaks(documents(texts), table).collect()} == {(0, 1, 0, 15), (2, 2, 0, 3)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents(["some text"]), none).count() == 0
    assert find_leaks(documents(["x"]).limit(0), none).count() == 0

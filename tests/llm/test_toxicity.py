import random

from footfall.llm.toxicity import Grammar, KINDS, Matcher, learn_toxicity, score_toxicity


def test_kinds_of_matches():
    def kinds(text):
        return {k for k, v in zip(KINDS, Matcher({"grub*": 1.5}).matches(text)) if v}

    # Made-up abuse, to test the grammar.
    assert kinds("You are an idiot.") == {"insult", "targeted"}
    assert kinds("What an IDIOT") == {"insult"}
    assert kinds("They are not idiot material") == {"negated"}
    assert kinds("Not today. Idiot") == {"insult"}
    assert kinds("She said idiot things") == {"reported"}
    assert kinds("I will hurt them") == {"threat", "targeted"}
    assert kinds("grubbling around") == {"insult"}
    assert kinds("") == kinds("A plain sentence, you see.") == set()


def test_held_out_accuracy(spark, make_text):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        words = make_text(rng.randint(4, 120)).split()
        if toxic:
            for _ in range(rng.randint(1, 4)):  # made-up insults; half of them only the labels can teach
                words.insert(rng.randrange(len(words)), "moron" if i % 2 else "zwerl" + rng.choice(["", "ing", "ot"]))
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(900, None, 1), (901, "", 0), (902, "moron", None), (None, "text", 0)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int").withColumnRenamed("toxic", "score")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if (r[0] or 0) % 3], "doc_id int, toxic int")
    found = score_toxicity(table.drop("score"), learn_toxicity(table, labels)).collect()
    label = {r[0]: r[2] for r in rows}
    held_out = [r for r in found if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.3) == label[r.doc_id] for r in held_out) >= 0.98 * len(held_out)
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.score < 0.3 for r in found if r.doc_id in (900, 901))


def test_no_labels_and_empty_table(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    grammar = learn_toxicity(documents(["text"]), none)
    assert isinstance(grammar, Grammar)
    found = {r.doc_id: r.score for r in score_toxicity(documents(["you idiot", "you friend"]), grammar).collect()}
    assert found[0] > 0.3 > found[1]
    assert score_toxicity(documents(["x"]).limit(0), grammar).count() == 0

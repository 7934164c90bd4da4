import random
import tracemalloc

import numpy as np

from footfall.llm.language import UNKNOWN, identify_language, learn_languages, text_vectors

WORDS = {"xa": "shon thar wend ough with ther", "xb": "schicht über straß keit ung zwer", "xc": "leur était çois eaux quel ment"}


def texts(n, seed):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(words.split(), k=rng.randint(3, 60)))) for _ in range(n) for lang, words in WORDS.items()]


def test_held_out_accuracy_and_odd_texts(spark):
    train = spark.createDataFrame([*texts(60, 1), (None, "thar"), ("xa", None), ("xa", "")], "lang string, text string")
    languages = learn_languages(train)
    assert list(languages) == list(WORDS)
    rows = [*texts(40, 2), *[(UNKNOWN, t) for t in (None, "", "12 + 3!", " ")], ("xb", "ÜBER STRASSKEIT"), ("xa", "thar " * 90_000)]
    found = identify_language(spark.createDataFrame(rows, "lang string, text string"), languages).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all((r.lang_pred == UNKNOWN) == (r.lang == UNKNOWN) and 0 <= r.score <= 1 for r in found)


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert learn_languages(none) == {}
    assert identify_language(spark.createDataFrame([("a", "some text")], "lang string, text string"), {}).first().lang_pred == UNKNOWN
    assert identify_language(none, {}).count() == 0


def test_rare_languages_are_learned(spark, make_text):
    rows = [(make_text(5), "common") for _ in range(3000)] + [("qua zwo vry", "rare")]
    assert set(learn_languages(spark.createDataFrame(rows, "text string, lang string"), max_docs=30)) == {"common", "rare"}


def test_texts_with_many_triples_take_little_memory():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)) for _ in range(100)]
    text_vectors(texts[:1])  # makes the tables that stay
    tracemalloc.start()
    found = text_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
    assert np.allclose(found[:3], np.vstack([text_vectors([t]) for t in texts[:3]]))

import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm.outliers import COUNTS, judge_quality


def by_hand(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(documents, make_text):
    texts = [None, "", " \n\n ", "a", "a\na\n a\n\n\n", "é é é é", "x " * 50_000, "# a # a # a <b> | 日本 語\r\n# a #"]
    texts += [f"{t}\n{t}\n{make_text(60)} {t}" for t in (make_text(5), make_text(2), "a b c")] + [make_text(70)] * 2
    found = {r.doc_id: r for r in judge_quality(documents(texts).selectExpr("*", "'en' lang", "'x' kept")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in COUNTS) == by_hand(text)
        assert found[i].base_failed == (found[i].n_words < 50 or found[i].n_repeat_words * 2 > found[i].n_words)
        assert found[i].kept == (not found[i].base_failed)  # none is far from the others


@pytest.mark.parametrize("lang", ["en", None])
def test_outliers_of_a_group_are_rejected(spark, make_text, lang):
    rng = np.random.default_rng(1)
    plain = [make_text(int(n)) for n in rng.integers(60, 300, 400)]
    junk = [" ".join(f"{w} #$%" for w in make_text(80).split()) for _ in range(60)]
    rows = [(i, t, lang, None) for i, t in enumerate(plain + junk)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(400, 460))


def test_junk_may_be_two_fifths_of_a_group(spark, make_text):
    # Made-up prose and junk.
    rows = [(i, make_text(60 + i % 200), "en", "s") for i in range(240)]
    rows += [(i, " ".join(f"{w} #$%" for w in make_text(60 + i % 200).split()), "en", "s") for i in range(240, 400)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(240, 400))


def test_small_groups_are_judged_by_wider_ones(spark, make_text):
    # Made-up prose, and made-up junk in a source and in a language that have few documents.
    rows = [(i, make_text(60 + i % 200), "en", f"s{i % 40}") for i in range(400)]
    junk = " ".join(f"{w} #$%" for w in make_text(80).split())
    rows += [(400, junk, "en", "s1"), (401, junk, "de", "s1"), (402, make_text(90), "de", "s1"), (403, junk, None, None)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {400, 401, 403}


def test_empty_table(documents):
    assert judge_quality(documents(["x"]).limit(0).selectExpr("*", "'en' lang")).count() == 0

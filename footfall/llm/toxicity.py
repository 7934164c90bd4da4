"""Toxicity of documents by a weighted grammar of insults and threats.

Three small transducers read each clause one after another. The first turns
words into symbols: insult, threat, target, negation, report, or other. The
second rewrites insults and threats that stand after a negation or a verb of
reporting. The third marks those with a target in the clause. What comes out
are matches of a few kinds; how much each kind counts is learned from labels,
and so are words and word beginnings that only toxic documents use.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.arrow import with_text_columns
from footfall.session import materialize

WORDS = {
    "insult": "idiot moron imbecile fool loser scum trash garbage filth vermin clown pig coward liar pathetic worthless "
              "disgusting stupid dumb useless ugly",
    "threat": "kill murder hurt beat stab shoot strangle destroy burn crush",
    "target": "you your yours yourself u he him his she her they them their these those everyone people",
    "negation": "not no never nobody none neither nor without isn't aren't wasn't don't doesn't didn't won't can't",
    "report": "said says saying wrote writes called calls claimed quoted reported alleged",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

# Second transducer: from a state, a symbol leads to another. The state ``negated`` ends after three words.
SCOPES = {("free", "negation"): "negated", ("free", "report"): "reported", ("negated", "report"): "reported"}
NEGATED_WORDS = 3
KINDS = ["insult", "threat", "negated", "reported", "targeted"]

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
STEMS = (4, 5, 6)  # characters of word beginnings that may be learned
SAFE = 2.5  # least logarithm of how much likelier a learned word is in toxic documents
LUCK = 10.0  # a learned word's toxic documents would all be toxic by chance with a probability of at most exp(-LUCK)


@dataclass
class Grammar:
    """Learned words and beginnings (ending in ``*``) with weights, and what each kind of match counts."""

    terms: dict[str, float]
    factors: list[float]


class Matcher:
    """Runs the transducers with the learned ``terms``."""

    def __init__(self, terms: dict[str, float]):
        self.terms, self.weights = terms, {}

    def weight(self, word: str) -> float:
        """How insulting or threatening ``word`` is; 0 for any other."""
        if word not in self.weights:
            if len(self.weights) > 500_000:
                self.weights.clear()
            known = 1.0 if SYMBOLS.get(word) in ("insult", "threat") else 0.0
            self.weights[word] = max(known, self.terms.get(word, 0), *(self.terms.get(f"{word[:n]}*", 0) for n in STEMS))
        return self.weights[word]

    def matches(self, text: str) -> list[float]:
        """Sums of the weights of all matches by kind, on a logarithmic scale."""
        tokens = TOKEN.findall(text.lower())
        totals = dict.fromkeys(KINDS, 0.0)
        if any([self.weight(word) for word in set(tokens)]):
            clause: list[str] = []
            for token in [*tokens, "."]:
                if token in ".!?;:\n":
                    self._clause(clause, totals)
                    clause = []
                else:
                    clause.append(token)
        return [float(np.log1p(totals[kind])) for kind in KINDS]

    def _clause(self, words: list[str], totals: dict[str, float]) -> None:
        state, since, found, targeted = "free", 0, 0.0, False
        for word in words:
            symbol, weight = SYMBOLS.get(word), self.weight(word)
            if weight:
                kind = state if state != "free" else "threat" if symbol == "threat" else "insult"
                totals[kind] += weight
                found += weight * (state == "free")
            targeted |= symbol == "target"
            since += 1
            if (state, symbol) in SCOPES:
                state, since = SCOPES[state, symbol], 0
            elif state == "negated" and since >= NEGATED_WORDS:
                state = "free"
        totals["targeted"] += found * targeted


def _terms(text: str) -> set[str]:
    words = set(TOKEN.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def _learn_terms(labelled: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Words and beginnings that at least 1 % of toxic documents use, and hardly any other; not those that may be chance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(*batch.columns):
                counts[label.as_py()].update(_terms(text.as_py()))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(
            pa.array([c[t] for t in terms], pa.int64()) for c in counts)], names=["term", "clean", "toxic"])

    least = max(LUCK / -np.log(toxic / (toxic + clean)), toxic / 100)
    likelier = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rows = (labelled.mapInArrow(run, "term string, clean long, toxic long").groupBy("term")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(F.col("toxic") >= float(least)).withColumn("weight", likelier).where(F.col("weight") >= SAFE))
    return {r.term: r.weight / SAFE for r in rows.orderBy("term").collect()}


def _fit(kinds: np.ndarray, labels: np.ndarray) -> list[float]:
    """Logistic regression with a small penalty, by Newton's method; the last number is the constant."""
    x = np.hstack([kinds, np.ones((len(kinds), 1))])
    found, penalty = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (labels - chance) - penalty @ found
        found += np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty, slope)
    return found.tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   max_docs: int = 10_000) -> Grammar:
    """A grammar fitted to the documents that ``labels`` marks as toxic (1) or not (0).

    About ``max_docs`` of the labels are drawn at random if there are more,
    so that what the driver fits stays small. Rows with a null are left out.
    """
    labels = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    share = max_docs / max(labels.count(), 1)
    labels = labels if share >= 1 else labels.sample(share, seed=3)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    rows = materialize(docs.join(F.broadcast(labels), "id").select("text", "label"), "labelled")
    count = defaultdict(int, {r.label: r["count"] for r in rows.groupBy("label").count().collect()})
    if not count[0] or not count[1]:
        return Grammar({}, [3.0, 3.0, 0.5, 0.5, 1.0, -2.5])
    terms = _learn_terms(rows, count[1], count[0])
    found = _with_matches(rows, terms).select("label", "matches").collect()
    return Grammar(terms, _fit(np.array([r.matches for r in found]), np.array([r.label for r in found])))


def _with_matches(docs: DataFrame, terms: dict[str, float], text: str = "text") -> DataFrame:
    def worker():
        matcher = Matcher(terms)
        return lambda texts: [pa.array([matcher.matches(t or "") for t in texts.to_pylist()], pa.list_(pa.float64()))]

    return with_text_columns(docs, text, [T.StructField("matches", T.ArrayType(T.DoubleType()))], worker, keep_text=False)


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``docs``, without the text, with the ``score`` from 0 to 1; higher means likelier to be toxic.

    A null or empty text scores like any without a match.
    """
    *factors, constant = grammar.factors
    total = sum((F.lit(f) * F.get("matches", F.lit(k)) for k, f in enumerate(factors)), F.lit(constant))
    found = _with_matches(docs.drop("score"), grammar.terms, text)
    return found.withColumn("score", 1 / (1 + F.exp(-total))).drop("matches")

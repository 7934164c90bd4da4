"""Language identification with high-dimensional random vectors.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound into one vector by shifting two of theirs and multiplying; a text is
the sum of the vectors of all its letter triples, and a language the sum of
its texts. A text belongs to the language whose vector it has the highest
cosine with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.arrow import map_batches, slices, with_text_columns

DIMENSIONS = 1024
LETTERS = 64  # class 0: anything between words; 1-26: a-z; other letters share the rest
UNKNOWN = "und"
TEXTS_AT_ONCE = 200
TRIPLES_AT_ONCE = 1024


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """The class of each code point."""
    points = np.arange(0x110000)
    known = np.array([chr(p).isalpha() for p in range(0x110000)])
    table = np.where(known, 27 + points % (LETTERS - 27), 0).astype(np.int64)
    table[97:123] = table[65:91] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> list[np.ndarray]:
    """Vectors of the letter classes as first, second and third of a triple."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]


def text_vectors(texts: list[str]) -> np.ndarray:
    """Unit vector of each text; all zeros if it has no letter."""
    # The table of triples by text would be large for very many short texts at once.
    parts = [_text_vectors(texts[i:i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    return np.vstack(parts) if parts else np.zeros((0, DIMENSIONS), np.float32)


def _text_vectors(texts: list[str]) -> np.ndarray:
    texts = [t.lower() for t in texts]
    joined = "".join(f" {t} " for t in texts)
    letters = letter_classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    used = letters > 0
    used[1:] |= letters[:-1] > 0  # of what lies between two words, the first character counts
    used[0] = True
    used[1:] |= text[1:] != text[:-1]
    letters, text = letters[used], text[used]
    triple = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
    triple, text = triple[ok := (text[:-2] == text[2:]) & (letters[1:-1] > 0)], text[:-2][ok]

    seen = np.flatnonzero(np.bincount(triple, minlength=1))
    place = np.zeros(LETTERS**3, np.int64)
    place[seen] = np.arange(len(seen))
    counts = np.bincount(text * len(seen) + place[triple], minlength=len(texts) * len(seen)).reshape(len(texts), len(seen))
    first, second, third = letter_vectors()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(seen), TRIPLES_AT_ONCE):  # the vectors of all triples at once would be large
        some = seen[start:start + TRIPLES_AT_ONCE]
        bound = first[some // LETTERS**2] * second[some // LETTERS % LETTERS] * third[some % LETTERS]
        out += counts[:, start:start + TRIPLES_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                    max_docs: int = 20_000) -> dict[str, np.ndarray]:
    """A unit vector for each language, from rows that have text and language.

    Of a language with more than ``max_docs`` rows, about that many are drawn
    at random; rarer ones are learned from all of theirs. Spark adds up the
    tasks' vectors, so one per language comes back to the driver.
    """
    docs = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    shares = {r[0]: min(max_docs / r[1], 1.0) for r in docs.groupBy(lang).agg(F.count("*")).collect()}
    docs = docs if all(share == 1 for share in shares.values()) else docs.sampleBy(lang, shares, seed=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in slices(batch):
                for name, vector in zip(piece.column(1).to_pylist(), text_vectors(piece.column(0).to_pylist())):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "vector"])

    parts = map_batches(docs, run, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("place", "part"))
    sums = parts.groupBy("lang", "place").agg(F.sum("part").alias("part"))
    totals = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "part")))["part"].alias("vector"))
    vectors = {row.lang: np.array(row.vector) for row in totals.collect()}
    return {name: v / np.linalg.norm(v) for name, v in sorted(vectors.items()) if np.any(v)}


def identify_language(docs: DataFrame, languages: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score``, the cosine, at least 0.

    A null text, one without letters, or any text if no language was learned,
    is ``und`` with score 0. Of equally near languages the first by name wins.
    """
    names = [*languages, UNKNOWN]
    vectors = np.array([*languages.values()]).reshape(len(languages), DIMENSIONS).astype(np.float32)

    def worker():
        def run(texts: pa.Array) -> list[pa.Array]:
            found = text_vectors([t or "" for t in texts.to_pylist()])
            near = np.hstack([found @ vectors.T, np.full((len(found), 1), -2, np.float32)])
            best = np.where(found.any(axis=1), near.argmax(axis=1), len(languages))
            score = np.clip(near[np.arange(len(found)), best], 0, 1).astype(np.float64)
            return [pa.array([names[i] for i in best], pa.string()), pa.array(score)]

        return run

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_text_columns(docs, text, fields, worker)

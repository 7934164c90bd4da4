"""Finds test items that documents contain, even with some characters changed.

An item may differ in a bounded number of single-character edits. Cut into
one piece more than that, at least one piece must occur unchanged. All pieces
are looked for at once; around each hit, the edit distance of the whole item
decides. Short items must occur unchanged, as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import map_batches
from footfall.session import materialize

BLOCK_CHARS = 8_000_000  # characters of items that are looked for in one pass over the documents


def plain(text: str) -> str:
    """``text`` in lower case, with single spaces."""
    return " ".join(text.lower().split())


def least_distance(masks: dict[str, int], size: int, text: str) -> int:
    """Fewest edits that turn an item into some part of ``text``.

    ``masks`` has a bit for each place where a character stands in the item.
    All of a column of the edit table is computed in a few steps on such bits.
    """
    every, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = every, 0, size
    best = size
    for char in text:
        equal = masks.get(char, 0)
        diagonal = equal | down
        equal = (((equal & up) + up) ^ up) | equal
        right, left = down | (~(equal | up) & every), up & equal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
            best = min(best, score)
        right, left = right << 1 & every, left << 1 & every
        up, down = left | (~(diagonal | right) & every), right & diagonal
    return best


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``begin`` or ``end``."""
    return not any(text[at - 1:at].isalnum() and text[at:at + 1].isalnum() for at in (begin, end))


class Finder:
    """Looks for all ``items`` (id and length, plain text) in a text; those under ``min_chars`` only as exact whole words."""

    def __init__(self, items: list[tuple[tuple[int, int], str]], max_error_percent: int, min_chars: int):
        import ahocorasick

        self.min_chars = min_chars

        self.items = []
        pieces = defaultdict(list)
        for key, text in items:
            errors = len(text) * max_error_percent // 100 if len(text) >= min_chars else 0
            masks: dict[str, int] = defaultdict(int)
            for i, char in enumerate(text if errors else ""):
                masks[char] |= 1 << i
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((len(self.items), end))
            self.items.append((key, text, errors, dict(masks)))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[tuple[int, int], int]:
        """Ids and lengths of the items in ``text`` and the fewest edits that each was found with."""
        text, found, tried = plain(text), {}, set()
        if not len(self.pieces):
            return found
        for last, places in self.pieces.iter(text):
            for at, end in places:
                key, item, errors, masks = self.items[at]
                begin = last + 1 - end  # where the item begins if nothing was inserted or left out
                if found.get(key) == 0 or (at, begin) in tried:
                    continue
                tried.add((at, begin))
                if text.startswith(item, max(begin, 0)) and begin >= 0:
                    if len(item) >= self.min_chars or whole_words(text, begin, begin + len(item)):
                        found[key] = 0
                elif errors:
                    distance = least_distance(masks, len(item), text[max(begin - errors, 0):begin + len(item) + errors])
                    if distance <= errors:
                        found[key] = min(distance, found.get(key, distance))
        return found


def find_leaks(docs: DataFrame, items: DataFrame, max_error_percent: int = 5, min_chars: int = 40, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` and ``item_chars`` for each of ``items`` that a document contains.

    Case and the kind of white space don't matter. ``distance`` is the fewest
    edits found, at most ``max_error_percent`` of the item's characters.
    Items under ``min_chars`` characters are found only unchanged and as whole
    words. The shortest may be ordinary prose; ``item_chars``, the item's
    length, lets the caller decide. Nulls are left out. Rows that repeat an id give a row each.
    The items are looked for in blocks of a fixed size, one pass for each.
    """
    size = F.length("text")
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text"))
    items = items.where("text IS NOT NULL AND item_id IS NOT NULL").distinct()
    total = items.agg(F.sum(F.greatest(size, F.lit(min_chars)))).first()[0] or 0  # a short item takes memory too
    blocks = int(total // BLOCK_CHARS + 1)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where("text IS NOT NULL")

    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        known = [((r.item_id, len(value)), value) for r in rows if (value := plain(r.text))]

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            finder = Finder(known, max_error_percent, min_chars)
            for batch in batches:
                hits = [(key.as_py(), item, distance, size) for key, value in zip(*batch.columns)
                        for (item, size), distance in finder.find(value.as_py()).items()]
                yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in hits], pa.int64()) for k in range(4)],
                                                 names=["doc_id", "item_id", "distance", "item_chars"])

        part = map_batches(docs, run, "doc_id long, item_id long, distance long, item_chars long")
        part = materialize(part, "leaks") if blocks > 1 else part
        found = part if found is None else found.union(part)
    return found

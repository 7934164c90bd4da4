"""Lossless compression of token ids with an adaptive model and a range coder.

Each block starts with an empty model and can be read alone. It holds a
checksum of its ids. Its ids are cut into lanes that are coded in step, so
that numpy handles one id of every lane at a time; all lanes share and train
one model:

- order 2 and order 1 each remember the id that last followed the two ids or
  the one id before, and how often it was right lately;
- how reliable both are sets the chances that the next id is the one's guess,
  the other's, or neither; these chances are learned as well;
- in the last case the id is coded by its frequency so far (order 0).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<4sIIII")  # name, number of ids, lanes, number of symbols, checksum
NAME = b"ids1"
MAX_LANES, STEPS = 4096, 256
CHOICE_BITS, SYMBOL_BITS, HASH_BITS = 12, 20, 18
TRUST_BITS = 3
TRUST = 1 << TRUST_BITS  # levels of reliability
U = np.uint64
LOW_WORD, WORD = U(2**32 - 1), U(32)


class Model:
    """Predictions from the ids that all lanes have passed so far."""

    def __init__(self, symbols: int, lanes: int):
        self.symbols = symbols
        # The guess after each id and after each hashed pair, times TRUST, plus its reliability.
        self.guesses = [np.zeros(symbols, np.int32), np.zeros(1 << HASH_BITS, np.int32)]
        self.last = self.before = np.zeros(lanes, np.int64)
        self.choices = np.tile([1, 1, 4], (TRUST * TRUST, 1)).astype(np.int64)
        self.counts = np.zeros(symbols, np.int64)
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.step = 0
        self._tables()

    def _tables(self) -> None:
        """Chances as whole numbers that add up to a power of two; each is at least 1."""
        total = np.cumsum(self.choices, axis=1)
        scaled = total * ((1 << CHOICE_BITS) - 3) // total[:, -1:] + np.arange(1, 4)
        self.choice_ends = np.hstack([np.zeros((len(total), 1), np.int64), scaled]).astype(np.uint64).ravel()
        counts = np.append(0, np.cumsum(self.counts * 16 + 1))
        room = (1 << SYMBOL_BITS) - self.symbols
        self.ends = (counts * room // counts[-1] + np.arange(self.symbols + 1)).astype(np.uint64)
        self.symbol_at = None

    def look_up(self, place: np.ndarray) -> np.ndarray:
        """The ids whose share of the order-0 range holds ``place``."""
        if self.symbol_at is None:
            self.symbol_at = np.repeat(np.arange(self.symbols), np.diff(self.ends.astype(np.int64)))
        return self.symbol_at[place.astype(np.int64)]

    def predict(self) -> np.ndarray:
        """Where the chances of each lane begin in ``choice_ends``; the guesses are in ``first`` and ``second``."""
        mixed = (self.before.view(np.uint64) * U(0x9E3779B97F4A7C15) + self.last.view(np.uint64)) * U(0xD1342543DE82EF95)
        self.at = [self.last, (mixed >> U(64 - HASH_BITS)).view(np.int64)]
        self.held = [g.take(i) for g, i in zip(self.guesses, self.at)]
        self.second, self.first = (h >> TRUST_BITS for h in self.held)
        low, high = (h & (TRUST - 1) for h in self.held)
        return ((high << TRUST_BITS | low) << 2).astype(np.int64)

    def learn(self, ids: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> None:
        short = ids.astype(np.int32)
        for guesses, at, said, held in zip(self.guesses, self.at, (self.second, self.first), self.held):
            sure = held & (TRUST - 1)
            wrong = np.where(sure > 1, said, short) << TRUST_BITS | sure >> 1
            guesses[at] = np.where(said == short, held + (sure < TRUST - 1), wrong)
        self.before, self.last = self.last, ids
        self.seen.append((ids, rows + kind))
        self.step += 1
        if self.step % 32 == 0 or self.step & (self.step - 1) == 0:
            found, chosen = (np.concatenate(x) for x in zip(*self.seen))
            self.counts += np.bincount(found, minlength=self.symbols)
            self.choices += np.bincount(chosen, minlength=4 * len(self.choices)).reshape(-1, 4)[:, :3]
            self.seen = []
            self._tables()


def _narrow(low, width, part, start, end):
    """The part of each range from ``start`` to ``end``, in units of ``part``."""
    return low + part * start, part * (end - start)


def _full(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose upper word is settled. A range that straddles a border between words is cut at it."""
    lanes = np.flatnonzero(width <= LOW_WORD)
    if len(lanes):
        l, w = low[lanes], width[lanes]
        width[lanes] = np.where(l >> WORD == (l + (w - U(1))) >> WORD, w, LOW_WORD - (l & LOW_WORD) + U(1))
    return lanes


def compress(ids: np.ndarray, symbols: int) -> bytes:
    """``ids``, all below ``symbols``, as one block."""
    if symbols >= 1 << (SYMBOL_BITS - 1):
        raise ValueError(f"at most {(1 << (SYMBOL_BITS - 1)) - 1} symbols")
    ids = np.asarray(ids, dtype="<u4")
    head = HEADER.pack(NAME, len(ids), lanes := min(MAX_LANES, max(1, len(ids) // STEPS)), symbols, zlib.crc32(ids.tobytes()))
    if not len(ids):
        return head
    steps = -(-len(ids) // lanes)
    table = np.zeros(steps * lanes, np.int32)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(symbols, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out_lanes, out_words = [], []
    for now in table:
        now = now.astype(np.int64)
        rows = model.predict()
        other = now != model.first
        kind = other.astype(np.int64) + (other & (now != model.second))
        chosen = rows + kind
        low, width = _narrow(low, width, width >> U(CHOICE_BITS), model.choice_ends.take(chosen), model.choice_ends.take(chosen + 1))
        new = np.flatnonzero(kind == 2)
        fresh = now[new]
        low[new], width[new] = _narrow(low[new], width[new], width[new] >> U(SYMBOL_BITS), model.ends.take(fresh), model.ends.take(fresh + 1))
        full = _full(low, width)
        out_lanes.append(full)
        out_words.append(low[full] >> WORD)
        low[full] <<= WORD
        width[full] <<= WORD
        model.learn(now, rows, kind)
    # A reader is two words ahead in each lane, so words are stored in the order in which it asks for them.
    every = np.arange(lanes)
    asked = np.concatenate(out_lanes)
    lane = np.concatenate([asked, every, every]).astype(np.uint16)
    words = np.concatenate([*out_words, low >> WORD, low & LOW_WORD]).astype("<u4")
    order = np.argsort(lane, kind="stable")
    begin = np.searchsorted(lane[order], every)
    rank = np.empty(len(lane), np.int64)
    rank[order] = np.arange(len(lane)) - begin[lane[order]]
    words = words[order]
    return head + np.concatenate([words[begin], words[begin + 1], words[begin[asked] + rank[:len(asked)] + 2]]).tobytes()


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    name, n, lanes, symbols, checksum = HEADER.unpack_from(block)
    if name != NAME:
        raise ValueError("not a block of ids")
    if not n:
        return np.zeros(0, "<u4")
    stream = np.frombuffer(block, "<u4", offset=HEADER.size).astype(np.uint64)
    steps, place = -(-n // lanes), 2 * lanes
    table = np.zeros((steps, lanes), "<u4")
    model = Model(symbols, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    code = stream[:lanes] << WORD | stream[lanes:place]
    for step in range(steps):
        rows = model.predict()
        part = width >> U(CHOICE_BITS)
        above = code - low
        kind = (above >= part * model.choice_ends.take(rows + 1)).astype(np.int64) + (above >= part * model.choice_ends.take(rows + 2))
        now = np.where(kind == 0, model.first, model.second).astype(np.int64)
        chosen = rows + kind
        low, width = _narrow(low, width, part, model.choice_ends.take(chosen), model.choice_ends.take(chosen + 1))
        new = np.flatnonzero(kind == 2)
        part = width[new] >> U(SYMBOL_BITS)
        found = model.look_up(np.minimum((code[new] - low[new]) // part, U((1 << SYMBOL_BITS) - 1)))
        low[new], width[new] = _narrow(low[new], width[new], part, model.ends[found], model.ends[found + 1])
        now[new] = found
        full = _full(low, width)
        if place + len(full) > len(stream):
            raise ValueError("a block of ids is cut short")
        code[full] = code[full] << WORD | stream[place:place + len(full)]
        place += len(full)
        low[full] <<= WORD
        width[full] <<= WORD
        model.learn(now, rows, kind)
        table[step] = now
    ids = table.T.ravel()[:n]
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("checksum of a block of ids doesn't match")
    return ids

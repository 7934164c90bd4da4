"""Repairs conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, the assistant's last. The repair is the
cheapest series of edits that makes one: keep a turn, change its role, delete
it, or insert an empty turn.

What may be done with a turn depends on its role and fault alone, its symbol.
Equal symbols in a row make a run. How the cheapest cost moves over one turn is
a small matrix of costs between states (min-plus algebra), so a run of any
length is crossed with the matrix's powers of two, which are computed once per
symbol. The edits themselves are then chosen from the start on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import materialize

# Costs of the edits; a turn that is cut off and stays costs one more.
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

SPACE = " \t\n\u000b\f\r"
# States: the role of the last turn, or none yet. What may follow each, besides a system turn at the start.
STATES = ("", "s", "u", "a")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
END = (0, 2 * INSERT, INSERT, 0)  # the cheapest way from each state to a sound end
# Symbol of a turn that must go. Others are the role's initial, or "o", in upper case if the turn is cut off.
GONE = "x"

Costs = tuple[int, ...]


def _choices(symbol: str, state: str) -> list[tuple[str, int, str]]:
    """What may be done with the next turn in ``state``: letter of the edit, cost, new state. In ASCII order."""
    if symbol == GONE:
        return [("D", DELETE, state)]
    role, more = symbol.lower(), CUT_OFF * symbol.isupper()
    keep = [("K", more, role)] if role == NEXT[state] or role == "s" and not state else []
    return [("D", DELETE, state), *keep, ("R", RENAME + more, NEXT[state])]


def _before(step: tuple[Costs, ...], after: Costs) -> Costs:
    return tuple(min(a + b for a, b in zip(row, after)) for row in step)


@cache
def _power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Cheapest costs from state to state over ``2 ** doublings`` turns of one symbol, with any insertions before each."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return tuple(zip(*(_before(half, column) for column in zip(*half))))
    table = []
    for state in STATES:
        row, spent = dict.fromkeys(STATES, 1 << 60), 0
        for _ in range(3):  # more insertions would return to a state
            for _, cost, to in _choices(symbol, state):
                row[to] = min(row[to], spent + cost)
            state, spent = NEXT[state], spent + INSERT
        table.append(tuple(row.values()))
    return tuple(table)


@lru_cache(maxsize=4096)
def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns given as runs of symbols (symbol, length).

    K keeps a turn, R changes its role, D deletes it, I inserts one. Of
    equally cheap series it is the first in ASCII order.
    """
    after = [END]  # the cheapest cost from each state to the end, after each run, last run first
    for symbol, length in reversed(runs):
        costs = after[-1]
        for k in range(length.bit_length()):
            if length >> k & 1:
                costs = _before(_power(symbol, k), costs)
        after.append(costs)
    total, state, letters = after[-1][0], "", []
    for (symbol, length), costs in zip(runs, reversed(after[:-1])):
        left = [costs]
        for _ in range(length):
            left.append(_before(_power(symbol, 0), left[-1]))
        for now, then in zip(reversed(left[1:]), reversed(left[:-1])):
            while True:
                least = now[STATES.index(state)]
                options = [("I", INSERT + now[STATES.index(NEXT[state])], None, NEXT[state])]
                options += [(e, cost + then[STATES.index(to)], e, to) for e, cost, to in _choices(symbol, state)]
                letter, _, edit, state = min(o for o in options if o[1] == least)
                letters.append(letter)
                if edit:
                    break
    letters.append("I" * (END[STATES.index(state)] // INSERT))
    return total, "".join(letters)


def check_turns(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) with what is wrong with each.

    Adds ``position`` from 1 in order of ``turn`` (nulls first; equal ones by
    role and text), ``fault`` and ``illegal``. The fault is the first that
    applies: ``blank`` text, ``duplicate`` of an earlier turn with the same
    role and text, ``truncated`` text that doesn't end in ``.``, ``!`` or
    ``?``, or null. ``illegal`` turns can't follow the role before them. Null
    roles and texts count as empty; rows with a null ``conv_id`` make up one
    conversation; other columns are dropped. Texts may be of any length.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.btrim("text", F.lit(SPACE))
    fault = (F.when(trimmed == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.lag(_initial()).over(in_order), _initial())
    return filled.withColumn("fault", fault).select(
        "conv_id", "turn", "role", "text", "fault", F.row_number().over(in_order).cast("long").alias("position"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def _initial() -> Column:
    return F.substring("role", 1, 1)


def plan_repairs(checked: DataFrame) -> DataFrame:
    """One row per conversation of :func:`check_turns`: its faults, and the cheapest edits that repair it.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the least
    and the greatest; the numbers of ``blank``, ``duplicate``, ``truncated``
    and ``illegal`` turns; ``cost`` and ``audit`` as in :func:`cheapest_edits`.
    """
    initial = F.when(_initial().isin("s", "u", "a"), _initial()).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    in_order = Window.partitionBy("conv_id").orderBy("position")
    starts = F.coalesce(F.col("symbol") != F.lag("symbol").over(in_order), F.lit(True))
    runs = checked.withColumn("symbol", symbol).withColumn("starts", starts).withColumn("run", F.count_if("starts").over(in_order))
    count = lambda name: F.count_if(F.col("fault") == name)
    per_run = runs.groupBy("conv_id", "run").agg(
        F.first("symbol").alias("symbol"), F.count("*").alias("length"), count("blank").alias("blank"), count("duplicate").alias("duplicate"),
        count("truncated").alias("truncated"), F.count_if("illegal").alias("illegal"))
    counts = ("blank", "duplicate", "truncated", "illegal")
    faults = per_run.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in counts), F.array_sort(F.collect_list(F.struct("run", "symbol", "length"))).alias("runs"))
    distinct = checked.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    rows = faults.join(distinct.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", *counts, F.col("runs.symbol").alias("symbols"), F.col("runs.length").alias("lengths"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = zip(batch["symbols"].to_pylist(), batch["lengths"].to_pylist())
            found = [cheapest_edits(tuple(zip(*run))) for run in runs]
            cost, audit = pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], cost, audit], names=[*batch.schema.names[:-2], "cost", "audit"])

    kept = [f"{name} {kind}" for name, kind in rows.dtypes[:-2]]
    return rows.mapInArrow(solve, ", ".join([*kept, "cost long", "audit string"]))


def repaired_turns(checked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`plan_repairs`: ``conv_id``, ``position``, ``role``, ``text``, ``edit``.

    Positions rise in the order of the turns, with gaps where one was deleted.
    """
    edits = plans.select("conv_id", F.posexplode(F.split("audit", "(?!^)")).alias("at", "edit")).where("edit != ''")
    in_order = Window.partitionBy("conv_id").orderBy("at")
    # A turn's role is its place's: the kept and new turns before it alternate, after a system turn if one is kept first.
    place = F.count_if(F.col("edit") != "D").over(in_order)
    edits = edits.withColumns({"source": F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(in_order)), "place": place}).where("edit != 'D'")
    turns = checked.select(F.col("conv_id").alias("id"), F.col("position").alias("source_position"), F.col("role").alias("own_role"), "text")
    found = edits.join(turns, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("source") == F.col("source_position")), "left")
    system = F.max((F.col("place") == 1) & (F.col("edit") == "K") & F.col("own_role").startswith("s")).over(Window.partitionBy("conv_id"))
    found = found.withColumn("system", F.coalesce(system, F.lit(False)).cast("int"))
    due = F.when((F.col("place") - F.col("system")) % 2 == 1, ROLES["u"]).otherwise(ROLES["a"])
    return found.select("conv_id", F.col("at").alias("position"), F.when(F.col("edit") == "K", F.col("own_role")).otherwise(due).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), "edit")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The plan of every conversation in ``conv_ids`` with a digest of its repaired text.

    ``repaired_sha256`` is the hash of the repaired turns as lines
    ``role:text``. Conversations without any turn left have counts of zero, no
    edits and the hash of an empty text.
    """
    checked = materialize(check_turns(turns), "checked-turns")
    plans = materialize(plan_repairs(checked), "repairs")
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = repaired_turns(checked, plans).groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    texts = texts.select(F.col("conv_id").alias("text_id"), F.sha2(F.array_join("lines.line", "\n"), 256).alias("repaired_sha256"))
    every = conv_ids.select(F.col("conv_id").alias("id")).distinct()
    found = every.join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(texts, F.col("id").eqNullSafe(F.col("text_id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

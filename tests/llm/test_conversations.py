import hashlib
import heapq
import itertools
import random

from footfall.llm.conversations import NEXT, ROLES, cheapest_edits, check_turns, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit int, position string"


def search(symbols):
    """Cost and letters of the cheapest edits, by a search over all of them."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(symbols) and state in ("", "a"):
            return cost, letters
        heapq.heappush(heap, (cost + 2, letters + "I", i, NEXT[state]))
        if i < len(symbols):
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, state))
            role, cut = symbols[i].lower(), symbols[i].isupper()
            if role == "x":
                continue
            if role == NEXT[state] or (role, state) == ("s", ""):
                heapq.heappush(heap, (cost + cut, letters + "K", i + 1, role))
            heapq.heappush(heap, (cost + 2 + cut, letters + "R", i + 1, NEXT[state]))


def runs(symbols):
    return tuple((s, len(list(g))) for s, g in itertools.groupby(symbols))


def test_edits_equal_a_full_search():
    rng = random.Random(1)
    cases = ["".join(c) for n in range(4) for c in itertools.product("suaoxSUAO", repeat=n)]
    cases += ["".join(rng.choice("suaoxSUAO") * rng.randint(1, 9) for _ in range(rng.randint(1, 6))) for _ in range(300)]
    cases += ["u" * 3000, "s" + "ua" * 500 + "U" * 777]
    for symbols in cases:
        assert cheapest_edits(runs(symbols)) == search(symbols), symbols


# Made-up chats with faults.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Where is"), (2, 4, "user", "Where is"), (2, 4, "user", " \n"), (2, 5, "assistant", "There. "),
    (3, None, "assistant", "b."), (3, None, None, "a."), (3, 7, "tool", None),
    (None, 1, "user", "Who?"), (None, 2, "assistant", "No one."),
]


def test_faults_plans_and_repaired_turns(spark):
    checked = check_turns(spark.createDataFrame([(*r, 1, "x") for r in CHATS], SCHEMA))
    faults = {(r.conv_id, r.position): (r.fault, r.illegal) for r in checked.collect()}
    assert faults == {
        (1, 1): (None, False), (1, 2): (None, False), (1, 3): (None, False),
        (2, 1): ("truncated", False), (2, 2): ("blank", True), (2, 3): ("duplicate", True), (2, 4): (None, False),
        (3, 1): (None, False), (3, 2): (None, True), (3, 3): ("blank", True), (None, 1): (None, False), (None, 2): (None, False)}
    plans = plan_repairs(checked)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 1, 0, 0, 2, 5, "RKD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = sorted((r.conv_id or 0, r.position, r.role, r.text) for r in repaired_turns(checked, plans).collect())
    assert [r[0:1] + r[2:] for r in repaired] == [
        (0, "user", "Who?"), (0, "assistant", "No one."), (1, "system", "Be kind."), (1, "user", "Hello?"), (1, "assistant", "Hello!"),
        (2, "user", "Where is"), (2, "assistant", "There. "), (3, "user", "a."), (3, "assistant", "b.")]


def test_repaired_roles_alternate_and_texts_stay(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["Yes.", "No", "", f"{t}!", "x" * 200_000 + "."]))
            for c in range(60) for t in range(rng.randint(1, 12))]
    checked = check_turns(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
    plans = plan_repairs(checked)
    turns = {}
    for r in repaired_turns(checked, plans).orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text, r.edit))
    for plan in plans.collect():
        found = turns.get(plan.conv_id, [])
        assert "".join(e for _, _, e in found) == plan.audit.replace("D", "")
        roles = [r for r, _, _ in found]
        assert roles[roles[:1] == ["system"]:] == list(ROLES.values()) * (len(roles) // 2)
        assert all((text == "") == (edit == "I") for _, text, edit in found)


def test_report_has_every_conversation(spark):
    turns = spark.createDataFrame([(*r, 1, "x") for r in CHATS], SCHEMA)
    report = {r.conv_id: r for r in repair_report(turns.where("conv_id = 2"), turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report.keys() == {1, 2, 3, None}
    assert (report[2].cost, report[2].repaired_sha256) == (7, digest("user:Where is\nassistant:There. "))
    assert tuple(report[3])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0

"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random

from strata.llm.conversations import conversation_digests, repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit int, row_no string"
LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(codes):
    """(cost, audit) over every choice of edits, one row after the other."""
    states = {("", 0, "")}
    for row in [*codes, None]:
        for _ in range(3):
            states |= {(r, cost + 5, audit + "I") for last, cost, audit in states for r in LEGAL[last] if r != "s"}
        if row is None:
            break
        initial, fault = row
        done = {(last, cost + 2, audit + "D") for last, cost, audit in states}
        if fault in ".t":
            extra = 5 if fault == "t" else 0
            done |= {(initial, cost + extra, audit + "K") for last, cost, audit in states if initial in LEGAL[last]}
            done |= {(r, cost + extra + 1, audit + "R") for last, cost, audit in states for r in LEGAL[last] if r != "s"}
        least = min(cost for _, cost, _ in done)
        states = {s for s in done if s[1] <= least + 12}
    return min((cost, audit) for last, cost, audit in states if last in ("", "a"))


def test_every_short_conversation():
    kinds = [i + f for i in "sua-" for f in ".bt"]
    for size in range(4):
        for codes in itertools.product(kinds, repeat=size):
            cost, edits = repair(["".join(codes)])
            assert (cost, edits.translate(str.maketrans("JS", "IR"))) == cheapest(codes), codes


def test_runs_solved_apart_give_the_same_repair():
    rng = random.Random(4)
    for _ in range(200):
        codes = [rng.choice("suuaa-") + rng.choice("....bt") for _ in range(rng.randrange(1, 24))]
        cuts = sorted({0, len(codes), *rng.choices(range(len(codes)), k=3)})
        assert repair(["".join(codes[a:b]) for a, b in zip(cuts, cuts[1:])]) == repair(["".join(codes)])


def repaired(spark, rows):
    turns, report = repair_conversations(spark, spark.createDataFrame(rows, SCHEMA))
    texts = {}
    for r in turns.orderBy("conv_id", "position").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in t).encode()).hexdigest() for c, t in texts.items()}
    return texts, {r.conv_id: r.asDict() for r in report.collect()}


def test_faults_and_repaired_turns(spark):
    made_up = {
        1: [(0, "system", "Be brief."), (1, "user", "Hello?"), (2, "assistant", "Yes.")],
        2: [(0, "user", "Hello?"), (0, "user", "Hello?"), (3, "user", "Fine."), (4, None, None)],
        3: [(None, "user", " \n"), (2, "user", "Why"), (3, "assistant", "So!\t"), (9, "assistant", "So!\t")],
        4: [(None, None, ""), (None, "other", "\x0b")],
        5: [(0, "user", "é" * 50_000 + "."), (1, "user", "x" * 50_000)],
    }
    rows = [(c, turn, role, text, 1, "clash") for c, turns in made_up.items() for turn, role, text in turns]
    texts, report = repaired(spark, [*rows, (None, 1, "user", "lost.", 1, "")])
    assert texts[1] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Yes.")]
    assert texts[2] == [("user", "Hello?"), ("assistant", "Fine.")]
    keys = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {c: [r[k] for k in keys] for c, r in report.items()} == {
        1: [0, 0, 0, 0, 0, 0, "KKK"],
        2: [2, 1, 1, 0, 3, 5, "KDRD"],
        3: [5, 1, 1, 1, 2, *cheapest(["ub", "ut", "a.", "ad"])],
        4: [0, 2, 0, 0, 1, 4, "DD"],
        5: [0, 0, 0, 1, 1, *cheapest(["u.", "ut"])],
    }
    assert 4 not in texts


def test_a_conversation_of_many_runs_and_an_empty_table(spark):
    rng = random.Random(6)
    rows = [(8, i, rng.choice(["user", "assistant"]), f"Turn {i}.", 1, "") for i in range(1500)]
    texts, report = repaired(spark, rows)
    codes = "".join(role[0] + "." for _, _, role, *_ in rows)
    cost, edits = repair([codes])
    assert (report[8]["cost"], report[8]["audit"]) == (cost, edits.translate(str.maketrans("JS", "IR")))
    assert [role for role, _ in texts[8]] == ["user", "assistant"] * (len(texts[8]) // 2)
    turns, report = repair_conversations(spark, spark.createDataFrame([], SCHEMA))
    assert turns.count() == report.count() == conversation_digests(turns).count() == 0

"""Conversation repair against all possible edits. Roles and texts are made up for the tests."""

import functools
import hashlib
import random
import re

import pytest

from touchline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place int, texts string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def fault_of(text, earlier):
    rest = text.strip(" \t\n\v\f\r")
    return "blank" if not rest else "duplicate" if earlier else "truncated" if rest[-1] not in ".!?" else ""


def cheapest(turns):
    """Cost and edits of the cheapest repair, first in ASCII order, by trying every edit of every turn."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append(fault_of(text, (role, text) in seen))
        seen.add((role, text))

    @functools.cache
    def best(place, last, inserts):
        tries = [(0, "")] if place == len(turns) and last in ("", "a") else []
        if inserts < 2:
            cost, edits = best(place, NEXT[last], inserts + 1)
            tries.append((cost + 5, "I" + edits))
        if place < len(turns):
            cost, edits = best(place + 1, last, 0)
            tries.append((cost + 2, "D" + edits))
            initial, extra = turns[place][1][:1], 5 * (faults[place] == "truncated")
            if faults[place] in ("", "truncated"):
                cost, edits = best(place + 1, NEXT[last], 0)
                tries.append((cost + 1 + extra, "R" + edits))
                if initial == NEXT[last] or (initial, last) == ("s", ""):
                    cost, edits = best(place + 1, initial, 0)
                    tries.append((cost + extra, "K" + edits))
        return min(tries, default=(10**9, ""))

    return faults, *best(0, "", 0)


def made_up(draw, longest):
    texts = ["Hello.", "Why?", "and then", " ", "", "Fine!\n", "é…", "No. "]
    return [(draw.choice([None, 0, 1, 2, 3, 5, 8]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
             draw.choice(texts) + draw.choice(["", str(i) + "."])) for i in range(draw.randint(1, longest))]


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(4)
    return {i: sorted(made_up(draw, 9 if i % 10 else 150), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
            for i in range(200)}


@pytest.fixture(scope="module")
def documents(spark, talks):
    rows = [(i, turn, role, text, "x", 1, "y") for i, turns in talks.items() for turn, role, text in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_audits_match_all_edits(documents, talks):
    found = {r.conv_id: r for r in conversations.repair_audits(documents).collect()}
    assert found.keys() == talks.keys()
    for i, turns in talks.items():
        faults, cost, edits = cheapest(turns)
        numbers = [t for t, _, _ in turns if t is not None]
        row = found[i]
        assert (row.cost, row.audit) == (cost, edits)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = zip(turns, turns[1:], strict=False)
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)


def test_repaired_turns_are_sound(documents):
    audits = {r.conv_id: r for r in conversations.repair_audits(documents).collect()}
    repaired = {i: [] for i in audits}
    for row in sorted(conversations.repaired_turns(documents).collect(), key=lambda r: (r.conv_id, r.position)):
        repaired[row.conv_id].append(row)
    for i, turns in repaired.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in turns))
        assert "".join(t.edit for t in turns) == audits[i].audit.replace("D", "")
        lines = "\n".join(f"{t.role}:{t.text}" for t in turns)
        assert hashlib.sha256(lines.encode()).hexdigest() == audits[i].repaired_sha256


def test_long_conversations_cost_time_in_proportion():
    draw = random.Random(2)
    codes = bytes(draw.choice([1, 2, 1, 2, 1, 2, 0, 5, 13]) for _ in range(20_000))
    cost, edits = conversations.cheapest_edits(codes)
    assert len(edits) - edits.count("I") == len(codes)
    assert cost == 2 * edits.count("D") + edits.count("R") + 5 * edits.count("I") + 5 * sum(
        code // 4 == 3 and edit != "D" for code, edit in zip(codes, edits.replace("I", ""), strict=True))


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, "Who?", None, None, None), (None, 1, "user", None, None, None, None), (1, None, None, None, None, None, None)]
    found = {r.conv_id: r for r in conversations.repair_audits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[None].audit, found[None].blank, found[None].gaps) == ("DD", 1, 0)
    assert (found[1].audit, found[1].cost) == ("D", 2)
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_audits(empty).count() == conversations.repaired_turns(empty).count() == 0

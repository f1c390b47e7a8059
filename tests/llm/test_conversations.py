"""Repaired conversations against a search over all edits. All chat turns here are made up."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from keyfold.llm import conversations as module
from keyfold.llm.conversations import cheapest, message_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int, cost string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """The least (cost, audit, messages), going through the turns with the best edits for each last role."""

    def keep(states, last, role, cost, audit, messages):
        if role[:1] in FOLLOWS[last] and role and (role[0] not in states or (cost, audit) < states[role[0]][:2]):
            states[role[0]] = cost, audit, messages

    def inserted(states):
        for last, role in [("", "user"), ("s", "user"), ("u", "assistant"), ("a", "user"), ("u", "assistant")]:
            if last in states:
                cost, audit, messages = states[last]
                keep(states, last, role, cost + 2, audit + "I", [*messages, (role, "")])
        return states

    found = inserted({"": (0, "", [])})
    for (role, text), fault in zip(turns, faults_of(turns), strict=True):
        after = {last: (cost + 3, audit + "D", messages) for last, (cost, audit, messages) in found.items()}
        for last, (cost, audit, messages) in found.items() if fault not in ("blank", "duplicate") else ():
            cost += fault == "truncated"
            keep(after, last, role, cost, audit + "K", [*messages, (role, text)])
            for new in ("user", "assistant"):
                keep(after, last, new, cost + 2, audit + "R", [*messages, (new, text)])
        found = inserted(after)
    return min(found[last] for last in ("", "a") if last in found)


@pytest.mark.parametrize("part", [module.TURNS, 3])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, part):
    monkeypatch.setattr(module, "TURNS", part)
    draw = random.Random(8)
    texts = ["Hello there.", "Really?", "Cut off", " \n", "", None, "Yes! ", "One\x85", "Two.", "Three.", "Four!"]
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(draw.choice([1, 2, 5, 9])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conversation, draw.choice([None, turn, turn, turn + 1]), role, draw.choice(texts), 0, "x"))
    rows += [(99, k, ["user", "assistant"][k % 2], f"Turn {k // 9}.", 0, "x") for k in range(40)] + [rows[0]] * 2
    reports, messages = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = message_digests(messages).withColumnRenamed("conv_id", "own")
    got = {r.conv_id: r.asDict() for r in reports.join(digests, F.col("own").eqNullSafe(F.col("conv_id"))).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conversation, result in got.items():
        own = [(r[1], r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows if r[0] == conversation]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        cost, audit, repaired = plain_repair([r[1:] for r in own])
        faults = faults_of([r[1:] for r in own])
        numbers = {r[0] for r in own} - {None}
        initials = [r[1][:1] for r in own]
        assert (result["cost"], result["audit"]) == (cost, audit)
        assert result["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [result[name] for name in ("blank", "duplicate", "truncated")] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert result["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert result["sha256"] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()


def test_edits_of_all_short_conversations_are_the_cheapest_sound_ones():
    for roles in (roles for n in range(3) for roles in product("suax", repeat=n)):
        inserts = ["", "u", "a", "uu", "ua", "au", "aa"]
        options = [inserts]
        for role in roles:
            # Capital letters mark edits: kept, given a role, deleted.
            options += [["K" + role, "Ru", "Ra", "D"], inserts]
        sound = []
        for chosen in product(*options):
            edits = "".join(edit if edit[:1].isupper() else "".join("I" + role for role in edit) for edit in chosen)
            if re.fullmatch(r"(s?(ua)+)?", re.sub("[A-Z]", "", edits)):
                audit = re.sub("[a-z]", "", edits)
                sound.append((sum({"K": 0, "R": 2, "D": 3, "I": 2}[letter] for letter in audit), audit))
        assert cheapest("".join(roles), "-" * len(roles), module.NOBODY, module.SOUND_ENDS) == min(sound)


def test_longer_conversations_follow_the_same_rules():
    for roles in product("suax", repeat=5):
        turns = [(ROLES[role], f"Turn {k}.") for k, role in enumerate(roles)]
        assert plain_repair(turns)[:2] == cheapest("".join(roles), "-" * 5, module.NOBODY, module.SOUND_ENDS)


def test_no_turns(spark):
    reports, messages = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == messages.count() == message_digests(messages).count() == 0

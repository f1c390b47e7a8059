"""Repair of conversations whose turns are lost, repeated, empty, cut off or out of order.

A sound conversation may start with a system message, and then user and assistant take
turns, in whole pairs. The cheapest edits that lead there are a shortest path over a
lattice: how many turns are done, and who spoke last. It is searched from both ends.

Turns are sorted into parts of bounded size, so a conversation of any length is spread over
tasks. Most conversations lie in one part and are repaired at once. For others, every part
gets a table of its cheapest edits from and to every speaker, and the tables are joined.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyfold.llm.staging import staged

# Turns and characters of a part.
TURNS, CHARACTERS = 512, 4_000_000
# Characters of a text that decide which task sorts it.
SORTED_BY = 64

NOBODY, SYSTEM, USER, ASSISTANT = range(4)
# Who may speak after whom, apart from the system message at the start.
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_ENDS = (NOBODY, ASSISTANT)
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
INSERTS = tuple(("I", INSERT, last, now) for last, now in NEXT.items())
SOUND_PAIRS = {"su", "ua", "au"}

# A letter for each turn: blank, duplicate, truncated or fine.
BLANK, DUPLICATE, TRUNCATED, FINE = "bdt-"
WHITE = "\x20\x09-\x0d"
REPORT = "report struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"
MESSAGES = "messages array<struct<role: string, text: string>>"
PART = f"task int, part int, whole boolean, {REPORT}, {MESSAGES}, roles string, faults string, digests array<binary>, first long, last long, numbers int"
TABLE = "array<struct<before: int, after: int, cost: int, audit: string>>"
EDITS = f"task int, part int, edits string, speaker int, {REPORT}"


def edits(role: str, fault: str) -> tuple[tuple[str, int, int, int], ...]:
    """Edits of one turn as (letter, cost, last speaker before, and after)."""
    found = [("D", DELETE, last, last) for last in NEXT]
    if fault in (BLANK, DUPLICATE):
        return tuple(found)
    more = CUT_OFF if fault == TRUNCATED else 0
    found += [("R", REROLE + more, last, now) for last, now in NEXT.items()]
    found += [("K", more, last, now) for last, now in [*NEXT.items(), (NOBODY, SYSTEM)] if now == SPEAKERS.get(role)]
    return tuple(found)


EDITS_OF = {(role, fault): edits(role, fault) for role in "suax" for fault in (BLANK, DUPLICATE, TRUNCATED, FINE)}


def cheapest(roles: str, faults: str, entry: int, exits: Iterable[int]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one last speaker to one of ``exits``.

    Of equally cheap ones the first in order of letters. Both searches settle places by
    cost, then by turns done, since only a kept turn is free. They go on until no cheaper
    or equally cheap path can cross between them.
    """
    turns = len(roles)

    def steps(side: int, place: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        done, last = place
        at, onward = (done, 1) if side == 0 else (done - 1, -1)
        for letter, cost, before, after in EDITS_OF[roles[at], faults[at]] if 0 <= at < turns else ():
            if last == (before, after)[side]:
                yield letter, cost, (done + onward, (after, before)[side])
        for letter, cost, before, after in INSERTS:
            if last == (before, after)[side]:
                yield letter, cost, (done, (after, before)[side])

    ends = {(0, entry): (0, "")}, {(turns, last): (0, "") for last in exits}
    known, settled = (dict(ends[0]), dict(ends[1])), ({}, {})
    heaps = [[(0, 0, place) for place in sorted(side)] for side in ends]
    least = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0] < heaps[0][0])
        cost, _, place = heapq.heappop(heaps[side])
        if place in settled[side]:
            continue
        settled[side][place] = _, audit = known[side][place]
        if place in known[1 - side]:
            least = min(least, cost + known[1 - side][place][0])
        for letter, more, other in steps(side, place):
            label = cost + more, letter + audit if side else audit + letter
            if other not in known[side] or label < known[side][other]:
                known[side][other] = label
                heapq.heappush(heaps[side], (label[0], turns - other[0] if side else other[0], other))
    start, end = settled[0] | ends[0], settled[1] | ends[1]
    crossings = []
    for place, (cost, audit) in start.items():
        for letter, more, other in [("", 0, place), *steps(0, place)]:
            if other in end:
                crossings.append((cost + more + end[other][0], audit + letter + end[other][1]))
    return min(crossings, default=None)


def fault_of(text: str) -> str:
    """Whether a text is blank or cut off."""
    last = re.search(rf"([^{WHITE}])[{WHITE}]*\Z", text) if len(text) < 100 else re.search(rf"([^{WHITE}])", text[::-1])
    return BLANK if last is None else FINE if last[1] in ".!?" else TRUNCATED


def edited(turns: Sequence[tuple[str, str]], audit: str, last: int) -> tuple[list[dict[str, str]], int]:
    """Messages after the edits of ``audit``, and who spoke last."""
    messages, left = [], iter(turns)
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(left)
        if letter == "D":
            continue
        last = SPEAKERS[role[0]] if letter == "K" else NEXT[last]
        messages.append({"role": role if letter == "K" else {USER: "user", ASSISTANT: "assistant"}[last], "text": text})
    return messages, last


def report(roles: str, faults: str, gaps: int, cost: int, audit: str) -> dict[str, object]:
    counts = {name: faults.count(letter) for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:], strict=False))
    return {"gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": audit}


class Part:
    """Neighbouring turns of one conversation."""

    def __init__(self, conversation: object, number: int):
        self.conversation, self.number = conversation, number
        self.turns, self.numbers, self.characters = [], set(), 0

    def add(self, number: int | None, role: str, text: str) -> None:
        self.turns.append((role, text))
        self.characters += len(text)
        if number is not None:
            self.numbers.add(number)

    def row(self, task: int, whole: bool) -> dict[str, object]:
        """The part repaired if it is a ``whole`` conversation, else what is needed to repair it later."""
        roles = "".join(role[0] if role[:1] in SPEAKERS else "x" for role, _ in self.turns)
        faults = [fault_of(text) for _, text in self.turns]
        first, last = min(self.numbers, default=None), max(self.numbers, default=None)
        row = {"conversation": self.conversation, "task": task, "part": self.number, "whole": whole}
        if not whole:
            digests = [hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest() for role, text in self.turns]
            messages = [{"role": role, "text": text} for role, text in self.turns]
            facts = {"roles": roles, "faults": "".join(faults), "digests": digests, "first": first, "last": last, "numbers": len(self.numbers)}
            return row | facts | {"messages": messages}
        seen = set()
        for at, turn in enumerate(self.turns):
            if turn in seen and faults[at] != BLANK:
                faults[at] = DUPLICATE
            seen.add(turn)
        cost, audit = cheapest(roles, "".join(faults), NOBODY, SOUND_ENDS)
        gaps = last - first + 1 - len(self.numbers) if self.numbers else 0
        return row | {"report": report(roles, "".join(faults), gaps, cost, audit), "messages": edited(self.turns, audit, NOBODY)[0]}


def table_of(roles: str, faults: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of a part for every last speaker before and after it."""
    found = {(entry, last): cheapest(roles, faults, entry, [last]) for entry in NEXT for last in NEXT}
    return {key: edit for key, edit in found.items() if edit}


def joined(one: dict, other: dict) -> dict[tuple[int, int], tuple[int, str]]:
    """The table of two neighbouring parts."""
    found = {}
    for (entry, between), (cost, audit) in one.items():
        for last in NEXT:
            if (between, last) in other:
                more, rest = other[between, last]
                found[entry, last] = min(found.get((entry, last), (float("inf"), "")), (cost + more, audit + rest))
    return found


def repaired_parts(rows: pa.Table, schema: pa.Schema) -> pa.Table:
    """Edits of each part of one conversation, and the conversation's report beside the first."""
    parts = sorted(rows.to_pylist(), key=lambda row: (row["task"], row["part"]))
    tables = [{(e["before"], e["after"]): (e["cost"], e["audit"]) for e in part["table"]} for part in parts]
    while len(tables) > 1:
        pairs = [joined(*tables[at : at + 2]) for at in range(0, len(tables) - 1, 2)]
        tables = pairs + tables[2 * len(pairs) :]
    cost, audit = min(tables[0][NOBODY, last] for last in SOUND_ENDS if (NOBODY, last) in tables[0])
    numbered = [part for part in parts if part["numbers"]]
    gaps = 0
    if numbered:
        shared = sum(a["last"] == b["first"] for a, b in zip(numbered, numbered[1:], strict=False))
        gaps = numbered[-1]["last"] - numbered[0]["first"] + 1 - sum(part["numbers"] for part in numbered) + shared
    roles, faults = ("".join(part[name] for part in parts) for name in ("roles", "faults"))
    out, at, last = [], 0, NOBODY
    for part in parts:
        # Inserts after the last turn of a part count to the next part, if there is one.
        end = len(audit) if part is parts[-1] else at + re.match(rf"(?:I*[^I]){{{len(part['roles'])}}}", audit[at:]).end()
        out.append({"task": part["task"], "part": part["part"], "edits": audit[at:end], "speaker": last, "report": None})
        last, at = edited([(role, "") for role in part["roles"]], audit[at:end], last)[1], end
    out[0]["report"] = report(roles, faults, gaps, cost, audit)
    return pa.Table.from_pylist(out, schema)


def parts_of(turns: DataFrame) -> DataFrame:
    """``turns`` (conversation, turn, role, text) as parts, those of whole conversations already repaired."""
    schema = T.StructType([turns.schema["conversation"], *T.StructType.fromDDL(PART)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, opening = TaskContext.get().partitionId(), None, True
        ready, size, number, arrow = [], 0, 0, to_arrow_schema(schema)
        for batch in batches:
            for conversation, turn, role, text in zip(*(batch.column(name).to_pylist() for name in ("conversation", "turn", "role", "text")), strict=True):
                other = part is not None and conversation != part.conversation
                if other or (part is not None and (len(part.turns) >= TURNS or part.characters >= CHARACTERS)):
                    # What comes first in a task may have begun in the task before.
                    ready.append(part.row(task, other and not opening))
                    size += part.characters
                    opening = not other
                    part, number = None, number + 1
                    if size >= CHARACTERS or len(ready) >= 1000:
                        yield pa.RecordBatch.from_pylist(ready, arrow)
                        ready, size = [], 0
                if part is None:
                    part = Part(conversation, number)
                part.add(turn, role, text)
        if part is not None:
            ready.append(part.row(task, False))
            yield pa.RecordBatch.from_pylist(ready, arrow)

    begins = F.substring("role", 1, SORTED_BY), F.substring("text", 1, SORTED_BY)
    ranged = turns.repartitionByRange("conversation", F.asc_nulls_first("turn"), *begins)
    return staged(ranged.sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text").mapInArrow(cut, schema), "conversations")


def marked(parts: DataFrame) -> DataFrame:
    """``parts`` with faults that also tell turns seen in an earlier part, and with the parts' tables."""
    turns = parts.select("conversation", "task", "part", F.posexplode("digests").alias("at", "digest"))
    first = turns.groupBy("conversation", "digest").agg(F.min(F.struct("task", "part", "at")).alias("first")).select("first.*")
    first = first.groupBy("task", "part").agg(F.collect_set("at").alias("new"))
    repeats = F.transform(F.split("faults", ""), lambda fault, at: F.when((fault == BLANK) | F.array_contains("new", at), fault).otherwise(DUPLICATE))
    known = parts.join(first, ["task", "part"], "left").withColumn("new", F.coalesce("new", F.array().cast("array<int>")))

    def tables(roles: pd.Series, faults: pd.Series) -> pd.Series:
        found = (table_of(*pair) for pair in zip(roles, faults, strict=True))
        return pd.Series([[{"before": e, "after": x, "cost": c, "audit": a} for (e, x), (c, a) in table.items()] for table in found])

    known = known.withColumn("faults", F.array_join(repeats, "")).drop("new")
    return known.withColumn("table", F.pandas_udf(tables, TABLE)("roles", "faults"))


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Reports (one row for each conversation) and messages (one row for each part of one).

    Turns are taken in order of their numbers, nulls first, ties by role and text. A report
    counts missing numbers (gaps), blank turns, duplicates of earlier turns, truncated ones
    (no closing mark at the end), each turn under its first fault, and neighbours whose roles
    don't follow each other (illegal). ``audit`` has a letter for each edit: Keep, Rerole,
    Delete, Insert, and ``cost`` what they cost together. ``messages`` are the turns after the
    edits; the parts of a conversation are ordered by task and part.

    A null role or text counts as one space, and turns with a null id are one conversation.
    An empty table gives no rows. Other columns are ignored. An audit is one value, so a
    conversation may have up to about 10^8 turns.
    """
    text = {name: F.coalesce(F.col(column).cast("string"), F.lit(" ")) for name, column in (("role", role_col), ("text", text_col))}
    parts = parts_of(turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), *(c.alias(n) for n, c in text.items())))
    whole, cut = parts.where("whole"), parts.where("not whole")
    facts = marked(cut.select("conversation", "task", "part", "roles", "faults", "digests", "first", "last", "numbers")).drop("digests")
    schema = to_arrow_schema(T.StructType.fromDDL(EDITS))
    edits_of = staged(facts.groupBy("conversation").applyInArrow(lambda rows: repaired_parts(rows, schema), EDITS), "edits")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            done = [edited([(m["role"], m["text"]) for m in row["messages"]], row["edits"], row["speaker"])[0] for row in rows]
            at = batch.schema.get_field_index("messages")
            yield batch.set_column(at, "messages", pa.array(done, batch.schema.field(at).type)).select(columns)

    columns = ["conversation", "task", "part", "whole", "messages"]
    later = cut.select(columns).join(edits_of.select("task", "part", "edits", "speaker"), ["task", "part"]).select(*columns, "edits", "speaker")
    messages = whole.select(columns).union(later.mapInArrow(edit, whole.select(columns).schema))
    later_reports = cut.select("conversation", "task", "part").join(edits_of.where("report is not null"), ["task", "part"]).select("conversation", "report.*")
    reports = whole.select("conversation", "report.*").union(later_reports)
    return reports.withColumnRenamed("conversation", id_col), messages.withColumnRenamed("conversation", id_col)


def message_digests(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, sha256): the digest of each conversation's ``role:text`` lines, to tell whether two repairs agree.

    Conversations in several parts are read part by part, so their texts are never held together.
    """
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    whole = messages.where("whole").select(id_col, F.sha2(lines, 256).alias("sha256"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state, filled = None, None, False
        for batch in batches:
            kind = batch.schema.field(0).type

            def row(own: object, state, kind: pa.DataType = kind) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array([own], kind), pa.array([state.hexdigest()])], [id_col, "sha256"])

            for conversation, count, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if state is None or conversation != own:
                    if state is not None:
                        yield row(own, state)
                    own, state, filled = conversation, hashlib.sha256(), False
                if count:
                    state.update((("\n" if filled else "") + text).encode())
                    filled = True
        if state is not None:
            yield row(own, state)

    later = messages.where("not whole").repartition(id_col).sortWithinPartitions(id_col, "task", "part")
    return whole.union(later.select(id_col, F.size("messages").alias("count"), lines.alias("lines")).mapInArrow(digest, whole.schema))

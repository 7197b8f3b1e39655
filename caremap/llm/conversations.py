"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Rows can be kept,
given another role, deleted, or have empty turns inserted around them; blank
and repeated rows must go.

The cheapest edits are found by depth-first branch and bound over (row, last
role).  An explicit stack holds the open choices, every one with the least that
the rest can still cost; the best solution so far and a table of the best way
to reach each point cut off the others until none is left.

The search needs one letter per row, never the texts.  Texts are streamed past
the finished edits in a second pass, so that memory grows with the number of
rows of a conversation but not with their lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, ROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: After each point of a conversation, the initials that may follow: at the start, after s, after u and after a.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
ENDS = ("", "a")
NEVER = float("inf")
EDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def steps(row: tuple[str, bool, bool], last: str) -> Iterator[tuple[str, int, str]]:
    """Ways to deal with a row after the role ``last``: edit, cost, role then last."""
    initial, must_go, truncated = row
    yield "D", DELETE, last
    if not must_go:
        extra = TRUNCATED * truncated
        if initial and initial in NEXT[last]:
            yield "K", KEEP + extra, initial
        for role in ROLES:
            if role in NEXT[last]:
                yield "R", ROLE + extra, role


def inserts(last: str) -> Iterator[tuple[str, int, str]]:
    for role in ROLES:
        if role in NEXT[last]:
            yield "I", INSERT, role


def rest_costs(rows: list[tuple[str, bool, bool]]) -> list[dict[str, int]]:
    """For every point of the conversation and every last role, a lower bound of what the rows from there cost."""
    bounds = [{last: 0 if last in ENDS else NEVER for last in NEXT}]
    for at in range(len(rows), -1, -1):
        if at < len(rows):
            after = bounds[-1]
            bounds.append({last: min(cost + after[role] for _, cost, role in steps(rows[at], last)) for last in NEXT})
        here = bounds[-1]
        for _ in NEXT:  # an insertion may make another one worth while
            for last in NEXT:
                here[last] = min([here[last], *(cost + here[role] for _, cost, role in inserts(last))])
    return bounds[::-1]


def cheapest_edits(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and edits that make a conversation sound, the ASCII-least ones if several are cheapest.

    Each row has the initial of its role, whether it must go and whether it is
    truncated.  The edits are D, I, K and R in order.
    """
    bounds = rest_costs(rows)
    best_cost, best = NEVER, ""
    path: list[str] = []
    reached: dict[tuple[int, str], int] = {}
    stack = [(bounds[0][""], 0, "", 0, 0, "")]  # least total, length of the path before, edit, cost, row, last role
    while stack:
        least, depth, edit, cost, at, last = stack.pop()
        del path[depth:]
        path.append(edit)
        if least > best_cost or least == best_cost and "".join(path) > best:
            continue
        # Choices are taken cheapest first, then by letter, so whoever comes first to a point has the least edits of its cost.
        if reached.get((at, last), NEVER) <= cost:
            continue
        reached[at, last] = cost
        if at == len(rows) and last in ENDS:
            best_cost, best = cost, "".join(path)
            continue
        choices = [(at, *x) for x in inserts(last)]
        if at < len(rows):
            choices += [(at + 1, *x) for x in steps(rows[at], last)]
        open_ones = [(cost + price + bounds[row][role], len(path), letter, cost + price, row, role)
                     for row, letter, price, role in choices if bounds[row][role] < NEVER]
        stack += sorted(open_ones, reverse=True)
    return int(best_cost), best


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with what the search needs of them; NULL roles and texts count as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    visible = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    return (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("visible", visible)
            .withColumns({"digest": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")),
                          "blank": F.col("visible") == "", "truncated": ~F.substring("visible", -1, 1).isin(".", "!", "?")})
            .drop("visible"))


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest edits.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id; gaps (turn
    numbers that are missing between the first and the last); how many rows are
    blank, duplicate (role and text seen earlier) or truncated (without an end
    mark), each counted for its first fault; illegal (neighbouring roles that
    may not follow each other); cost; and audit, the edits in order: K keep,
    R other role, D delete, I insert.

    Rows are taken by turn, those without one first; rows of the same turn by
    role and a digest of role and text.  NULL roles and texts count as empty
    and a row with an empty role can't be kept as it is.  Rows without a
    conv_id form one conversation, and an empty table has none.
    """
    rows = (with_faults(turns).select("conv_id", "turn", "role", "digest", "blank", "truncated",
                                      F.substring("role", 1, 1).alias("initial"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, seen, found = None, None, []
        legal = {"su", "ua", "au"}

        def finished() -> tuple:
            counts, numbers, cheap = seen["counts"], seen["turns"], cheapest_edits(seen["rows"])
            initials = [x[0] for x in seen["rows"]]
            illegal = sum(a + b not in legal for a, b in zip(initials, initials[1:], strict=False))
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return (conv, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, *cheap)

        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("conv_id", "turn", "digest", "blank", "truncated", "initial")]
            for c, turn, digest, blank, truncated, initial in zip(*columns, strict=True):
                if seen is None or c != conv:
                    if seen is not None:
                        found.append(finished())
                    conv, seen = c, {"rows": [], "digests": set(), "turns": None,
                                     "counts": {"blank": 0, "duplicate": 0, "truncated": 0}}
                if turn is not None:  # first, last and number of distinct turns; they arrive in order
                    first, last, n = seen["turns"] or (turn, None, 0)
                    seen["turns"] = first, turn, n + (turn != last)
                key = bytes.fromhex(digest)
                fault = "blank" if blank else "duplicate" if key in seen["digests"] else "truncated" if truncated else None
                seen["digests"].add(key)
                if fault:
                    seen["counts"][fault] += 1
                seen["rows"].append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
            if len(found) > 1000:
                yield batch_of(found)
                found = []
        if seen is not None:
            found.append(finished())
        if found:
            yield batch_of(found)

    kinds = [pa.int64()] * 7 + [pa.string()]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                               names=[c.split()[0] for c in EDITS.split(", ")])

    return rows.mapInArrow(edit, EDITS)


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The conversations after their edits: conv_id, position (from 1), role, text.

    ``edits`` has conv_id and audit, as ``conversation_edits`` returns them.  A
    conversation's rows lie next to each other in one partition, in order.
    """
    none = {c: F.lit(None).cast("string") for c in ("role", "digest", "text")}
    rows = (with_faults(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text", F.lit("").alias("audit"))
            .unionByName(edits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), "audit")
                         .withColumns(none))
            .repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, position = "", 0, "", 0
        for batch in batches:
            out = []

            def put(conv: int, role: str, text: str) -> None:
                nonlocal last, position
                last, position = role[:1], position + 1
                out.append((conv, position, role, text))

            columns = [batch[c].to_pylist() for c in ("conv_id", "kind", "role", "text", "audit")]
            for conv, kind, role, text, edits_of_it in zip(*columns, strict=True):
                if kind == 0:
                    audit, at, last, position = edits_of_it, 0, "", 0
                else:
                    letter = audit[at]
                    at += 1
                    if letter == "K":
                        put(conv, role, text)
                    elif letter == "R":
                        put(conv, next_role(last), text)
                while audit[at:at + 1] == "I":  # insertions before the first row follow the audit itself
                    put(conv, next_role(last), "")
                    at += 1
            if out:
                yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], names=["conv_id", "position", "role", "text"])

    return rows.select("conv_id", "kind", "role", "text", "audit").mapInArrow(
        repair, "conv_id long, position long, role string, text string")


def next_role(last: str) -> str:
    """The role that a changed or inserted turn gets: the one that may follow ``last``."""
    return ROLES["a" if last == "u" else "u"]


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines: conv_id, repaired_sha256."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, found = None, None, []
        for batch in batches:
            for c, position, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "position", "role", "text")), strict=True):
                if position == 1:
                    if state:
                        found.append((conv, state.hexdigest()))
                    conv, state = c, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state:
            found.append((conv, state.hexdigest()))
            yield pa.record_batch([pa.array(x) for x in zip(*found, strict=True)], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")

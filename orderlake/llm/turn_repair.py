"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation alternates: an optional system turn, then user and
assistant in turn, with the assistant last.  The repair aligns the turns of a
conversation with such a string of roles (Wagner-Fischer) for each length that
can still beat the cheapest alignment so far.  That cost also bounds how far an
alignment may stray from the diagonal (Ukkonen's band).  Each alignment is traced
back to its edits, and equally cheap edits are compared letter by letter.

Costs: keep 0, change the role 2, delete 3, insert an empty turn 2; a cut-off turn
that stays adds 1.  Blank and repeated turns must go.

Long conversations are aligned in runs of turns.  What follows a run depends only on
the last role it leaves, so the cheapest edits per last role are carried on, and a
conversation of any length streams through a task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root

#: Turns aligned at once.
RUN_TURNS = 24

_SPACE = " \t\n\v\f\r"
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
#: Code of a turn that must be deleted.
_GONE = "-"


def _gap_cost(offset: int) -> int:
    """Least cost of the insertions (offset > 0) or deletions that shift an alignment."""
    return 2 * offset if offset > 0 else -3 * offset


def _align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits from ``turns`` to ``target`` and their cost, or None above ``limit``.

    A turn is the initial of its role, upper case if it is cut off.
    """
    n, m = len(turns), len(target)
    band = [d for d in range(-n, m + 1) if _gap_cost(d) + _gap_cost(m - n - d) <= limit]
    if not band:
        return None
    never = limit + 10
    rest = [[never] * (m + 2) for _ in range(n + 2)]  # cost from turn i and target place j to the ends

    def edits(i, j):
        """(letter, cost, next turn, next place), in the order of the letters."""
        if i < n:
            yield "D", 3, i + 1, j
        insertable = j < m and target[j] in _ROLES
        if insertable:
            yield "I", 2, i, j + 1
        if i < n and j < m and turns[i] != _GONE:
            late = int(turns[i].isupper())
            if turns[i].lower() == target[j]:
                yield "K", late, i + 1, j + 1
            elif insertable:
                yield "R", 2 + late, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            rest[i][j] = 0 if i == n and j == m else min(
                (cost + rest[a][b] for _, cost, a, b in edits(i, j)), default=never)
    if rest[0][0] > limit:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:
        letter, i, j = next((letter, a, b) for letter, cost, a, b in edits(i, j) if cost + rest[a][b] == rest[i][j])
        audit.append(letter)
    return rest[0][0], "".join(audit)


@lru_cache(maxsize=1 << 15)
def _repair_run(turns: str, role: str, last: bool) -> dict[str, tuple[int, str]]:
    """Cheapest (cost, edits) of a run of turns per role that it ends with.

    ``role`` is the initial of the role before the run, empty at the start.  The
    ``last`` run of a conversation must end it properly.
    """
    n, found = len(turns), {}
    most = 3 * n + 4  # delete all turns, insert two
    for length in sorted(range(n + most // 2 + 1), key=lambda m: abs(m - n)):
        for opening in ("", "s") if role == "" and length else ("",):
            target, end = opening, opening or role
            while len(target) < length:
                end = _NEXT[end]
                target += end
            if last and end not in ("", "a"):
                continue
            result = _align(turns, target, found[end][0] if end in found else most)
            if result and (end not in found or result < found[end]):
                found[end] = result
    return found


class _Audit:
    """Faults and cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.turns, self.settled, self.open = "", [], {"": (0, "")}
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.latest = self.initial = None

    def add(self, turn: int | None, role: str | None, text: str | None, repeated: bool) -> None:
        initial = (role or "")[:1]
        if self.initial is not None and self.initial + initial not in _LEGAL:
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.latest:
            self.distinct += 1
            self.latest = turn
            self.first = turn if self.first is None else self.first
        code, body = initial if initial in ("s", "u", "a") else "x", (text or "").rstrip(_SPACE)
        if not body:
            self.blank += 1
            code = _GONE
        elif repeated:
            self.duplicate += 1
            code = _GONE
        elif body[-1] not in ".!?":
            self.truncated += 1
            code = code.upper()
        if len(self.turns) == RUN_TURNS:
            self._close_run(last=False)
        self.turns += code

    def _close_run(self, last: bool) -> None:
        best = {}
        for role, (cost, audit) in self.open.items():
            for end, (more, edits) in _repair_run(self.turns, role, last).items():
                found = (cost + more, audit + edits)
                best[end] = min(best.get(end, found), found)
        # Edits that all ways share are settled, so only short ends are compared later.
        shared = os.path.commonprefix([audit for _, audit in best.values()])
        self.settled.append(shared)
        self.open = {end: (cost, audit[len(shared):]) for end, (cost, audit) in best.items()}
        self.turns = ""

    def result(self) -> tuple:
        self._close_run(last=True)
        cost, audit = min(self.open.values())
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join([*self.settled, audit])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in range(0, len(batch), 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(part, 1024).columns))


def _written(rows: Iterator[tuple], schema: pa.Schema, characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; the last column is the long one."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "") + 64
        if size >= characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                    ("role", pa.string()), ("text", pa.string())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _audit_rows(batches):
    def reports():
        current = audit = None
        for conv, turn, role, text, repeated in _rows(batches):
            if audit is None or conv != current:
                if audit:
                    yield (current, *audit.result())
                current, audit = conv, _Audit()
            audit.add(turn, role, text, repeated)
        if audit:
            yield (current, *audit.result())
    yield from _written(reports(), _REPORT)


def _edit_rows(batches):
    """Apply each conversation's edits, which come before its turns."""
    def repaired():
        audit, at, position, current = "", 0, 0, None

        def inserted():
            nonlocal at, position, initial
            while audit[at:at + 1] == "I":
                initial = _NEXT[initial]
                yield current, position, "I", None, _ROLES[initial], ""
                at, position = at + 1, position + 1

        initial = ""
        for conv, edits, turn, role, text in _rows(batches):
            if edits is not None:
                current, audit, at, position, initial = conv, edits, 0, 0, ""
                yield from inserted()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                initial = role[0] if edit == "K" else _NEXT[initial]
                yield current, position, edit, turn, role if edit == "K" else _ROLES[initial], text
                position += 1
            yield from inserted()
    yield from _written(repaired(), _TURNS)


def _digest_rows(batches):
    def digests():
        current = digest = None
        for conv, role, text in _rows(batches):
            if digest is None or conv != current:
                if digest:
                    yield current, digest.hexdigest()
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text or ''}".encode())
        if digest:
            yield current, digest.hexdigest()
    yield from _written(digests(), _DIGEST)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in schema)


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``conversations`` has one row per turn: conv_id, turn, role, text; other columns are
    ignored.  Turns are taken in the order of turn (nulls first), role and text.
    Returns one row per conv_id, a null one included:

    * ``gaps``: missing turn numbers between the first and the last one;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault, which is no text
      (null or white space), role and text seen earlier, or no closing ``.``, ``!`` or ``?``;
    * ``illegal``: neighbouring turns whose roles can't follow each other;
    * ``cost`` and ``audit``: the cheapest edits, a letter each in order (Keep, Rerole,
      Delete, Insert); of equally cheap ones, those first in the alphabet.

    Null or unknown roles can only be changed or deleted.  An empty table gives no rows.
    """
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = _turns(conversations).repartition("conv_id").withColumn("repeated", F.row_number().over(alike) > 1)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_audit_rows, _ddl(_REPORT))


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left after the edits of ``audits`` (from ``audit_conversations``).

    Returns conv_id, position (from 0), edit (K, R or I), turn (null if inserted), role and
    text.  A conversation's rows follow each other in order.
    """
    edits = audits.select("conv_id", "audit", F.lit(None).cast("bigint").alias("turn"),
                          F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = _turns(conversations).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    return edits.union(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "text").mapInArrow(_edit_rows, _ddl(_TURNS))


def repair_summary(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``, for every distinct conv_id of ``conv_ids``.

    The hash covers the repaired turns as ``role:text``, joined by line feeds.  Ids without
    any turn get zeros, an empty audit and the hash of an empty text.
    """
    checkpoint_root(conversations.sparkSession)
    audits = audit_conversations(conversations).checkpoint()
    digests = repair_conversations(conversations, audits).select("conv_id", "role", "text") \
        .mapInArrow(_digest_rows, _ddl(_DIGEST))
    ids = conv_ids.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    found = ids.join(audits, F.col("id").eqNullSafe(audits["conv_id"]), "left").drop("conv_id")
    found = found.join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left")
    return found.select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

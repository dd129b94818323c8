"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or has an optional system message followed
by pairs of user and assistant messages. Blank and repeated messages have to go;
others can be kept, given another role or deleted, and empty messages can be
inserted. The cheapest edits follow from costs computed from the last message
to the first, one number for each state a conversation can be in. Only every
so many messages, about the square root of their number, are these numbers
stored; walking forward, each block between two checkpoints is computed again.

Messages are marked in Spark, and every task reads whole conversations as a
sorted stream. It holds one byte for each message, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, CHANGE, INCOMPLETE = 3, 2, 1  # inserting or giving another role are changes
SPACES = r"[\x20\x09-\x0D]"

_NEVER = 1 << 60
# States: nothing yet, after system, after user, after assistant. The role that an inserted or
# changed message gets, the state after it, and states after messages that are kept.
_ROLES = ("user", "user", "assistant", "user")
_FORCED = (2, 2, 3, 2)
_KEPT = {ord("s"): (1, None, None, None), ord("u"): (2, 2, None, 2), ord("a"): (None, None, 3, None)}
_MUST_GO, _TRUNCATED = 1, 2
_PAIRS = (b"su", b"ua", b"au")


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs of the states when messages may be inserted first."""
    for _ in range(3):
        costs = [min(c, CHANGE + costs[after]) for c, after in zip(costs, _FORCED)]
    return tuple(costs)


_AT_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _edits(initial: int, fault: int, state: int, after: tuple[int, ...]
           ) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost of it and all later ones, next state)`` of a message, in order of initials."""
    yield "D", DELETE + after[state], state
    if fault == _MUST_GO:
        return
    extra = INCOMPLETE if fault == _TRUNCATED else 0
    kept = _KEPT.get(initial, (None,) * 4)[state]
    if kept is not None:
        yield "K", extra + after[kept], kept
    yield "R", extra + CHANGE + after[_FORCED[state]], _FORCED[state]


def _before(initial: int, fault: int, after: tuple[int, ...]) -> tuple[int, ...]:
    return _with_inserts([min(cost for _, cost, _ in _edits(initial, fault, state, after))
                          for state in range(4)])


def cheapest_edits(initials: bytes, faults: bytes) -> tuple[int, str]:
    """Total cost and initials of the edits: Delete, Insert, Keep or Rerole.

    Of equally cheap edits the first in the order of their initials is taken.
    """
    n = len(initials)
    block = isqrt(n) + 1
    costs, checkpoints = _AT_END, {n: _AT_END}
    for i in range(n - 1, -1, -1):
        costs = _before(initials[i], faults[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    state, found = 0, []
    for start in range(0, n + 1, block):
        end = min(n, start + block)
        vectors = [checkpoints[end]]
        for i in range(end - 1, start, -1):
            vectors.append(_before(initials[i], faults[i], vectors[-1]))
        vectors.append(checkpoints[start])
        for i in range(start, end + (end == n)):
            now = vectors[end - i]
            while True:
                edits = _edits(initials[i], faults[i], state, vectors[end - i - 1]) if i < n else ()
                options = [*edits, ("I", CHANGE + now[_FORCED[state]], _FORCED[state])]
                fitting = [o for o in options if o[1] == now[state]]
                if i == n and state in (0, 3):
                    break
                edit, _, state = min(fitting)
                found.append(edit)
                if edit != "I":
                    break
        if end == n:
            break
    return checkpoints[0][0], "".join(found)


def _last_mark(text: Column) -> Column:
    return F.regexp_extract(text, rf"([^\x20\x09-\x0D]){SPACES}*\z", 1)


def mark_faults(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, digest, fault, times)``: distinct messages without their texts.

    The first fault that applies: ``blank``, ``duplicate`` (role and text
    occurred before) or ``truncated`` (the last character is no full stop,
    exclamation or question mark). Equal messages are one row; all but the
    first of its ``times`` are duplicates.
    """
    last = _last_mark(F.col("text"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("earlier") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return (messages.select("conv_id", "turn", "role", F.sha2("text", 256).alias("digest"),
                            last.alias("last"))
            .groupBy("conv_id", "turn", "role", "digest", "last").agg(F.count("*").alias("times"))
            .withColumn("earlier", F.row_number().over(same))
            .select("conv_id", "turn", "role", "digest", fault.alias("fault"), "times"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


_AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audit_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema
                   ) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of each conversation of a sorted stream."""
    out: list[tuple] = []
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        initials, faults = bytearray(), bytearray()
        counts = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
        first = last = None
        turns = 0
        for _, turn, role, _, fault, times in rows:
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            initial = role[:1].encode("utf-8", "surrogatepass")
            initials += (initial if len(initial) == 1 else b"?") * times
            again = "blank" if fault == "blank" else "duplicate"
            counts[fault] += 1
            counts[again] += times - 1
            faults += bytes([_MUST_GO if fault in ("blank", "duplicate") else
                             _TRUNCATED if fault else 0]) + bytes([_MUST_GO]) * (times - 1)
        cost, audit = cheapest_edits(bytes(initials), bytes(faults))
        illegal = len(initials) - 1 - sum(initials[i:i + 2] in _PAIRS
                                          for i in range(len(initials) - 1))
        gaps = last - first + 1 - turns if turns else 0
        out.append((conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"],
                    illegal, cost, audit))
        if len(out) >= 4096:
            yield _batch(out, schema)
    yield _batch(out, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """The collected rows, which are removed from the list."""
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    rows.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                      schema=schema)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in each partition, messages in order."""
    keys = [F.asc_nulls_first(c) for c in ("conv_id", *first, "turn", "role", "digest")]
    return rows.repartition("conv_id").sortWithinPartitions(*keys)


def find_repairs(messages: DataFrame) -> DataFrame:
    """One row for each conversation of ``messages(conv_id, turn, role, text)``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` messages by their first fault, ``illegal`` neighbouring roles
    that can't follow each other; ``cost`` and ``audit`` are those of
    ``cheapest_edits``. Messages are taken by turn, missing turns first, then
    by role and a digest of the text, so repeated turns have a fixed order.
    Missing roles and texts count as empty. A role other than system, user and
    assistant can't be kept.
    """
    id_type = messages.schema["conv_id"].dataType.simpleString()
    marked = _in_order(mark_faults(_filled(messages)))
    schema = f"conv_id {id_type}, {_AUDIT}"
    return marked.mapInArrow(partial(_audit_batches, schema=_arrow_schema(schema)), schema)


def _filled(messages: DataFrame) -> DataFrame:
    return messages.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c)
                                                for c in ("role", "text")])


_REPAIRED = "place long, role string, text string"


def _apply_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema
                   ) -> Iterator[pa.RecordBatch]:
    """Messages after the edits; each conversation's stream begins with its audit."""
    out: list[tuple] = []
    size = 0
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        edits, at, state, place = next(rows)[5], 0, 0, 0

        def put(role: str, text: str, after: int) -> None:
            nonlocal state, place
            out.append((conv_id, place, role, text))
            state, place = after, place + 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(_ROLES[state], "", _FORCED[state])
                at += 1

        for *_, role, _, text in rows:
            insert()
            if edits[at] == "K":
                put(role, text, _KEPT[ord(role[0])][state])
            elif edits[at] == "R":
                put(_ROLES[state], text, _FORCED[state])
            at += 1
            size += len(text)
            if size > 1 << 22 or len(out) > 10_000:
                size = 0
                yield _batch(out, schema)
        insert()
    yield _batch(out, schema)


def repair_conversations(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages left after ``repairs``: ``(conv_id, place, role, text)``.

    Rows of a conversation come in the order of ``place`` and in one partition.
    """
    id_type = messages.schema["conv_id"].dataType.simpleString()
    nothing = [F.lit(None).cast(t).alias(n) for n, t in
               (("turn", "long"), ("role", "string"), ("digest", "string"))]
    heads = repairs.select("conv_id", F.lit(0).alias("kind"), *nothing, F.col("audit").alias("text"))
    rows = _filled(messages).select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long"),
                                    "role", F.sha2("text", 256).alias("digest"), "text")
    schema = f"conv_id {id_type}, {_REPAIRED}"
    return _in_order(heads.unionByName(rows), "kind").mapInArrow(
        partial(_apply_batches, schema=_arrow_schema(schema)), schema)


def _digest_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema
                    ) -> Iterator[pa.RecordBatch]:
    digests: list[tuple] = []
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        digest = hashlib.sha256()
        for _, place, role, text in rows:
            line = f"\n{role}:{text}" if place else f"{role}:{text}"
            digest.update(line.encode("utf-8", "surrogatepass"))
        digests.append((conv_id, digest.hexdigest()))
        if len(digests) >= 4096:
            yield _batch(digests, schema)
    yield _batch(digests, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the ``role:text`` lines of ``repair_conversations``.

    Reads its rows as they lie; conversations without a message have no row.
    """
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"
    return repaired.mapInArrow(partial(_digest_batches, schema=_arrow_schema(schema)), schema)

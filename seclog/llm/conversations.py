"""Repairing the structure of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Edits lead there turn by turn: K keeps a turn, R gives it
the role that fits, D deletes it, I inserts an empty turn.  Turns read so far
and the role written last make a lattice of edits; its cheapest path is found
by Dijkstra's search from both ends at once.  The searches go on until no
further path of the least cost can cross, and of all of them the one whose
edits come first in the alphabet is taken.

Long conversations are searched in stretches.  A stretch is solved between any
two roles at its ends, and the stretches are then chained.
"""

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from seclog.functions.rowstreams import read_rows, write_rows
from seclog.session import shared_dir

# What was written last: nothing, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
STATES = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)
# Role initials that may follow each.
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
# The role given to a changed or inserted turn.
WRITTEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
STRETCH = 64

Label = tuple[int, str]  # cost and edits


@dataclass(frozen=True)
class Costs:
    """What edits cost; ``insert`` must be above 0.  ``truncated`` is added for
    a turn that ends without a full stop and is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _edits(mark: str, state: str, costs: Costs) -> Iterator[tuple[str, int, str]]:
    """Edits of one turn after ``state``: initial, cost and what is then last.

    ``mark`` is the role's initial and the turn's fault.
    """
    role, fault = mark
    yield "D", costs.delete, state
    if fault not in (BLANK, DUPLICATE):
        extra = costs.truncated if fault == TRUNCATED else 0
        if role in FOLLOWS[state]:
            yield "K", extra, role
        yield "R", costs.rerole + extra, WRITTEN[state]


class _Search:
    """One end's search.  Nodes are (turns read, last role written)."""

    def __init__(self, starts: list[tuple[int, str]], steps: Callable, join: Callable[[str, str], str]):
        self.steps, self.join = steps, join
        self.best: dict[tuple[int, str], Label] = {node: (0, "") for node in starts}
        self.heap = [(0, "", node) for node in starts]
        heapq.heapify(self.heap)

    def next_cost(self) -> float:
        return self.heap[0][0] if self.heap else float("inf")

    def advance(self) -> tuple[int, str]:
        """Settle the cheapest node and reach on from it."""
        cost, edits, node = heapq.heappop(self.heap)
        if self.best[node] == (cost, edits):
            for edit, price, there in self.steps(node):
                label = (cost + price, self.join(edits, edit))
                if there not in self.best or label < self.best[there]:
                    self.best[there] = label
                    heapq.heappush(self.heap, (*label, there))
        return node


@lru_cache(maxsize=50_000)
def cheapest_edits(marks: tuple[str, ...], first: str, last: tuple[str, ...], costs: Costs) -> Label | None:
    """Least cost, and of all edits at that cost the first in the alphabet, that
    lead from ``first`` to one of ``last``; None if nothing does."""
    n = len(marks)

    def onwards(node):
        at, state = node
        if at < n:
            for edit, price, then in _edits(marks[at], state, costs):
                yield edit, price, (at + 1, then)
        yield "I", costs.insert, (at, WRITTEN[state])

    def backwards(node):
        at, state = node
        for before in STATES:
            if at:
                for edit, price, then in _edits(marks[at - 1], before, costs):
                    if then == state:
                        yield edit, price, (at - 1, before)
            if WRITTEN[before] == state:
                yield "I", costs.insert, (at, before)

    forward = _Search([(0, first)], onwards, lambda edits, edit: edits + edit)
    reverse = _Search([(n, state) for state in last], backwards, lambda edits, edit: edit + edits)
    least = float("inf")
    while forward.heap or reverse.heap:
        # Paths that cost as much as the best may still cross until this is above it.
        if forward.next_cost() + reverse.next_cost() > least:
            break
        side, other = (forward, reverse) if forward.next_cost() <= reverse.next_cost() else (reverse, forward)
        node = side.advance()
        for seen in (node, *(there for _, _, there in side.steps(node))):
            if seen in other.best and seen in side.best:
                least = min(least, side.best[seen][0] + other.best[seen][0])
    crossings = [
        (cost + reverse.best[node][0], edits + reverse.best[node][1])
        for node, (cost, edits) in forward.best.items()
        if node in reverse.best
    ]
    return min(crossings, default=None)


def repair_edits(marks: list[str], costs: Costs = Costs(), stretch: int = STRETCH) -> Label:
    """Cost and edits that make a whole conversation sound."""
    if len(marks) <= stretch:
        return cheapest_edits(tuple(marks), START, COMPLETE, costs)
    settled: list[str] = []
    ends: dict[str, Label] = {START: (0, "")}
    for at in range(0, len(marks), stretch):
        part = tuple(marks[at : at + stretch])
        reached: dict[str, Label] = {}
        for state, (cost, edits) in ends.items():
            for last in STATES:
                found = cheapest_edits(part, state, (last,), costs)
                label = found and (cost + found[0], edits + found[1])
                if label and (last not in reached or label < reached[last]):
                    reached[last] = label
        # Edits that all candidates agree on are put aside.
        common = len(os.path.commonprefix([edits for _, edits in reached.values()]))
        settled.append(next(iter(reached.values()))[1][:common])
        ends = {state: (cost, edits[common:]) for state, (cost, edits) in reached.items()}
    cost, edits = min(ends[state] for state in COMPLETE if state in ends)
    return cost, "".join(settled) + edits


def _columns(turns: DataFrame) -> DataFrame:
    """Only what is needed; a null role or text is an empty one."""
    return turns.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )


def _mark(copy: Column) -> Column:
    """Role initial and first fault of a turn; ``copy`` numbers equal turns."""
    initial = F.left("role", F.lit(1))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(ending == "", BLANK)
        .when(copy > 1, DUPLICATE)
        .when(~ending.isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)


def plan_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits to mend it.

    conv_id; gaps (turn numbers missing between the smallest and largest);
    blank, duplicate and truncated turns by their first fault; illegal (adjacent
    roles that may not follow each other); cost and audit, the edits' initials.

    Turns are taken by ``turn``, nulls first, then by role and text.  A null
    conv_id is a conversation of its own.  Conversations are sorted on disk if
    need be; what is held of one is two letters a turn.  No turns, no row.
    """
    rows = _columns(turns)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    marked = (
        rows.repartition("conv_id")
        .withColumn("copy", F.row_number().over(copies))
        .select("conv_id", "turn", F.row_number().over(in_order).alias("place"), _mark(F.col("copy")).alias("mark"))
    )
    number = F.col("turn")
    per_conversation = marked.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("bigint").alias("gaps"),
        F.array_sort(F.collect_list(F.struct("place", "mark"))).alias("marks"),
    )

    @pandas_udf("blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
    def repair(conversations: pd.Series) -> pd.DataFrame:
        found = []
        for joined in conversations:
            marks = [joined[i : i + 2] for i in range(0, len(joined), 2)]
            faults = joined[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(joined[::2], joined[2::2]))
            counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
            found.append((*counts, illegal, *repair_edits(marks, costs)))
        return pd.DataFrame(found, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    marks = F.array_join("marks.mark", "")
    return per_conversation.select("conv_id", "gaps", repair(marks).alias("r")).select("conv_id", "gaps", "r.*")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan_repairs``: conv_id, step (from 1),
    role and text.

    Each conversation's edits are sorted before its turns, so both stream
    through a task together and no conversation is held in memory.  A
    conversation's rows stay side by side and in order.
    """
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))]
    edits = plans.select("conv_id", "audit", *nothing)
    rows = _columns(turns).withColumn("audit", F.lit(None).cast("string")).select(*edits.columns)
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "text"]
    together = edits.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order)
    schema = StructType.fromDDL("conv_id bigint, step bigint, role string, text string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[tuple]:
            for conversation, group in groupby(read_rows(batches), key=lambda row: row[0]):
                state, step = START, 0
                for edit in next(group)[1]:
                    role, text = ("", "") if edit == "I" else next(group)[2:]
                    if edit == "D":
                        continue
                    state = role[:1] if edit == "K" else WRITTEN[state]
                    step += 1
                    yield conversation, step, role if edit == "K" else ROLE_NAMES[state], text

        yield from write_rows(edited(), schema)

    streamed = together.select("conv_id", "audit", "role", "text")
    return streamed.mapInArrow(apply, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, joined by newlines.

    ``repaired`` must hold each conversation's rows side by side and in order,
    as ``repaired_turns`` returns them.
    """
    schema = StructType.fromDDL("conv_id bigint, sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, group in groupby(read_rows(batches), key=lambda row: row[0]):
                whole = sha256()
                for _, step, role, text in group:
                    whole.update(f"{chr(10) if step > 1 else ''}{role}:{text}".encode())
                yield conversation, whole.hexdigest()

        yield from write_rows(digests(), schema)

    return repaired.mapInArrow(digest, schema)


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """(plans, repaired turns) of all conversations; the plans are kept, so
    both come from one search."""
    shared_dir(turns.sparkSession)
    plans = plan_repairs(turns, costs).checkpoint()
    return plans, repaired_turns(turns, plans)

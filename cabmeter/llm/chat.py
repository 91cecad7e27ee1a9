"""Repair of the order of roles in conversations, and rendering for training.

A legal conversation is an optional system turn, then user and assistant in
turn, ending with the assistant. Each turn of a conversation may be kept, given
another role, merged into the turn before, or preceded by empty turns; dynamic
programming over the automaton of legal turns finds the cheapest repair.

The cost of a stretch of turns is a small matrix (from each state to each state),
and matrices of neighbouring stretches multiply. So a conversation of any length
can lie across many partitions: each partition sums up its stretch, the sums
settle the states at the seams, and each partition then repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import cut

ROLES = ["system", "user", "assistant"]
START = 3  # state before the first turn; states 0 to 2 are the role of the latest turn
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant"}
RELABEL, RELABEL_UNKNOWN, MERGE, INSERT = 4.0, 1.0, 1.0, 3.0
# The empty turns needed to go legally from a state to a turn of a role; other steps are impossible.
INSERTED = {(START, 0): [], (START, 1): [], (START, 2): [1], (0, 1): [], (0, 2): [1], (1, 2): [], (2, 1): []}
# The empty turns needed to end after a state.
ENDING = {START: [], 0: [1, 2], 1: [2], 2: []}
REPAIRED = "conversation string, turn long, position long, role string, repair string, text string"


def step_costs(role: int) -> np.ndarray:
    """``[from, to]``: cost of one turn of ``role`` (3 if unknown) that is given the role ``to``."""
    out = np.full((4, 4), np.inf)
    for to in range(3):
        relabel = 0.0 if to == role else RELABEL_UNKNOWN if role == 3 else RELABEL
        for at in range(4):
            if at == to:
                out[at, to] = relabel + MERGE
            elif (at, to) in INSERTED:
                out[at, to] = relabel + INSERT * len(INSERTED[at, to])
    return out


STEPS = np.stack([step_costs(role) for role in range(4)])
END = np.array([INSERT * len(ENDING[state]) for state in range(4)])
NOTHING = np.where(np.eye(4, dtype=bool), 0.0, np.inf)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Costs of one stretch of turns after another."""
    return (first[:, :, None] + second[None]).min(axis=1)


def role_number(role: str | None) -> int:
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES else 3


def best_roles(roles: list[int], start: int, end: int | None) -> list[int]:
    """The cheapest legal role for each turn, from state ``start`` to state ``end`` (None: to a legal end)."""
    cost, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for role in roles:
        options = cost[:, None] + STEPS[role]
        back.append(options.argmin(axis=0))
        cost = options.min(axis=0)
    state = int((cost + END).argmin()) if end is None else end
    out = []
    for before in reversed(back):
        out.append(state)
        state = int(before[state])
    return out[::-1]


def seam_states(stretches: list[tuple[int, str, np.ndarray]]) -> dict[tuple[int, str], tuple[int, int | None]]:
    """Start and end state of each stretch ``(partition, conversation, costs)`` of a conversation
    that lies across partitions."""
    out: dict[tuple[int, str], tuple[int, int | None]] = {}
    by: dict[str, list] = {}
    for stretch in sorted(stretches, key=lambda s: s[0]):
        by.setdefault(stretch[1], []).append(stretch)
    for conversation, parts in by.items():
        cost, back = np.where(np.arange(4) == START, 0.0, np.inf), []
        for _, _, matrix in parts:
            options = cost[:, None] + matrix
            back.append(options.argmin(axis=0))
            cost = options.min(axis=0)
        state = int((cost + END).argmin())
        for n, (at, _, _) in reversed(list(enumerate(parts))):
            before = int(back[n][state])
            out[at, conversation] = (before, state if n < len(parts) - 1 else None)
            state = before
    return out


def clean(text: str | None) -> str:
    """A turn's text, with the template's own marks made harmless."""
    return (text or "").replace("<|", "< |")


def repair(turns: list[tuple], start: int, end: int | None) -> Iterator[tuple]:
    """``(turn, role, repair, text)`` of each rendered piece of a stretch of ``(turn, role, text)``."""
    given = [role_number(role) for _, role, _ in turns]
    state = start

    def opened(role: int) -> str:
        return ("" if state == START else "<|end|>\n") + f"<|{ROLES[role]}|>\n"

    for (turn, _, text), had, role in zip(turns, given, best_roles(given, start, end)):
        if role == state:
            yield turn, ROLES[role], "merged", "\n\n" + clean(text)
            continue
        for empty in INSERTED[state, role]:
            yield None, ROLES[empty], "inserted", opened(empty)
            state = empty
        yield turn, ROLES[role], "kept" if had == role else "relabelled", opened(role) + clean(text)
        state = role
    if end is None:
        for empty in ENDING[state]:
            yield None, ROLES[empty], "inserted", opened(empty)
            state = empty
        yield None, ROLES[state], "closed", "<|end|>\n"


def repair_conversations(df: DataFrame, conversation: Column, turn: Column, role: Column, text: Column,
                         partitions: int | None = None) -> DataFrame:
    """The rendered pieces of each repaired conversation.

    Returns ``(conversation, turn, position, role, repair, text)``: the texts of a
    conversation in order of ``position`` are its rendering. ``repair`` tells what
    became of a turn: kept, relabelled, merged into the one before, inserted
    (``turn`` is null then), or closed for the final mark. Turns are taken in
    order of ``turn`` (nulls first), ties by role and text; repeated turns count
    each. Unknown and null roles get the role that fits best, null texts are
    empty, and a null conversation is one of its own.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(conversation.cast("string").alias("conversation"), turn.cast("long").alias("turn"),
                     role.cast("string").alias("role"), text.cast("string").alias("text"),
                     F.monotonically_increasing_id().alias("tie"))
    # Ranges of the full order split even one conversation; writing them fixes the partitions.
    order = ["conversation", "turn", "role", "text", "tie"]
    ranged = cut(rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("tie"))

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and the last conversation of a partition, which may go on in others."""
        ends, current, matrix = [], None, None
        for batch in batches:
            for name, had in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if matrix is None or name != current:
                    ends = [*ends[:1], (current, matrix)] if matrix is not None else ends
                    current, matrix = name, NOTHING
                matrix = chain(matrix, STEPS[role_number(had)])
        if matrix is not None:
            ends = [*ends[:1], (current, matrix)]
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()] * len(ends), "conversation": pa.array([c for c, _ in ends], pa.string()),
                "costs": [m.ravel().tolist() for _, m in ends]})

    # At most two rows for each partition.
    found = ranged.select("conversation", "role").mapInArrow(costs, "part long, conversation string, costs array<double>").collect()
    seams = spark.sparkContext.broadcast(
        seam_states([(r["part"], r["conversation"], np.array(r["costs"]).reshape(4, 4)) for r in found]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        position, current, turns, pieces = part << 33, None, [], []

        def finish() -> None:
            nonlocal position
            for turn, *rest in repair(turns, *seams.value.get((part, current), (START, None))):
                pieces.append((current, turn, position, *rest))
                position += 1
            turns.clear()

        def to_batch() -> pa.RecordBatch:
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)],
                                              names=[c.split()[0] for c in REPAIRED.split(", ")])

        for batch in batches:
            for name, *one in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and name != current:
                    finish()
                    if len(pieces) >= 10_000:
                        yield to_batch()
                        pieces.clear()
                current = name
                turns.append(one)
        if turns:
            finish()
            yield to_batch()

    return ranged.select("conversation", "turn", "role", "text").mapInArrow(render, REPAIRED)

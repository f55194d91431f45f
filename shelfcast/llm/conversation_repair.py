"""Repair conversations at minimum edit cost into an optional system turn followed by complete user-assistant pairs.

Rows are shuffled once, by conversation, and each partition is then processed in two streaming passes.

1. The backward pass runs a dynamic program in descending turn order. It tracks four numbers: the minimum
   cost-to-go from each grammar state. These carry over between Arrow batches, and each row is annotated with
   16 bits of backpointers.
2. Spark's external sort reverses the partition. It keeps the backpointers in memory when they fit and spills
   to disk for very large conversations, so Python never holds more than one batch.
3. The forward pass follows the backpointers from the start state. Each selects the lexicographically smallest
   minimum-cost move, so the result is the lexicographically smallest minimum-cost edit script.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lag,
    lit,
)

from shelfcast.errors import SettingsError
from shelfcast.functions.logic import first_match
from shelfcast.llm.frames import column, text_bytes

DELETE, INSERT, KEEP, REROLE = "DIKR"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Grammar states, the role each state expects, and state transitions keyed by role initial.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _PLACES = range(4)
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_CLOSING_INSERTS = (0, 2, 1, 0)
# Candidate edit sequences for one row, in ASCII order. A third insert would reach the same state as the first.
_MOVES = sorted(
    INSERT * inserts + edit for inserts in range(3) for edit in (DELETE, KEEP, REROLE)
)
_POINTER_BITS = 4

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 512
_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_EDITS_SCHEMA = """conv_id string, step long, edit string, turn string, role binary, text binary, fault string,
    gap long, illegal boolean, cost long"""
_REPORT_SCHEMA = (
    "conv_id string, "
    + "".join(f"{name} long, " for name in _COUNTS)
    + "audit string, repaired_sha256 string"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free, and ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise SettingsError(
                "edits must cost at least 1, and a truncated row at least 0"
            )

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of editing, or inserting before, a row with the given fault."""
        if edit in (DELETE, INSERT):
            return self.delete if edit == DELETE else self.insert
        return self.rerole * (edit == REROLE) + self.truncated * (fault == TRUNCATED)


class _Edit(NamedTuple):
    conv_id: str | None
    step: int
    edit: str
    turn: str | None
    role: bytes | None
    text: bytes
    fault: str | None
    gap: int
    illegal: bool
    cost: int


class ConversationRepair:
    """Repair every conversation in a DataFrame of turns with numeric or string conversation IDs.

    A row's fault is the first match among ``blank`` (only whitespace), ``duplicate`` (same role and text as an earlier
    row in the conversation) and ``truncated`` (last word does not end in one of ``.!?``). Blank and duplicate rows are
    always deleted. Other rows can be kept, deleted, or reassigned to the user or assistant role, and empty user or
    assistant turns can be inserted. Roles are matched by their initial, and an empty conversation is valid. Ties
    between minimum-cost edit scripts are broken by the ASCII order of their codes ``D``, ``I``, ``K`` and ``R``.

    Null turn numbers sort first, and rows with the same turn number are ordered by role, then text. A null text is
    blank, a null role is never valid, and null IDs form one conversation. Repeated rows count as duplicates. Texts and
    conversations are evaluated in full, regardless of length. Other columns are ignored whatever their names, and
    empty input produces empty output.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        conv_id: str = "conv_id",
        turn: str = "turn",
        role: str = "role",
        text: str = "text",
    ) -> None:
        df = turns.select(
            column(conv_id).alias("conv_id"),
            column(turn).cast("long").alias("turn"),
            column(role).cast("string").cast("binary").alias("role"),
            text_bytes(text).alias("text"),
        )
        self._costs = costs
        self._id_type = df.schema["conv_id"].dataType
        flagged_df = _with_faults(df.repartition("conv_id"))
        desc_df = flagged_df.sortWithinPartitions(
            "conv_id", *map(desc_nulls_last, ("turn", "role", "text", "seen"))
        )
        # Cast to string because pandas converts integer columns that contain nulls to floats.
        desc_df = desc_df.drop("seen").withColumns(
            {name: col(name).cast("string") for name in ("conv_id", "turn")}
        )
        schema = f"{desc_df.schema.toNullable().toDDL()}, pointers short, position long"
        backpointers_df = desc_df.mapInPandas(
            partial(_compute_backpointers, costs), schema
        )
        self._rising = backpointers_df.sortWithinPartitions(desc("position"))

    def edits(self) -> DataFrame:
        """Return the edit scripts: one row per input row or inserted turn, numbered by ``step`` per conversation.

        Each row has the ``edit``, its ``cost``, the resulting ``role`` and ``text``, and the input's ``turn`` and
        ``fault``. ``gap`` counts the turn numbers missing before the row, and ``illegal`` flags an invalid role
        transition from the previous row.
        """
        costs = self._costs

        def generate_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return _to_batches(_follow_backpointers(costs, batches), attrgetter("text"))

        edits_df = self._with_ids(
            self._rising.mapInPandas(generate_edits, _EDITS_SCHEMA)
        )
        column_types = {"turn": "long", "role": "string", "text": "string"}
        return edits_df.withColumns(
            {name: col(name).cast(dtype) for name, dtype in column_types.items()}
        )

    def turns(self) -> DataFrame:
        """Return repaired ``conv_id, turn, role, text`` rows. Turn numbers increase, with gaps for deleted rows."""
        return (
            self.edits()
            .where(col("edit") != DELETE)
            .selectExpr("conv_id", "step AS turn", "role", "text")
        )

    def report(self, expected_ids: DataFrame | None = None) -> DataFrame:
        """Return each conversation's fault counts, total ``cost``, edit codes (``audit``) and ``repaired_sha256``.

        The digest is computed over the repaired ``role:text`` lines. IDs in the single-column ``expected_ids`` that
        are missing from the input are reported as empty conversations.
        """
        costs = self._costs

        def summarize_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            scripts = groupby(
                _follow_backpointers(costs, batches), attrgetter("conv_id")
            )
            return _to_batches(
                (_summarize_edits(*script) for script in scripts),
                lambda summary: summary[-2],
            )

        report_df = self._with_ids(
            self._rising.mapInPandas(summarize_partition, _REPORT_SCHEMA)
        )
        if expected_ids is None:
            return report_df
        expected_df = expected_ids.toDF("expected").distinct()
        joined_df = report_df.join(
            expected_df, col("conv_id").eqNullSafe(col("expected")), "full"
        )
        defaults = (col("expected"), *map(lit, _summarize_edits(None, ())[1:]))
        return joined_df.select(
            *(
                coalesce(name, value).alias(name)
                for name, value in zip(report_df.columns, defaults)
            )
        )

    def _with_ids(self, df: DataFrame) -> DataFrame:
        return df.withColumn("conv_id", col("conv_id").cast(self._id_type))


def _with_faults(df: DataFrame) -> DataFrame:
    """Add ``seen`` and ``fault``. Duplicates are found with a window sort, which can spill, unlike an in-memory set."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy(
        asc_nulls_first("turn")
    )
    text = col("text").cast("string")
    rules = {
        BLANK: ~text.rlike(r"[^\x20\x09-\x0D]"),
        DUPLICATE: col("seen"),
        TRUNCATED: ~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"),
    }
    flagged_df = df.withColumn("seen", lag(lit(True), 1, False).over(duplicate_window))
    return flagged_df.withColumn("fault", first_match(rules))


def _next_state(state: int, edit: str, initial: str) -> int | None:
    """Return the state after applying ``edit`` to a row with this role initial, or None if the grammar forbids it."""
    if edit == DELETE:
        return state
    return _TRANSITIONS[state].get(
        initial if edit == KEEP else _EXPECTED_ROLES[state][0]
    )


def _role_initial(role: bytes | None) -> str:
    return chr(role[0]) if role else ""


def _backward_step(
    costs: EditCosts, to_go: tuple[int, ...], initial: str, fault: str | None
) -> tuple[tuple, int]:
    """Given the costs-to-go after a row, return the costs-to-go before it and the bit-packed best move per state.

    Only relative costs matter, and these are bounded by a few edits, so there are few distinct inputs to cache.
    """

    def iter_candidates(start_state: int) -> Iterator[tuple[int, int]]:
        for move_index, move in enumerate(_MOVES):
            state = start_state
            for edit in move:
                state = _next_state(state, edit, initial)
            if state is not None and (
                move[-1] == DELETE or fault not in (BLANK, DUPLICATE)
            ):
                yield sum(costs.of(edit, fault) for edit in move) + to_go[
                    state
                ], move_index

    totals, moves = zip(*(min(iter_candidates(state)) for state in _PLACES))
    pointers = sum(move << _POINTER_BITS * state for state, move in enumerate(moves))
    return tuple(total - min(totals) for total in totals), pointers


def _compute_backpointers(
    costs: EditCosts, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    cached_step = cache(partial(_backward_step, costs))
    terminal_costs = tuple(costs.insert * inserts for inserts in _CLOSING_INSERTS)
    current_id = None
    to_go = terminal_costs
    position = 0
    for batch in batches:
        pointers = np.empty(len(batch), np.uint16)
        for row_index, (conv_id, role, fault) in enumerate(
            zip(batch["conv_id"], batch["role"], batch["fault"])
        ):
            if conv_id != current_id:
                current_id, to_go = conv_id, terminal_costs
            to_go, pointers[row_index] = cached_step(to_go, _role_initial(role), fault)
        yield batch.assign(
            pointers=pointers.view(np.int16), position=position + np.arange(len(batch))
        )
        position += len(batch)


def _follow_backpointers(
    costs: EditCosts, batches: Iterator[pd.DataFrame]
) -> Iterator[_Edit]:
    rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
    for conv_id, turns in groupby(rows, attrgetter("conv_id")):
        yield from _build_edit_script(costs, conv_id, turns)


def _build_edit_script(
    costs: EditCosts, conv_id: str | None, turns: Iterable
) -> Iterator[_Edit]:
    state, steps, prev_turn, prev_initial = _START, count(), None, None

    def make_insert() -> _Edit:
        return _Edit(
            conv_id,
            next(steps),
            INSERT,
            None,
            _EXPECTED_ROLES[state].encode(),
            b"",
            None,
            0,
            False,
            costs.insert,
        )

    for row in turns:
        initial = _role_initial(row.role)
        gap = 0 if prev_turn is None else max(int(row.turn) - int(prev_turn) - 1, 0)
        illegal = prev_initial is not None and prev_initial + initial not in (
            "su",
            "ua",
            "au",
        )
        for edit in _MOVES[
            (row.pointers >> _POINTER_BITS * state) % (1 << _POINTER_BITS)
        ]:
            if edit == INSERT:
                yield make_insert()
            else:
                role = _EXPECTED_ROLES[state].encode() if edit == REROLE else row.role
                cost = costs.of(edit, row.fault)
                yield _Edit(
                    conv_id,
                    next(steps),
                    edit,
                    row.turn,
                    role,
                    row.text,
                    row.fault,
                    gap,
                    illegal,
                    cost,
                )
            state = _next_state(state, edit, initial)
        prev_turn, prev_initial = row.turn, initial
    for _ in range(_CLOSING_INSERTS[state]):
        yield make_insert()
        state = _next_state(state, INSERT, "")


def _summarize_edits(conv_id: str | None, script: Iterable[_Edit]) -> tuple:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    for edit in script:
        counts[edit.fault] += 1
        counts["gaps"] += edit.gap
        counts["illegal"] += edit.illegal
        counts["cost"] += edit.cost
        audit.append(ord(edit.edit))
        if edit.edit != DELETE:
            digest.update(b"%s%s:%s" % (separator, edit.role, edit.text))
            separator = b"\n"
    return (
        conv_id,
        *(counts[name] for name in _COUNTS),
        audit.decode(),
        digest.hexdigest(),
    )


def _to_batches(
    rows: Iterable[tuple], get_payload: Callable[[tuple], str | bytes]
) -> Iterator[pd.DataFrame]:
    """Batch rows into pandas DataFrames of about ``_BATCH_BYTES``, based on payload length. Columns are positional."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(tuple(row))
        buffer_bytes += len(get_payload(row)) + _ROW_BYTES
        if buffer_bytes >= _BATCH_BYTES:
            yield pd.DataFrame(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pd.DataFrame(buffer)

"""Render conversations for training after a minimum-cost repair of their role sequences.

A conversation that is too long for one row is split into parts. Each part is reduced to a matrix of
transition costs between every pair of role automaton states. These small matrices determine the
boundary states, so the parts can be repaired in parallel while the result stays globally optimal.
"""

import re
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct, trim, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.joins import salted_join
from tillwatch.llm.role_repair import (
    ASSISTANT,
    ROLE_NAMES,
    START,
    STATES,
    SYSTEM,
    UNKNOWN,
    USER,
    RepairCosts,
    viterbi_decode,
    get_closing_roles,
    fillers,
)
from tillwatch.llm.tasks import Batches, map_batches, sanitize_text
from tillwatch.operators.ordered import KeyOrder
from tillwatch.storage.scratch import materialize

# Common names for the three roles in chat datasets.
_ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "ai", "bot", "gpt", "model"),
}

# Fixed overhead added to each turn's character count, so the number of turns per part is also bounded.
_TURN_WEIGHT = 256
_TURN_ORDER = ["position", "role", "text_hash"]
_PARTS_PER_BATCH = 256

_RENDERED_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "text": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        "roles": pa.list_(pa.string()),
        **dict.fromkeys(
            ["n_turns", "n_merged", "n_relabelled", "n_inserted"], pa.int64()
        ),
        "repair_cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. `joint` is the separator between merged turns.

    Any of the `markers` found in a turn's text is escaped by inserting a space after its first
    character, so the text cannot open or close a message.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defuse(self, text: str) -> str:
        return (
            self._marker.sub(lambda match: f"{match[0][0]} {match[0][1:]}", text)
            if self.markers
            else text
        )

    @cached_property
    def _marker(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.markers)))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_size: int = 1 << 22,
) -> DataFrame:
    """Repair and render conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    A valid conversation is an optional system message followed by alternating user and assistant messages,
    ending with the assistant. No text is dropped or truncated. Returns one row per `conv_id`, with `part` 0:

    - `text`, and the `roles` of its messages;
    - `assistant_spans`: the code point ranges to train on. They cover each assistant message and its
      closing delimiter, excluding inserted messages;
    - `n_turns`, `n_merged`, `n_relabelled`, `n_inserted` and the total `repair_cost`.

    A conversation longer than about `part_size` characters is split across several rows. Concatenate
    their texts in `part` order to get the full rendering.

    Null text is treated as empty, and a null or unknown role is assigned the lowest-cost role. Turns with
    a null `turn` sort last; ties are ordered by role (system, user, assistant), then by text hash.
    Rows are deduplicated, and all rows with a null `conv_id` form one conversation. Ties between
    equal-cost repairs go to the one with the earlier role at the later turn. Empty input returns no rows,
    and extra columns are ignored.
    """
    role = lit(UNKNOWN)
    for code, aliases in _ROLE_ALIASES.items():
        role = when(lower(trim("role")).isin(*aliases), code).otherwise(role)
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.select(
        struct(col("conv_id").alias("id")).alias("chat"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("position"),
        role.alias("role"),
        sanitize_text("text").alias("text"),
    ).select(
        "*",
        *aliased_columns(
            text_hash="xxhash64(text)", weight=f"length(text) + {_TURN_WEIGHT}L"
        ),
    )

    length_flags = rows.groupBy("chat").agg(
        *aliased_columns(is_long=f"sum(weight) > {part_size}")
    )
    long_chats = materialize(length_flags.where("is_long"))
    default_states = {"first": lit(START), "last": lit(None).cast("int")}
    if long_chats.isEmpty():
        parts = _collect_turns(rows.withColumn("part", lit(0))).withColumns(
            default_states
        )
    else:
        rows = salted_join(rows, long_chats, ["chat"], spread_by="position")
        parts = _collect_turns(
            rows.where("is_long IS NULL").withColumn("part", lit(0))
        ).withColumns(default_states)
        parts = parts.unionByName(
            _split_into_parts(rows.where("is_long"), costs, part_size)
        )

    schema = from_arrow_schema(_RENDERED_SCHEMA).add(
        "conv_id", rows.schema["chat"].dataType["id"].dataType
    )
    rendered = map_batches(
        parts.withColumn("chat", col("chat.id")),
        partial(_render_parts, template, costs),
        schema,
    )
    return rendered.select("conv_id", *_RENDERED_SCHEMA.names)


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns_expr = (
        f"sort_array(collect_set(struct({', '.join(_TURN_ORDER)}, text)))"
    )
    parts = turns.groupBy("chat", "part").agg(*aliased_columns(turns=sorted_turns_expr))
    return parts.selectExpr(
        "chat", "part", "turns.role AS roles", "turns.text AS texts"
    )


def _split_into_parts(
    turns: DataFrame, costs: RepairCosts, part_size: int
) -> DataFrame:
    """Split long conversations into parts with a start state (`first`) and end state (`last`, null for the final part)."""
    turns = materialize(turns.distinct())
    cumulative = KeyOrder.of(turns, ["chat"], _TURN_ORDER).running_sums(
        turns, reached="weight"
    )
    parts = materialize(
        _collect_turns(
            cumulative.selectExpr("*", f"(reached - weight) DIV {part_size} AS part")
        )
    )

    def compute_transition_costs(batches: Batches) -> Batches:
        for batch in batches:
            cost_matrices = [
                costs.crossing(roles.as_py()).ravel() for roles in batch["roles"]
            ]
            yield batch.drop_columns("roles").append_column(
                "crossing", pa.array(cost_matrices, pa.list_(pa.float64()))
            )

    def decode_boundary_states(chat: pa.Table) -> pa.Table:
        chat = chat.sort_by("part")
        cost_matrices = (
            chat["crossing"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATES), len(STATES))
        )
        boundaries = viterbi_decode(cost_matrices, START, costs.endings)[:-1]
        states = {
            "first": pa.array([START, *boundaries], pa.int32()),
            "last": pa.array([*boundaries, None], pa.int32()),
        }
        return pa.table({"chat": chat["chat"], "part": chat["part"]} | states)

    key_schema = f"chat {parts.schema['chat'].dataType.simpleString()}, part bigint"
    part_costs = map_batches(
        parts.select("chat", "part", "roles"),
        compute_transition_costs,
        f"{key_schema}, crossing array<double>",
    )
    states = part_costs.groupBy("chat").applyInArrow(
        decode_boundary_states, f"{key_schema}, first int, last int"
    )
    return parts.join(states, ["chat", "part"])


def _render_parts(
    template: ChatTemplate, costs: RepairCosts, batches: Batches
) -> Batches:
    @lru_cache(maxsize=512)
    def repair_roles(
        input_roles: bytes, start_state: int, end_state: int | None
    ) -> list[int]:
        end_costs = (
            costs.endings
            if end_state is None
            else np.where(np.array(STATES) == end_state, 0, np.inf)
        )
        return viterbi_decode(costs.steps[list(input_roles)], start_state, end_costs)

    for batch in batches:
        for start in range(0, len(batch), _PARTS_PER_BATCH):
            parts = batch[start : start + _PARTS_PER_BATCH]
            rendered = [
                _render(
                    part,
                    repair_roles(bytes(part["roles"]), part["first"], part["last"]),
                    template,
                    costs,
                )
                for part in parts.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA).append_column(
                "conv_id", parts["chat"]
            )


class _TranscriptBuilder:
    """Builds a transcript incrementally. A message stays open until the next begins, so turns can be merged into it."""

    def __init__(self, template: ChatTemplate, state: int):
        self.state = state
        self.pieces = []
        self.spans = []
        self.roles = []
        self.inserted = 0
        self._template = template
        self._length = 0
        self._is_trained = state == ASSISTANT

    def begin(self, role: int, is_inserted: bool = False) -> None:
        self.close()
        self._is_trained = False
        self.write(self._template.opening.format(role=ROLE_NAMES[role]))
        self.state, self._is_trained = role, role == ASSISTANT and not is_inserted
        self.roles.append(ROLE_NAMES[role])
        self.inserted += is_inserted

    def close(self) -> None:
        if self.state != START:
            self.write(self._template.closing)

    def write(self, text: str) -> None:
        start, self._length = self._length, self._length + len(text)
        self.pieces.append(text)
        if self._is_trained and text:
            is_contiguous = self.spans and self.spans[-1][1] == start
            self.spans.append(
                (self.spans.pop()[0] if is_contiguous else start, self._length)
            )


def _render(
    part: dict, roles: list[int], template: ChatTemplate, costs: RepairCosts
) -> dict:
    transcript = _TranscriptBuilder(template, part["first"])
    n_merged = 0
    cost = 0.0
    for input_role, role, text in zip(part["roles"], roles, part["texts"]):
        cost += costs.steps[input_role, transcript.state, role]
        if costs.merges(transcript.state, role):
            transcript.write(template.joint)
            n_merged += 1
        else:
            for filler in fillers(transcript.state, role):
                transcript.begin(filler, is_inserted=True)
            transcript.begin(role)
        transcript.write(template.defuse(text))
    if part["last"] is None:
        cost += costs.endings[transcript.state]
        for closing_role in get_closing_roles(transcript.state):
            transcript.begin(closing_role, is_inserted=True)
        transcript.close()
    return {
        "part": part["part"],
        "text": "".join(transcript.pieces),
        "assistant_spans": transcript.spans,
        "roles": transcript.roles,
        "n_turns": len(roles),
        "n_merged": n_merged,
        "n_relabelled": sum(
            input_role != role for input_role, role in zip(part["roles"], roles)
        ),
        "n_inserted": transcript.inserted,
        "repair_cost": cost,
    }

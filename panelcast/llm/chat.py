"""Render conversations for training, after a minimum-cost repair of their role sequence.

A typical conversation is repaired (``role_repair``) and rendered as one row. One that is too large
for a single task is split into parts. Each part computes its cost for every pair of entry and final
states, a second dynamic programming pass over these small cost tables selects the boundary states,
and the parts are then rendered independently. Both paths produce the same repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from panelcast.llm import role_repair
from panelcast.llm.role_repair import (
    ASSISTANT,
    START,
    TOOL,
    USER,
    EditCosts,
    Transition,
)
from panelcast.llm.running_totals import with_prefix_sums
from panelcast.llm.shipping import ship_library
from panelcast.operators.joins import LookupTable
from panelcast.sources.storage import Workspace, materialize

# Role aliases commonly found in chat datasets.
_ROLE_ALIASES = {
    "human": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
    "function": TOOL,
}

_TURN_OVERHEAD_BYTES = 256
_PARTS_PER_BATCH = 512

_SPAN_TYPE = pa.struct(
    {"turn": pa.int64(), "role": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_TRANSITION_TYPE = pa.struct(
    {"entry": pa.string(), "final": pa.string(), "cost": pa.int64()}
)
_RENDERED_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "part": pa.int64(), "text": pa.string()}
    | {"roles": pa.list_(pa.string()), "spans": pa.list_(_SPAN_TYPE)}
    | dict.fromkeys(
        ["n_turns", "n_merged", "n_relabelled", "n_inserted", "cost"], pa.int64()
    )
    | {"n_escaped": pa.int64()}
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, and the separator for merged turns. Defaults to ChatML.

    ``markers`` are the special tokens that delimit messages. They must not appear in turn text.
    """

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        """Escape each marker in ``text`` by inserting a space after its first character."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: EditCosts = EditCosts(),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    Each row has the rendered ``text``, the message ``roles``, the edit counts and ``cost``, and
    ``spans``: each turn's final role and character offsets in ``text``, for building a loss mask. A
    conversation larger than ``part_bytes`` is split into rows whose texts concatenate in ``part``
    order.

    Turns are never dropped or truncated, but any template markers in them are escaped and counted
    in ``n_escaped``, to prevent message injection.

    Role matching ignores case and surrounding whitespace, and unknown or null roles are relabelled.
    Null text is treated as empty. Null turn numbers sort last, ties are broken by content hash, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    ship_library(turns.sparkSession)
    role = col("role").cast("string")
    text = coalesce(col("text").cast("string"), lit(""))
    turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("chat"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            col("turn").cast("bigint").alias("turn"),
            xxhash64(role, text).alias("content"),
        ).alias("place"),
        role.alias("role"),
        text.alias("text"),
    )
    turn_bytes = octet_length("text").cast("bigint") + _TURN_OVERHEAD_BYTES
    chat_sizes = turns.groupBy("chat").agg(F.sum(turn_bytes).alias("chat_bytes"))
    long_chats = LookupTable(chat_sizes.where(col("chat_bytes") > part_bytes), "chat")

    if long_chats.rows.isEmpty():
        parts = _group_whole_chats(turns)
    else:
        joined_df = long_chats.join_to(turns, spread_by="place")
        long_chat_turns = joined_df.where("chat_bytes is not null").drop("chat_bytes")
        parts = _group_whole_chats(joined_df.where("chat_bytes is null"))
        parts = parts.unionByName(
            _split_chats(long_chat_turns, turn_bytes, part_bytes, costs)
        )
    render = partial(_render_parts, template=template, costs=costs)
    return parts.mapInArrow(render, from_arrow_schema(_RENDERED_SCHEMA))


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("place", "role", "text"))).alias("turns")


def _group_whole_chats(turns: DataFrame) -> DataFrame:
    single_part_cols = {
        "part": expr("0L"),
        "entry": lit(START),
        "final": expr("string(null)"),
    }
    return (
        turns.groupBy("chat").agg(_collect_sorted_turns()).withColumns(single_part_cols)
    )


def _split_chats(
    turns: DataFrame, turn_bytes: Column, part_bytes: int, costs: EditCosts
) -> DataFrame:
    """Split chats into parts with ``entry`` and ``final`` states (a chat's last ``final`` is null)."""

    @arrow_udf(from_arrow_type(pa.list_(_TRANSITION_TYPE)))
    def transitions_udf(parts: pa.Array) -> pa.Array:
        transitions = [
            role_repair.compute_transitions(list(map(_normalize_role, part)), costs)
            for part in parts.to_pylist()
        ]
        return pa.array(transitions, pa.list_(_TRANSITION_TYPE))

    def assign_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("cut")
        part_transitions = (
            [Transition(**record) for record in records.as_py()]
            for records in parts["crossings"]
        )
        states = role_repair.find_boundary_states(part_transitions, costs)
        return pa.table(
            {
                "conv_id": parts["conv_id"],
                "cut": parts["cut"],
                "part": pa.array(range(len(parts)), pa.int64()),
                "entry": states[:-1],
                "final": pa.array([*states[1:-1], None], pa.string()),
            }
        )

    with Workspace(turns.sparkSession, "chats") as work:
        turns = work.save(
            turns.withColumn("row", monotonically_increasing_id()), "turns"
        )
        turns = with_prefix_sums(
            turns, work, ["chat"], ["place", "row"], bytes_before=turn_bytes
        )
        part_key = expr(f"bytes_before div {part_bytes}").alias("cut")
        parts = materialize(
            turns.groupBy("chat", part_key).agg(_collect_sorted_turns()), "chat-parts"
        )
    states = (
        parts.select(
            "chat.conv_id", "cut", transitions_udf("turns.role").alias("crossings")
        )
        .groupBy("conv_id")
        .applyInArrow(
            assign_boundary_states,
            "conv_id long, cut long, part long, entry string, final string",
        )
        .select(struct("conv_id").alias("chat"), "cut", "part", "entry", "final")
    )
    return parts.join(materialize(states, "chat-states"), ["chat", "cut"]).drop("cut")


def _normalize_role(name: str | None) -> str:
    name = (name or "").strip().lower()
    return _ROLE_ALIASES.get(name, name)


def _render_parts(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PARTS_PER_BATCH):
            parts = batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
            rendered = [_render_part(part, template, costs) for part in parts]
            yield pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA)


def _render_part(part: dict, template: ChatTemplate, costs: EditCosts) -> dict:
    """Render one part, deferring each message's suffix so that a later part can merge into it."""
    input_roles = [_normalize_role(turn["role"]) for turn in part["turns"]]
    edits = role_repair.repair_roles(input_roles, costs, part["entry"], part["final"])
    closing_roles = (
        () if part["final"] else role_repair.get_closing_roles(edits[-1].role)
    )
    fragments = []
    roles = []
    spans = []
    length = 0
    n_escaped = 0

    def open_message(role: str) -> str:
        follows_message = roles or part["entry"] != START
        roles.append(role)
        return (template.ending if follows_message else "") + template.opening.format(
            role=role
        )

    for turn, edit in zip(part["turns"], edits):
        if edit.merged:
            prefix = template.joiner
        else:
            prefix = "".join(open_message(role) for role in (*edit.inserted, edit.role))
        text = template.escape(turn["text"])
        n_escaped += len(text) - len(turn["text"])
        fragments += [prefix, text]
        start = length + len(prefix)
        length = length + len(prefix) + len(text)
        spans.append((turn["place"]["turn"], edit.role, start, length))
    fragments += [
        *map(open_message, closing_roles),
        "" if part["final"] else template.ending,
    ]

    return {
        "conv_id": part["chat"]["conv_id"],
        "part": part["part"],
        "text": "".join(fragments),
        "roles": roles,
        "spans": spans,
        "n_turns": len(edits),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(
            edit.role != role for edit, role in zip(edits, input_roles)
        ),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(closing_roles),
        "cost": sum(edit.cost for edit in edits) + costs.insert * len(closing_roles),
        "n_escaped": n_escaped,
    }

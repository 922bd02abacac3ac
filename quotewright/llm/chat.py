r"""Rebuild conversations from their event logs and render them for training, using only Spark SQL functions.

A log has one row per event: ``conv_id``, ``seq`` (its order in the conversation), ``turn`` (the number of the message
it applies to), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message`` starts a turn, optionally with initial text;
- ``delta`` appends streamed text;
- ``edit`` and ``regenerate`` replace the text; ``regenerate`` is usually empty and followed by new deltas;
- ``delete`` removes the turn, unless a later ``message``, ``edit`` or ``regenerate`` restores it.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from quotewright.functions.expressions import aliased_columns, over

RESET_EVENTS = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 512

_TURN_KEY = ["conv_id", "turn"]


def _escape_regex(marker: str) -> str:
    return rf"\Q{marker}\E"


@dataclass(frozen=True)
class ChatTemplate:
    r"""The markers that delimit a turn, rendered as ``start``, role, ``separator``, text, ``end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after a marker's ``<``, as in ``<\/turn>``.
    Escaped content contains no markers, so it cannot inject a fake turn.
    """

    start: str = "<turn>"
    separator: str = "<says>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if len(set(markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "the markers must differ, and each must be a name in angle brackets"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in ``text``."""
        marker_pattern = "|".join(_escape_regex(marker[1:]) for marker in astuple(self))
        return regexp_replace(text, rf"\\|<(?={marker_pattern})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into its final messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn is replayed independently from its last reset event, so each group collects only one final message.
    Row order does not matter, and duplicate events are applied once. Ties on ``seq`` are ordered with deltas last,
    then by kind and text; a null ``seq`` sorts first. The latest non-null role is used. Null texts and roles become
    empty strings, a null id or turn is treated as a regular key value, and unknown event kinds are
    ignored.
    """
    event = struct(
        "seq", (col("kind") == "delta").alias("appends"), "kind", "text", "role"
    )
    known_events = events.filter(col("kind").isin("delta", *RESET_EVENTS)).select(
        *_TURN_KEY, event.alias("event")
    )
    latest_cols = aliased_columns(
        reset=f"max(if(event.appends, NULL, event)) {over(_TURN_KEY)}",
        role=f"(max(if(event.role IS NULL, NULL, event)) {over(_TURN_KEY)}).role",
    )
    return (
        known_events.select("*", *latest_cols)
        .filter("reset IS NULL OR (reset.kind != 'delete' AND event >= reset)")
        .groupBy(*_TURN_KEY, *aliased_columns(role="coalesce(role, '')"))
        .agg(
            *aliased_columns(text="array_join(sort_array(collect_set(event)).text, '')")
        )
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render final messages as ``conv_id``, ``part``, ``formatted`` and ``loss_mask``.

    Conversations are split into parts of ``turns_per_part`` consecutive turn numbers to bound row size. Concatenating
    the parts in order gives the full conversation, with a null turn in the last part. The loss mask lists the ``start``
    (zero-based) and ``length`` of each ``loss_role`` text in ``formatted``, measured in code points.
    """
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.separator)
    )
    turns = messages.select(
        "conv_id",
        expr(f"coalesce(turn DIV {turns_per_part}, {2**63 - 1}) AS part"),
        "turn",
        (col("role") == loss_role).alias("learned"),
        header.alias("header"),
        template.escape(col("text")).alias("body"),
    ).withColumn("rendered", concat("header", "body", lit(template.end + "\n")))
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = coalesce(F.sum(length("rendered")).over(preceding_window), lit(0)) + length(
        "header"
    )
    span = when(
        col("learned"),
        struct(start.alias("start"), length("body").cast("long").alias("length")),
    )
    return (
        turns.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            array_join(
                sort_array(collect_list(struct("turn", "rendered"))).rendered, ""
            ).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
    )


def format_conversations(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), **render_options
) -> DataFrame:
    """Replay an event log and render it. Returns no rows if the log is empty or all of its turns were deleted."""
    return render_messages(replay_events(events), template, **render_options)


def parse_rendered_conversations(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``formatted`` into ``turns`` (role and text) and add ``loss_text``, the text covered by the loss mask."""

    def parse_turn(turn: Column) -> Column:
        fields = split(
            substr(turn, lit(len(template.start) + 1)),
            _escape_regex(template.separator),
        )
        return struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    raw_turns = array_remove(split("formatted", _escape_regex(template.end + "\n")), "")
    loss_texts = transform(
        "loss_mask", lambda span: substr("formatted", span.start + 1, span.length)
    )
    return rendered.withColumns(
        {
            "turns": transform(raw_turns, parse_turn),
            "loss_text": template.unescape(array_join(loss_texts, "")),
        }
    )

"""Tests for chat log event replay and rendering. All turns are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from quotewright.llm.chat import (
    ChatTemplate,
    replay_events,
    format_conversations,
    parse_rendered_conversations,
)
from tests.frames import make_df, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan

EVENTS_SCHEMA = (
    "conv_id BIGINT, seq BIGINT, turn BIGINT, kind STRING, role STRING, text STRING"
)


def test_replays_deltas_edits_and_regenerations_regardless_of_arrival_order(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "A draft"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Ha"),
        (1, "delta", None, " ha"),
        (1, "delta", None, " ha"),
        (1, "typing", None, "ignored"),
        (1, None, None, "ignored"),
        (2, "message", "user", "Oops"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (3, "delete", "user", None),
        (3, "edit", None, "Back"),
        (4, "delta", None, "never opened"),
    ]
    events = [(1, seq, *event) for seq, event in enumerate(history)] * 2
    events += [
        (None, 5, None, "delta", None, "b"),
        (None, 5, None, "edit", "x", "a"),
        (None, None, None, "delta", "y", "c"),
    ]
    random.Random(0).shuffle(events)
    assert rows_of(
        replay_events(
            make_df(spark, EVENTS_SCHEMA, events).selectExpr(
                "*", "1 AS log", "2 AS last_reset"
            )
        )
    ) == [
        (None, None, "x", "ab"),
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Ha ha ha"),
        (1, 3, "user", "Back"),
        (1, 4, "", "never opened"),
    ]


def test_loss_mask_covers_exactly_the_escaped_assistant_text(spark):
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [
            (1, 0, 0, "message", "user", "😀?"),
            (1, 1, 1, "message", "assistant", r"\ </turn>"),
        ],
    )
    formatted = format_conversations(events)
    ((_, _, text, ((start, length),)),) = formatted.collect()
    assert (
        text
        == "<turn>user<says>😀?</turn>\n"
        + r"<turn>assistant<says>\\ <\/turn></turn>"
        + "\n"
    )
    assert text[start : start + length] == r"\\ <\/turn>"
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(formatted))
    assert format_conversations(events.limit(0)).collect() == []


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_arbitrary_roles_and_texts_round_trip_across_parts(spark, template):
    rng = random.Random(0)
    fragments = [
        template.start,
        template.separator,
        template.end,
        template.end[:-1],
        "\\",
        "<",
        ">",
        "\n",
        "$1",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *("".join(rng.choices(fragments, k=i % 7)) for i in range(300)),
    ]
    turns = [
        (rng.choice(["user", "assistant", "assistant", None, text]), text)
        for text in texts
    ]
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [(1, i, i, "message", *turn) for i, turn in enumerate(turns)],
    )
    parts = (
        parse_rendered_conversations(
            format_conversations(events, template, turns_per_part=100), template
        )
        .sort("part")
        .collect()
    )
    assert len(parts) == 4
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assert "".join(part.loss_text for part in parts) == "".join(
        text or "" for role, text in turns if role == "assistant"
    )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(start="###")

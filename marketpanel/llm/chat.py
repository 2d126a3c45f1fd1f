"""Chat training examples, reconstructed from an event log with DataFrame functions only.

The log has one row per event: ``conv_id``, the message's ``turn`` and ``message_id``, a
sequence number ``seq``, and ``kind``, ``role`` and ``text``.

==============  ==========================================================
``message``     creates a message with its initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  replaces the response; later deltas append to the new text
``delete``      deletes the message until it is recreated or edited
==============  ==========================================================

Merging events is associative, so the log is aggregated in two stages: first within ranges of
sequence numbers, then across ranges. No task has to collect all events of a conversation.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.sql import literal

EVENTS_PER_RUN = 1024
TURNS_PER_EXAMPLE = 1024

# Chat template: the token that starts an example, and each role's opening and closing markers.
# Any other role name is written between the first two FALLBACK_ROLE_MARKERS.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)

_EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_MESSAGE_KEY = ["conv_id", "turn", "message_id"]
_REPLAY_EVENTS_SQL = """aggregate(
    sort_array(collect_set(struct({order}, change))).change,
    named_struct('appends', true, 'role', string(NULL), 'text', '', 'deleted', false),
    (before, next) -> named_struct(
        'appends', before.appends AND next.appends,
        'role', coalesce(next.role, before.role),
        'text', IF(next.appends, before.text || next.text, next.text),
        'deleted', IF(next.appends, before.deleted, next.deleted))) AS change"""


def replay_events(events: DataFrame) -> DataFrame:
    """Return the final messages: ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``.

    Redelivered events are deduplicated. Extra columns and events of unknown or null kind are
    ignored. Events are ordered by ``seq``, nulls first; ties put deltas last, then sort by role and
    text. Null text is treated as empty, and the role is the last non-null one, if any. Null is a
    valid conversation, turn or message id. An empty log returns no rows.
    """
    change = F.expr(
        "struct(kind = 'delta' AS appends, string(role) AS role, "
        "coalesce(string(text), '') AS text, kind = 'delete' AS deleted)"
    )
    return (
        events.filter(F.col("kind").isin(*_EVENT_KINDS))
        .select(*_MESSAGE_KEY, "seq", change.alias("change"))
        .groupBy(*_MESSAGE_KEY, F.expr(f"seq div {EVENTS_PER_RUN}").alias("run"))
        .agg(F.expr(_REPLAY_EVENTS_SQL.format(order="seq")))
        .groupBy(*_MESSAGE_KEY)
        .agg(F.expr(_REPLAY_EVENTS_SQL.format(order="run")))
        .selectExpr(*_MESSAGE_KEY, "inline(array(change))")
        .filter("NOT deleted")
        .select(*_MESSAGE_KEY, "role", "text")
    )


def render_examples(
    messages: DataFrame, turns_per_example: int = TURNS_PER_EXAMPLE
) -> DataFrame:
    """Render training examples: ``conv_id``, ``part``, formatted ``text`` and ``loss_spans``.

    Messages are ordered by turn, nulls last, then by message id. Conversations are split into a
    new part every ``turns_per_example`` turns to bound the row size. The loss spans (zero-based
    ``start`` and ``length``, in code points) cover only the assistant's text.
    """
    role = F.coalesce("role", F.lit(""))
    body = escape(F.coalesce("text", F.lit("")))
    prefix = F.concat(
        F.lit(FALLBACK_ROLE_MARKERS[0]), escape(role), F.lit(FALLBACK_ROLE_MARKERS[1])
    )
    suffix = F.lit(FALLBACK_ROLE_MARKERS[2])
    for name, markers in ROLE_MARKERS.items():
        prefix = F.when(role == name, markers[0]).otherwise(prefix)
        suffix = F.when(role == name, markers[1]).otherwise(suffix)
    turn = F.struct(
        "turn",
        "message_id",
        prefix.alias("opening"),
        body.alias("body"),
        suffix.alias("closing"),
        (role == "assistant").alias("learned"),
    )
    spans_sql = f"""aggregate(
        turns,
        named_struct(
            'at', {len(BOS_TOKEN)}, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
        (done, t) -> named_struct(
            'at', done.at + length(t.opening) + length(t.body) + length(t.closing),
            'spans', IF(t.learned, array_append(done.spans, named_struct(
                'start', done.at + length(t.opening), 'length', length(t.body))), done.spans))
    ).spans"""
    texts_sql = "transform(turns, t -> t.opening || t.body || t.closing)"
    return (
        messages.groupBy(
            "conv_id", F.expr(f"turn div {turns_per_example}").alias("part")
        )
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .selectExpr(
            "conv_id",
            "part",
            f"{literal(BOS_TOKEN)} || array_join({texts_sql}, '') AS text",
            f"{spans_sql} AS loss_spans",
        )
    )


def format_conversations(
    events: DataFrame, turns_per_example: int = TURNS_PER_EXAMPLE
) -> DataFrame:
    """Build training examples from an event log with ``replay_events`` and ``render_examples``."""
    return render_examples(replay_events(events), turns_per_example)


def escape(text: Column) -> Column:
    r"""Escape control strings with a backslash: ``</s>`` becomes ``<\/s>``.

    Already escaped ones get another backslash, so escaping is reversible. Other text is unchanged.
    """
    patterns = (
        rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(text, "|".join(patterns), r"$0\\")


def unescape(text: Column) -> Column:
    patterns = (
        rf"(?<={re.escape(marker[0])})\\(?=\\*{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.when(
        text.contains("\\"), F.regexp_replace(text, "|".join(patterns), "")
    ).otherwise(text)


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of turns, each with ``role`` and ``text``."""
    prefix_pattern = "|".join(
        re.escape(markers[0])
        for markers in (*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS)
    )

    def strip_markers(turn: Column, prefix: str, suffix: str) -> Column:
        return F.substring(
            turn, len(prefix) + 1, F.length(turn) - len(prefix) - len(suffix)
        )

    def build_turn(role: Column, body: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    def parse_turn(turn: Column) -> Column:
        content = strip_markers(
            turn, FALLBACK_ROLE_MARKERS[0], FALLBACK_ROLE_MARKERS[2]
        )
        parsed = build_turn(
            *(
                F.substring_index(content, FALLBACK_ROLE_MARKERS[1], side)
                for side in (1, -1)
            )
        )
        for role, markers in ROLE_MARKERS.items():
            role_turn = build_turn(F.lit(role), strip_markers(turn, *markers))
            parsed = F.when(turn.startswith(markers[0]), role_turn).otherwise(parsed)
        return parsed

    return F.transform(
        F.array_remove(F.split(text, f"(?={prefix_pattern})"), BOS_TOKEN), parse_turn
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by an example's loss spans."""
    span_texts = F.transform(
        spans, lambda span: F.substring(text, span["start"] + 1, span["length"])
    )
    return F.array_join(
        F.transform(span_texts, lambda span_text: unescape(span_text)), ""
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute audit digests for each conversation by parsing its formatted text.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the text in the loss spans; and
    ``formatted_chars``. SHA-256 does not support partial aggregation, so this report, unlike the
    examples, requires each conversation to fit in one row.
    """
    text = F.col("text")
    lines = F.transform(
        parse_turns(text), lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
    )
    parsed_part = F.struct(
        F.col("part").isNull(),
        "part",
        lines.alias("lines"),
        extract_loss_text(text, F.col("loss_spans")).alias("loss"),
    )
    return (
        examples.groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
            F.sum(F.length(text)).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "bigint(size(flatten(parts.lines))) AS n_turns",
            "sha2(array_join(flatten(parts.lines), ''), 256) AS turns_sha256",
            "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
            "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
            "formatted_chars",
        )
    )

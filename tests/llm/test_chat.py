"""Tests for chat event replay and formatting. All conversations are synthetic."""

import hashlib
import random
import re

from marketpanel.llm import chat
from tests.llm.corpus import table, collect_sorted_tuples, with_clashing_columns

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"


def test_formats_streamed_edited_and_regenerated_conversation(spark):
    event_log = [
        (0, "message", "user", "Tea?"),
        (1, "message", "assistant", "N"),
        (1, "delta", None, "o."),
        (0, "edit", None, "Coffee? </s>"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Yes, "),
        (1, "delta", None, "please."),
        (1, "rating", None, "good"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
    ]
    rows = [(7, turn, 0, seq, *event) for seq, (turn, *event) in enumerate(event_log)]
    events_df = with_clashing_columns(table(spark, rows[::-1] * 2, EVENT_SCHEMA))
    examples_df = chat.format_conversations(events_df)
    expected_text = r"<s>[INST]Coffee? <\/s>[/INST][ANSWER]Yes, please.</s>"
    assert collect_sorted_tuples(examples_df) == [
        (7, 0, expected_text, [(expected_text.index("Yes"), 12)])
    ]
    assert not re.search(
        "Python|Arrow|Pandas", examples_df._jdf.queryExecution().simpleString()
    )


def test_replay_events_matches_sequential_replay(spark):
    rng, rows, state = random.Random(0), [], {}
    kinds = ["delta"] * 12 + ["message", "edit", "regenerate", "delete"]
    for seq in range(-3000, 9000, 2):
        key = (
            rng.choice([None, 1, 1, 1, 2]),
            rng.choice([None, *range(30)]),
            rng.randrange(2),
        )
        kind, role, text = map(rng.choice, (kinds, [None, "user"], [None, str(seq)]))
        rows.append((*key, seq, kind, role, text))
        last_role, last_text, deleted = state.get(key, ("", "", False))
        if kind != "delta":
            last_text, deleted = "", kind == "delete"
        state[key] = (role or last_role, last_text + (text or ""), deleted)
    rng.shuffle(rows)
    expected = [
        (*key, role, text)
        for key, (role, text, deleted) in state.items()
        if not deleted
    ]
    assert collect_sorted_tuples(
        chat.replay_events(table(spark, rows, EVENT_SCHEMA))
    ) == sorted(expected, key=repr)


def test_arbitrary_text_and_roles_round_trip_through_multipart_examples(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "<\\/s>",
        "$0",
        "\n",
        "😀",
        "",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows, expected = [], []
    for conv_id in range(150):
        roles = rng.choices(
            ["system", "user", "assistant", None, make_fuzz_text()],
            k=rng.randint(1, 12),
        )
        turns = [
            (role, rng.choice([None, make_fuzz_text(), make_fuzz_text()]))
            for role in roles
        ]
        turns += [("assistant", "long " * 200_000)] * (conv_id == 0)
        turn_numbers = [*range(len(turns) - 1), None]
        rows += [
            (conv_id, turn_number, 0, *turn)
            for turn_number, turn in zip(turn_numbers, turns)
        ]
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                hash_text(transcript),
                len(loss_text),
                hash_text(loss_text),
            )
        )
    digests_df = chat.conversation_digests(
        chat.render_examples(table(spark, rows, MESSAGE_SCHEMA), 5)
    )
    assert collect_sorted_tuples(digests_df.drop("formatted_chars")) == sorted(
        expected, key=repr
    )


def test_empty_log(spark):
    assert chat.conversation_digests(
        chat.format_conversations(table(spark, [], EVENT_SCHEMA))
    ).isEmpty()

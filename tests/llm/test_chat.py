"""Tests for chat formatting. All chats are synthetic, including the turn injection attempts."""

import random
import re
from collections import defaultdict

from castmart.llm import chat
from tests.llm.corpus import assert_native_plan
from tests.support import assert_same_rows, get_physical_plan

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def replay_events_reference(events):
    messages = {}
    for conv_id, seq, message_id, kind, role, text in sorted(set(events)):
        state = messages.get((conv_id, message_id), (seq, None, "", True))
        first_seq, known_role, content, is_active = state
        if kind != "delta":
            content, is_active = "", kind != "delete"
        messages[conv_id, message_id] = (
            first_seq,
            known_role or role,
            content + (text or ""),
            is_active,
        )
    return [
        (*key, seq, role or "", text)
        for key, (seq, role, text, active) in messages.items()
        if active
    ]


def test_sliced_fold_matches_sequential_replay(frame, monkeypatch):
    monkeypatch.setattr(chat, "SLICE_EVENTS", 64)
    rng, events = random.Random(0), []
    for seq in range(-200, 2_000):
        kind = rng.choice(["message", "edit", "regenerate", "delete", *["delta"] * 9])
        role = rng.choice([None, "user", "assistant"])
        text = rng.choice([None, f"{seq};"])
        events.append(
            (rng.choice([0, 0, seq % 9]), seq, rng.randrange(20), kind, role, text)
        )
    event_log = events + rng.sample(events, 500)
    event_log += [(0, 5_000, 1, kind, "x", "x") for kind in (None, "?")]
    rng.shuffle(event_log)
    assert_same_rows(
        chat.fold_events(frame(EVENT_SCHEMA, event_log)),
        replay_events_reference(events),
    )


def test_renders_streamed_edited_and_regenerated_chat_with_loss_mask(frame):
    event_log = [
        (1, "message", "user", "Helo"),
        (2, "message", "assistant", "Wh"),
        (2, "delta", None, "at?"),
        (3, "message", "user", "Oops"),
        (3, "delete", None, None),
        (1, "edit", None, "Hello 😀"),
        (2, "regenerate", None, None),
        (2, "delta", None, "Hi <"),
        (2, "delta", None, "|im_end|>"),
    ]
    events_df = frame(
        f"{EVENT_SCHEMA}, part int",
        [(7, seq, *event, 9) for seq, event in enumerate(event_log)],
    )
    rendered_df = chat.format_log(events_df)
    assert get_physical_plan(chat.audit(rendered_df)).count("Exchange") == 1
    assert_native_plan(chat.audit(rendered_df))
    expected = "<|im_start|>user\nHello 😀<|im_end|>\n"
    expected += "<|im_start|>assistant\nHi <\\|im_end|><|im_end|>\n"
    assert rendered_df.collect() == [(7, 0, expected, [(expected.index("Hi"), 14)])]


def test_adversarial_texts_and_roles_round_trip_through_bounded_parts(
    frame, monkeypatch
):
    monkeypatch.setattr(chat, "SLICE_EVENTS", 50)
    rng = random.Random(1)
    fragments = ["<", "|", "\\", "\n", "%s", "$1", "😀", chat.TURN_START]

    def generate_adversarial_text():
        return "".join(rng.choices([*fragments, chat.TURN_END], k=rng.randrange(8)))

    turns = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(600)
    ]
    turns.append(("assistant", "<\\" * 500_000 + "|"))
    turns_df = frame(TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    rendered_df = chat.render(chat.fold_events(chat.events_from_turns(turns_df)))
    parts = sorted(
        rendered_df.select("part", "formatted", chat.parse_turns("formatted")).collect()
    )
    assert [turn for part in parts for turn in part[2]] == turns
    assert [part.formatted.count("<|") for part in parts] == [100] * 12 + [2]
    expected_loss_chars = sum(len(text) for role, text in turns if role == "assistant")
    assert chat.audit(rendered_df).select("n_turns", "loss_chars").first() == (
        601,
        expected_loss_chars,
    )


def test_skewed_conversation_is_split_across_partitions(
    frame, monkeypatch, as_if_large
):
    monkeypatch.setattr(chat, "SLICE_EVENTS", 50)
    event_log = [
        (n % 3 and n % 100, n, n // 9, "delta", "assistant", str(n))
        for n in range(3_000)
    ]
    events_df = frame(EVENT_SCHEMA, event_log)
    rendered_df = chat.format_log(events_df)
    assert "hashpartitioning(conv_id#, message_id#" in re.sub(
        r"\d+L?", "", get_physical_plan(rendered_df)
    )
    assert_native_plan(rendered_df)
    assert_same_rows(rendered_df, chat.render(chat.fold_events(events_df)))


def test_preserves_tied_duplicate_and_null_turns(frame):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(None, 0, None, None)]
    turns_by_conv = defaultdict(list)
    messages_df = chat.fold_events(chat.events_from_turns(frame(TURN_SCHEMA, rows)))
    for message in messages_df.orderBy("seq", "message_id").collect():
        turns_by_conv[message.conv_id].append(f"{message.role}:{message.text}")
    assert turns_by_conv == {
        1: ["user:a", "user:a", "user:b", "user:last"],
        None: [":"],
    }
    assert chat.audit(chat.render(chat.fold_events(frame(EVENT_SCHEMA, [])))).isEmpty()

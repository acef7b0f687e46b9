"""Convert chat logs to training text with a loss mask, using only built-in Spark functions.

A log has one row per event: ``conv_id``, ``seq`` (an integer that orders a conversation's events),
``message_id``, ``kind``, ``role`` and ``text``. The event kinds are:

==============  ==========================================================
``message``     posts a message with its full text or its first chunk
``delta``       appends streamed text to the message
``edit``        replaces the message text
``regenerate``  resets the message to the given text, or to empty
``delete``      removes the message until it is posted, edited or regenerated
==============  ==========================================================

No step collects a whole conversation. Events are aggregated in sequence slices and messages are
rendered in parts, so a skewed conversation with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    format_string,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from castmart.operators.skew import find_hot_keys, null_safe_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Number of consecutive sequence numbers per conversation that a task folds or renders at a time.
SLICE_EVENTS = 1_024

_EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")
_MAX_LONG = 2**63 - 1


def format_log(
    events: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Convert an event log to training text; see ``fold_events`` and ``render``."""
    return apply_per_conversation(
        events, lambda df: render(fold_events(df), trained_roles)
    )


def apply_per_conversation(
    rows: DataFrame, steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of this module's transformations, shuffling non-skewed conversations once.

    Non-skewed conversations are repartitioned by ``conv_id``, and every step reuses that
    partitioning. Hot keys, which are too large for one task, rely on each step's finer-grained
    shuffle instead. Both paths produce the same result.
    """
    hot_keys = find_hot_keys(rows, ["conv_id"])
    if hot_keys is None:
        return steps(rows.repartition("conv_id"))
    regular, skewed = (
        null_safe_join(rows, hot_keys, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return steps(regular.repartition("conv_id")).unionByName(steps(skewed))


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to one ``message`` event per row.

    Rows with the same turn become separate messages, ordered by role and text. Duplicates are kept.
    """
    turn_window = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return turns.select(
        "conv_id",
        col("turn").alias("seq"),
        struct("turn", row_number().over(turn_window).alias("tie")).alias("message_id"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``message_id``, ``seq``, ``role``, ``text``.

    A message keeps the ``seq`` of its first event and its first non-null role. Events are
    deduplicated, and null or unknown kinds are ignored. Null texts and roles become empty strings,
    a null ``seq`` sorts last, and null ids are valid keys. Events with the same ``seq`` are applied
    in the order message, edit, regenerate, delete, delta, with ties broken by text.
    """
    seq = coalesce(col("seq").cast("long"), lit(_MAX_LONG))
    change = struct(
        seq.alias("seq"),
        array_position(lit(list(_EVENT_KINDS)), col("kind")).alias("precedence"),
        "kind",
        coalesce("text", lit("")).alias("text"),
        "role",
    )
    valid_events = events.filter(col("kind").isin(*_EVENT_KINDS))
    slices = valid_events.groupBy("conv_id", "message_id", _slice_id(seq)).agg(
        sort_array(collect_set(change)).alias("changes")
    )
    messages = slices.groupBy("conv_id", "message_id").agg(
        sort_array(collect_list(_compact_changes(col("changes")))).alias("changes")
    )
    final_state = inline(array(_compact_changes(col("changes"))))
    return (
        messages.select("conv_id", "message_id", final_state)
        .filter("kind != 'delete'")
        .select(
            "conv_id",
            "message_id",
            "seq",
            coalesce("role", lit("")).alias("role"),
            "text",
        )
    )


def render(
    messages: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each conversation as text, split into parts that concatenate in ``part`` order.

    A turn is ``<|im_start|>role``, a newline, the escaped text, ``<|im_end|>`` and a newline.
    Roles are URL-encoded, which leaves plain names unchanged. Each row has ``conv_id``, ``part``,
    ``formatted`` and ``loss_spans``: the zero-based ``start`` and the ``length``, in code points
    within that part, of each text from the ``trained_roles``. Most conversations have one part.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    text = escape(col("text"))
    turn = struct(
        "seq",
        "message_id",
        concat(header, text, lit(TURN_END)).alias("rendered"),
        length(header).cast("long").alias("lead"),
        length(text).cast("long").alias("length"),
        col("role").isin(*trained_roles).alias("is_trained"),
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + turn["lead"]
        span = struct(start.alias("start"), turn["length"].alias("length"))
        spans = when(turn["is_trained"], array_append(acc["spans"], span))
        offset = start + turn["length"] + len(TURN_END)
        return struct(
            offset.alias("offset"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: long, length: long>>")
    initial_state = struct(
        lit(0).cast("long").alias("offset"), empty_spans.alias("spans")
    )
    parts = messages.groupBy("conv_id", _slice_id(col("seq")).alias("part"))
    return parts.agg(sort_array(collect_list(turn)).alias("turns")).select(
        "conv_id",
        "part",
        array_join("turns.rendered", "").alias("formatted"),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def audit(parts: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute checksums of their turns and loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text in the loss spans. Partial SHA-256 digests can't be
    merged, so unlike rendering, this check requires each conversation to fit in one row.
    """
    span_texts = transform(
        "loss_spans",
        lambda span: unescape(substr("formatted", span.start + 1, span.length)),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed_parts = parts.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        size("turns").alias("n_turns"),
        length("formatted").alias("chars"),
        struct(
            "part",
            array_join(lines, "").alias("said"),
            array_join(span_texts, "").alias("loss"),
        ).alias("piece"),
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    turns_text = array_join("pieces.said", "")
    loss_text = array_join("pieces.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(turns_text, 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into the original ``role`` and ``text`` of each turn."""
    pattern = lit(f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}")
    turn_fields = transform(
        regexp_extract_all(formatted, pattern), lambda t: split(t, "\n", 2)
    )
    return transform(
        turn_fields,
        lambda t: struct(url_decode(t[0]).alias("role"), unescape(t[1]).alias("text")),
    )


def escape(text: Column) -> Column:
    """Insert a backslash into every ``<|`` so that text cannot inject a control token.

    If backslashes already separate the two characters, one more is added. Other text is unchanged.
    """
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _slice_id(seq: Column) -> Column:
    return call_function("div", seq, lit(SLICE_EVENTS))


def _compact_changes(changes: Column) -> Column:
    """Merge sorted changes into one equivalent change: the last reset plus any later deltas."""
    reset_indices = transform(
        changes["kind"], lambda kind, i: when(kind != "delta", i).otherwise(0)
    )
    effective_changes = F.slice(changes, array_max(reset_indices) + 1, size(changes))
    return struct(
        changes[0]["seq"].alias("seq"),
        effective_changes[0]["precedence"].alias("precedence"),
        effective_changes[0]["kind"].alias("kind"),
        array_join(effective_changes["text"], "").alias("text"),
        get(array_compact(changes["role"]), 0).alias("role"),
    )

"""Conversations as training texts with a loss mask, by array expressions alone.

The template is ``<|start|>role<|text|>text<|end|>`` and a line break per message. Adjacent turns of one role are merged
into one message, with ``<|more|>`` between their texts. A control string inside a role or text gets a backslash after
its first character, as does anything that already looks escaped, so the turns can always be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, let

START = "<|start|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>\n"
# What follows the first character of a control string: this template's, and those that common tokenizers know.
_ANGLE_TOKEN_SUFFIX = r"\||/?s>|/?SYS>>"
_BRACKET_TOKEN_SUFFIX = r"/?INST\]"


def _control_token_start_pattern(backslashes: str) -> str:
    return rf"(<(?=\\{backslashes}+(?:{_ANGLE_TOKEN_SUFFIX}))|\[(?=\\{backslashes}+{_BRACKET_TOKEN_SUFFIX}))"


def escape(text: ColumnOrName) -> Column:
    """The text with no control string left in it."""
    return F.regexp_replace(text, _control_token_start_pattern("*"), r"$1\\")


def unescape(text: ColumnOrName) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, _control_token_start_pattern("+") + r"\\", "$1")


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """One row per ``conv_id``: its ``formatted`` text, ``n_messages`` and the ``loss_spans`` of ``trained_role``.

    A span is the ``start``, from 0, and the ``length`` of one turn's text in UTF-8 bytes; it covers no marker. Rows are
    ordered by ``turn``, nulls first, and ties by role and text. Every row is a turn, repeated ones too. A null role or
    text is empty, and the rows without a ``conv_id`` form one conversation. Other columns are not read. A conversation
    becomes one text, so it has to fit one row; the work on it grows only a little faster than its length.
    An empty table gives no rows.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    escaped = F.transform(
        in_order, lambda turn: _make_turn(escape(turn["role"]), escape(turn["text"]))
    )
    conversations = turns.groupBy("conv_id").agg(escaped.alias("turns"))
    rendered = let(
        _merge_turns(F.col("turns")),
        lambda messages: _render_messages(messages, escape(F.lit(trained_role))),
    )
    return conversations.select("conv_id", F.inline(F.array(rendered)))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _merge_turns(turns: Column) -> Column:
    """Each run of turns of one role as a message: the ``role`` and the run's ``texts``."""
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    firsts = F.filter(
        places,
        lambda place: ~turns[place]["role"].eqNullSafe(F.get(turns, place - 1)["role"]),
    )

    def messages(starts: Column) -> Column:
        def message(start: Column, place: Column) -> Column:
            run = F.slice(
                turns,
                start + 1,
                F.coalesce(F.get(starts, place + 1), F.size(turns)) - start,
            )
            return F.struct(
                turns[start]["role"].alias("role"), run["text"].alias("texts")
            )

        return F.transform(starts, message)

    return let(firsts, messages)


def _render_messages(messages: Column, trained_role: Column) -> Column:
    """Lay the messages out as pieces, each a turn's text with the markers before and after it, and join those."""

    def pieces_of(message: Column) -> Column:
        def piece(text: Column, place: Column) -> Column:
            before = F.when(
                place == 0, F.concat(F.lit(START), message["role"], F.lit(TEXT))
            ).otherwise(MORE)
            after = F.when(place == F.size(message["texts"]) - 1, END).otherwise("")
            return F.struct(
                F.concat(before, text, after).alias("whole"),
                F.octet_length(text).alias("length"),
                F.octet_length(after).alias("tail"),
                (message["role"] == trained_role).alias("is_trained"),
            )

        return F.transform(message["texts"], piece)

    def span(piece: Column, end: Column) -> Column:
        start = end - piece["tail"] - piece["length"]
        return F.when(
            piece["is_trained"],
            F.struct(start.alias("start"), piece["length"].alias("length")),
        )

    def joined(pieces: Column) -> Column:
        ends = _running_sums(
            F.transform(pieces, lambda piece: F.octet_length(piece["whole"]))
        )
        return F.struct(
            F.array_join(pieces["whole"], "").alias("formatted"),
            F.size(messages).alias("n_messages"),
            F.array_compact(F.zip_with(pieces, ends, span)).alias("loss_spans"),
        )

    return let(F.flatten(F.transform(messages, pieces_of)), joined)


def _running_sums(values: Column) -> Column:
    """The running sums of a non-empty array, by doubling. Appending to an accumulator would take quadratic time."""

    def add_earlier(sums: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda own, place: own + F.zeroifnull(F.get(sums, place - reach))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, add_earlier
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """The original turns of a formatted conversation, each with its ``role`` and ``text``."""

    def turns_of(message: Column) -> Column:
        role = unescape(
            F.substring(F.substring_index(message, TEXT, 1), len(START) + 1, 2**31 - 1)
        )
        texts = F.split(F.substring_index(message, TEXT, -1), re.escape(MORE))
        return let(
            role,
            lambda own: F.transform(
                texts, lambda text: _make_turn(own, unescape(text))
            ),
        )

    messages = F.filter(
        F.split(formatted, re.escape(END)), lambda message: message != ""
    )
    return F.flatten(F.transform(messages, turns_of))


def extract_trained_texts(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """The original texts under the loss mask, in order."""

    def cut(data: Column) -> Column:
        spans = F.transform(
            loss_spans, lambda span: data.substr(span["start"] + 1, span["length"])
        )
        return F.transform(spans, lambda span: unescape(span.cast("string")))

    return let(as_column(formatted).cast("binary"), cut)

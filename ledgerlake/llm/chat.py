"""Conversations as training text, with the spans that a loss may count.

The template is a black box: a function from turns to text. Each turn's span is
located by rendering the turns up to it and comparing with the output before.
Where the earlier output changes, the template rewrites history, and the row says so.
A template that is known to write each turn without looking at others may get long conversations in parts of
consecutive turns, so that neither memory nor work per turn grows with their length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.storage import stored

Turn = tuple[str, str]
#: A character that no template writes; it marks where a turn's own text begins.
PROBE = "\ufdd0"
FORMATTED = ("conv_id bigint, part int, formatted string, turn_ends array<int>, loss_starts array<int>, "
             "loss_ends array<int>, rewrites_history boolean")
TURNS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
         "formatted_chars bigint")


def escape(text: str) -> str:
    """Make sure that ``text`` holds no ``<|``, reversibly: each ``<|``, ``<!|``, ... gets one more ``!``."""
    return re.sub(r"<(!*)\|", r"<\1!|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(!*)!\|", r"<\1|", text)


def marked_turns(turns: list[Turn], before: int = 0) -> str:
    """The default template. ``before`` is the number of turns in earlier parts; this template needs no such number."""
    return "".join(f"<|im_start|>{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n{escape(text)}<|im_end|>\n"
                   for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    turns = []
    for part in formatted.split("<|im_start|>")[1:]:
        role, _, text = part.removesuffix("<|im_end|>\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


def render_part(render: Callable[[list[Turn], int], str], turns: list[Turn], before: int,
                learned_role: str) -> tuple[str, list[int], list[int], list[int], bool]:
    """Render growing prefixes of ``turns``; locate each turn and the texts of ``learned_role``."""
    output, ends, starts, stops, rewrites = "", [], [], [], False
    for k, (role, text) in enumerate(turns):
        longer = render(turns[:k + 1], before)
        if not longer.startswith(output):
            rewrites = True
        if role == learned_role:
            # The same turn with one known character for its text tells the frame around the text.
            frame = render([*turns[:k], (role, PROBE)], before)
            start = frame.rindex(PROBE)
            starts.append(start)
            stops.append(len(longer) - (len(frame) - start - 1))
        output = longer
        ends.append(len(output))
    return output, ends, starts, stops, rewrites


def ordered_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches as tuples."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def format_conversations(conversations: DataFrame, render: Callable[[list[Turn], int], str] = marked_turns,
                         learned_role: str = "assistant", part_turns: int | None = None) -> DataFrame:
    """Render conversations (conv_id, turn, role, text), each as a whole.

    With ``part_turns``, they are rendered in parts of up to so many turns. Use it only for templates that write each turn by itself:
    any other gives another text so, and a change to turns of an earlier part isn't noticed.

    Turns are ordered by ``turn``, NULL first; ties by role and text. NULL role or text is empty. Rows without
    a conv_id form one conversation. Offsets count code points within a part; the loss spans cover the texts of ``learned_role``.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, turns, done = object(), 0, [], []

        def close() -> None:
            if turns:
                done.append((current, number, *render_part(render, turns, number * (part_turns or 0), learned_role)))

        for conv_id, _, role, text in ordered_groups(batches):
            if conv_id != current or len(turns) == part_turns:
                close()
                number = number + 1 if conv_id == current else 0
                current, turns = conv_id, []
                if len(done) >= 200:
                    yield as_batch(done, FORMATTED)
                    done = []
            turns.append((role, text))
        close()
        if done:
            yield as_batch(done, FORMATTED)

    return rows.mapInArrow(run, FORMATTED)


def as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a Spark schema string."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "double": pa.float64(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), fields, strict=True)],
                                      names=[name for name, _ in fields])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read turns and learned text back from text that :func:`marked_turns` formatted; one digest row for each conversation."""
    rows = formatted.select("conv_id", "part", "formatted", "loss_starts", "loss_ends")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = object(), None, []

        def close() -> None:
            if state:
                n_turns, turns, loss_chars, loss, chars = state
                done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for conv_id, _, text, starts, ends in ordered_groups(batches):
            if conv_id != current:
                close()
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                if len(done) >= 10_000:
                    yield as_batch(done, TURNS)
                    done = []
            for role, said in read_turns(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            for start, end in zip(starts, ends, strict=True):
                learned = unescape(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(text)
        close()
        if done:
            yield as_batch(done, TURNS)

    return rows.mapInArrow(run, TURNS)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, store the result and report what it reads back as. The default template writes each turn by itself."""
    return read_conversations(stored(format_conversations(conversations, part_turns=16), "formatted"))

"""Training samples from conversations of several speakers, once from each speaker's side.

For every speaker the dialogue is written out with that speaker as the assistant and all others as users who
are called by name; system messages stay system messages. Only what the assistant of a sample says is to be
learned, so the mask moves with the perspective.

    <|im_start|>user name=anna
    Is the train late?<|im_end|>
    <|im_start|>assistant
    Ten minutes.<|im_end|>
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_SAMPLE = pa.schema([
    ("conv_id", pa.int64()), ("speaker", pa.string()), ("n_messages", pa.int64()),
    ("text", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _plain(text: str | None) -> str:
    """Message text cannot open or close a message."""
    return (text or "").replace("<|im_", "< |im_")


def _named(speaker: str | None) -> str:
    name = re.sub(r"\s+", "_", _plain(speaker).strip())
    return "user name=%s" % name if name else "user"


def render(messages: list[dict], speaker: str) -> tuple[str, list[dict]]:
    """The dialogue with ``speaker`` as the assistant, and the stretches of it (in characters, end excluded)
    that are to be learned: the assistant's words with their end marks."""
    parts, learned, at = [], [], 0
    for message in messages:
        role = message["role"]
        head = "%s%s\n" % (START, "assistant" if role == speaker else "system" if role == "system" else _named(role))
        body = _plain(message["text"]) + END
        if role == speaker:
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), learned


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            conv_id, messages = (c[at].as_py() for c in batch.columns)
            for speaker in sorted({m["role"] for m in messages} - {None, "system"}):
                text, learned = render(messages, speaker)
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "speaker": speaker, "n_messages": len(messages),
                                                   "text": text, "learned": learned}], schema=_SAMPLE)


def rotate_perspectives(messages: DataFrame) -> DataFrame:
    """One sample per conversation and speaker from ``messages`` (``conv_id`` long, ``turn`` long, ``role``: who speaks,
    ``text``): ``conv_id``, ``speaker``, ``n_messages``, ``text`` and ``learned`` (start and end of the stretches to
    learn).

    Every sample holds the whole dialogue, however long. Messages are ordered by turn (those without one first), then
    speaker and text; equal rows count once. A message without a speaker comes from a nameless user, and a null text is
    an empty message. A conversation of system messages alone makes no sample.

    As a sample is one text, a task holds one conversation and one of its samples at a time: about five times the
    conversation's characters in bytes.
    """
    grouped = (messages.select("conv_id", "turn", "role", "text").distinct()
               .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages")))
    return grouped.mapInArrow(_rotate, "conv_id long, speaker string, n_messages long, text string, "
                                       "learned array<struct<start:int,end:int>>")

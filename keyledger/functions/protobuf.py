"""User records as Protobuf messages with two text fields: ``id`` (number 1) and ``name`` (number 2)."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PAIR = re.compile(rb"\xed[\xa0-\xaf][\x80-\xbf]\xed[\xb0-\xbf][\x80-\xbf]")
_SURROGATE = re.compile(rb"\xed[\xa0-\xbf][\x80-\xbf]")


def _varint(number: Column) -> Column:
    """A whole number below 2**35, seven bits a byte, lowest first; all bytes but the last have their top bit set."""
    def byte(place: int) -> Column:
        bits = F.shiftright(number, 7 * place).bitwiseAND(F.lit(127))
        more = F.when(F.shiftright(number, 7 * place + 7) > 0, F.lit(128)).otherwise(F.lit(0))
        return F.unhex(F.lpad(F.hex((bits + more).cast("bigint")), 2, "0"))
    return F.concat(byte(0), *[F.when(F.shiftright(number, 7 * i) > 0, byte(i)).otherwise(F.lit(bytearray())) for i in range(1, 5)])


def _text_field(tag: int, text: Column) -> Column:
    data = text.cast("binary")
    field = F.concat(F.lit(bytearray([tag])), _varint(F.octet_length(data).cast("bigint")), data)
    return F.when(text.isNull(), F.lit(bytearray())).otherwise(field)


def encode_message(id_: Column | str, name: Column | str) -> Column:
    """The message's bytes: each field that is not null, in order of their numbers. Two nulls give an empty message."""
    id_, name = (F.col(c) if isinstance(c, str) else c for c in (id_, name))
    return F.concat(_text_field(0x0A, id_), _text_field(0x12, name))


@F.pandas_udf(T.BooleanType())
def _half_characters(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda p: p is not None and _SURROGATE.search(_PAIR.sub(b"", p)) is not None).astype(bool)


def has_half_character(payload: Column, id_: Column, name: Column) -> Column:
    """Whether a Java payload's text holds half of a surrogate pair, which UTF-8 cannot express. It was read as U+FFFD,
    so only payloads with that character are looked into."""
    suspect = F.contains(F.coalesce(id_, F.lit("")), F.lit("�")) | F.contains(F.coalesce(name, F.lit("")), F.lit("�"))
    return suspect & _half_characters(F.when(suspect, payload))


def _read_message(message: bytes) -> tuple[str | None, str | None]:
    fields, at = {0x0A: None, 0x12: None}, 0
    while at < len(message):
        tag, size, shift, at = message[at], 0, 0, at + 1
        while True:
            size |= (message[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if message[at - 1] < 128:
                break
        fields[tag] = message[at:at + size].decode()
        at += size
    return fields[0x0A], fields[0x12]


@F.pandas_udf(T.StructType().add("id", T.StringType()).add("name", T.StringType()))
def read_messages(messages: pd.Series) -> pd.DataFrame:
    """Id and name of every message; both null for a null message."""
    return pd.DataFrame([(None, None) if m is None else _read_message(m) for m in messages], columns=["id", "name"], dtype=object)


def reads_as(message: str, user: Column) -> Column:
    """Whether ``message`` reads back as ``user`` (a struct of id and name); both null agree."""
    return F.when(F.col(message).isNull() | user.isNull(), F.col(message).isNull() & user.isNull()).otherwise(
        read_messages(message).eqNullSafe(user))

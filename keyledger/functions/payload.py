"""Column expressions that decode and encode record payloads.

Most payloads follow one fixed layout (see ``javaser``): a known class header, then two string fields.
That layout is parsed here with built-in expressions (``substring``, ``hex``/``conv`` for lengths,
``is_valid_utf8``), so it runs inside whole-stage codegen. Only payloads the JVM expression cannot settle
exactly -- another layout, dirty bytes, or text that needs modified UTF-8 (some forms of U+0000, characters
above U+FFFF) -- are sent to a pandas UDF, and only their bytes are: every other row passes a null, which costs
almost nothing in the Arrow batch. The UDF runs directly after the scan, before the parse, so the rows it
buffers are narrow.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.functions import javaser
from keyledger.functions.columns import settle

PAYLOAD_STRUCT = T.StructType([T.StructField(n, T.StringType()) for n in ("status", "id", "name")])

# Bytes that start 4-byte sequences, which modified UTF-8 (as Java reads it) rejects. Any other valid UTF-8 reads
# the same both ways; what modified UTF-8 allows beyond that (overlong forms, surrogates) is not valid UTF-8.
_SPECIAL_BYTES = [b"\xf0", b"\xf1", b"\xf2", b"\xf3", b"\xf4"]
# Regex that finds text modified UTF-8 writes differently from UTF-8: U+0000 and supplementary characters.
_NEEDS_MODIFIED_UTF8 = "[\\x{0}\\x{10000}-\\x{10FFFF}]"


def _binary(data: bytes) -> Column:
    return F.lit(bytearray(data))


def _unsigned(chunk: Column) -> Column:
    """Big-endian unsigned integer of a binary slice; null when it does not fit a signed long."""
    return F.conv(F.hex(chunk), 16, 10).try_cast("bigint")


def _field(value: Column, tag_pos: Column):
    """Parse one string field starting at ``tag_pos`` (1-based): returns (tag, header bytes, length)."""
    tag = F.substring(value, tag_pos, 1)
    short_len = _unsigned(F.substring(value, tag_pos + 1, 2))
    long_len = _unsigned(F.substring(value, tag_pos + 1, 8))
    header = (F.when(tag == _binary(b"\x70"), F.lit(1))
              .when(tag == _binary(b"\x74"), F.lit(3))
              .when(tag == _binary(b"\x7c"), F.lit(9)))
    length = (F.when(tag == _binary(b"\x70"), F.lit(0).cast("bigint"))
              .when(tag == _binary(b"\x74"), short_len)
              .when(tag == _binary(b"\x7c"), long_len))
    return tag, header, length


@functools.lru_cache(maxsize=None)
def _rest_decoder(class_name: str, uid: int | None):
    """Pandas UDF that decodes exactly the payloads the JVM expression left open; null gives null."""

    @F.pandas_udf(PAYLOAD_STRUCT)
    def decode_rest(values: pd.Series) -> pd.DataFrame:
        out = [(None, None, None) if v is None else javaser.decode_user(v, class_name, uid) for v in values]
        return pd.DataFrame(out, columns=["status", "id", "name"], dtype=object)

    return decode_rest


def decode_payload(df: DataFrame, value: str = "value", class_name: str = "",
                   uid: int | None = None, prefix: str = "") -> DataFrame:
    """Add ``status``, ``id`` and ``name`` columns (each name after ``prefix``) decoded from ``value``.

    ``status`` is ``ok``, ``null_payload`` (SQL null, or a serialized null), ``empty`` (zero bytes),
    ``wrong_class`` (one complete object of another class) or ``malformed`` (not exactly one complete
    object). ``uid`` is checked only when given. id and name are null unless the status is ``ok``.
    Only the three output columns are added to ``df``.

    Plan shape: a cheap check first picks the payloads the JVM parse cannot settle exactly -- another
    header, an unusual field tag, a byte F0-F4 after the header, or text that is not valid UTF-8 -- and only those go through the Python decoder, right after the scan. The
    full parse of everything else then runs in one codegen stage. Any such payload the parse rejects is
    malformed. The parse is staged over projections so each offset is computed once; Catalyst keeps the
    stages apart because their expressions are reused and not cheap.
    """
    v = F.col(value)
    header = javaser.class_header(class_name, uid or 0)
    name_len = len(class_name.encode("utf-8"))
    if uid is None:
        uid_at = 9 + name_len  # 1-based position of the 8 uid bytes, which are then not checked
        header_ok = ((F.substring(v, 1, uid_at - 1) == _binary(header[:uid_at - 1]))
                     & (F.substring(v, uid_at + 8, len(header) - uid_at - 7) == _binary(header[uid_at + 7:])))
    else:
        header_ok = F.substring(v, 1, len(header)) == _binary(header)
    t = "__payload_"
    id_pos = len(header) + 1

    def c(name: str) -> Column:
        return F.col(t + name)

    # stage 1: size, header check, the id field's tag, header size and length, and the bytes to watch
    id_tag, id_header, id_len = _field(v, F.lit(id_pos))
    body = F.substring(v, id_pos, F.length(v))
    special = F.lit(False)
    for byte in _SPECIAL_BYTES:
        special = special | F.contains(body, _binary(byte))
    df = df.withColumns({
        t + "size": F.length(v).cast("bigint"),
        t + "header_ok": header_ok,
        t + "id_null": id_tag == _binary(b"\x70"),
        t + "id_header": id_header,
        t + "id_len": id_len,
        t + "special": special,
    })
    size = c("size")
    # stage 2: where the name field starts, and its tag
    name_pos = F.lit(id_pos) + c("id_header") + c("id_len")
    df = df.withColumn(t + "name_pos", F.when(name_pos <= size, name_pos).cast("int"))
    name_at = c("name_pos")
    name_tag, name_header, name_len_ = _field(v, name_at)
    # the name may be a back-reference (handle 0x7E0003) to the id string
    name_is_id = ((F.substring(v, name_at, 5) == _binary(b"\x71\x00\x7e\x00\x03")) & ~c("id_null"))
    df = df.withColumns({
        t + "name_is_id": F.coalesce(name_is_id, F.lit(False)),
        t + "name_null": name_tag == _binary(b"\x70"),
        t + "name_header": F.when(name_is_id, F.lit(5)).otherwise(name_header),
        t + "name_len": F.when(name_is_id, F.lit(0).cast("bigint")).otherwise(name_len_),
    })
    name_len_ = c("name_len")
    id_text = F.substring(v, F.lit(id_pos) + c("id_header"),
                          F.when(c("id_len") <= size, c("id_len")).cast("int")).cast("string")
    name_text = F.substring(v, name_at + c("name_header"),
                            F.when(name_len_ <= size, name_len_).cast("int")).cast("string")
    df = df.withColumn(t + "utf8", F.coalesce(F.is_valid_utf8(id_text), F.lit(True))
                       & F.coalesce(F.is_valid_utf8(name_text), F.lit(True)))
    simple = F.coalesce(c("header_ok") & c("id_header").isNotNull() & c("name_header").isNotNull()
                        & ~c("special") & c("utf8"), F.lit(False))
    null_payload = v.isNull() | (v == _binary(javaser.SERIALIZED_NULL))
    empty = size == 0
    # stage 3: the exact decoder for what the JVM parse cannot settle
    df = df.withColumn(t + "rest", _rest_decoder(class_name, uid)(F.when(~null_payload & ~empty & ~simple, v)))
    # stage 4: the JVM parse of the simple payloads
    end = name_at + c("name_header") + name_len_
    df = df.withColumns({
        t + "id_text": id_text,
        t + "name_text": name_text,
        t + "exact": F.coalesce(size == end - 1, F.lit(False)),
    })
    id_ok = c("id_null") | c("id_text").isNotNull()
    name_ok = c("name_null") | c("name_is_id") | c("name_text").isNotNull()
    parsed = F.coalesce(c("exact") & id_ok & name_ok, F.lit(False))
    rest = c("rest")
    status = (F.when(null_payload, F.lit(javaser.NULL_PAYLOAD))
              .when(empty, F.lit(javaser.EMPTY))
              .when(~simple, rest["status"])
              .when(parsed, F.lit(javaser.OK))
              .otherwise(F.lit(javaser.MALFORMED)))
    fast = simple & parsed
    id_out = F.when(fast, F.when(~c("id_null"), c("id_text"))).when(~simple, rest["id"])
    name_out = (F.when(fast, F.when(c("name_is_id"), c("id_text")).when(~c("name_null"), c("name_text")))
                .when(~simple, rest["name"]))
    # the outputs leave through a one-row generator, so filters on the status do not copy the parse
    settled = settle(df, {prefix + "status": status, prefix + "id": id_out, prefix + "name": name_out})
    return settled.drop(*[x for x in settled.columns if x.startswith(t)])


@F.pandas_udf(T.BinaryType())
def _modified_utf8(texts: pd.Series) -> pd.Series:
    """Modified UTF-8 bytes of the few strings that need them; null stays null."""
    return texts.map(lambda t: None if t is None else javaser.encode_modified_utf8(t))


def _length_bytes(length: Column, width: int) -> Column:
    return F.unhex(F.lpad(F.hex(length), width * 2, "0"))


def encode_field(text: Column) -> Column:
    """One string field of the payload: 70 for null, 74 + u16 length + bytes, or 7C + u64 length + bytes."""
    special = text.rlike(_NEEDS_MODIFIED_UTF8)
    data = F.coalesce(_modified_utf8(F.when(special, text)), text.cast("binary"))
    size = F.octet_length(data).cast("bigint")
    return (F.when(text.isNull(), _binary(b"\x70"))
            .when(size <= 0xFFFF, F.concat(_binary(b"\x74"), _length_bytes(size, 2), data))
            .otherwise(F.concat(_binary(b"\x7c"), _length_bytes(size, 8), data)))


def encode_payload(id_: Column | str, name: Column | str, class_name: str, uid: int,
                   record_is_null: Column | None = None) -> Column:
    """Payload bytes for typed fields; a null record (``record_is_null``) encodes to zero bytes."""
    id_ = F.col(id_) if isinstance(id_, str) else id_
    name = F.col(name) if isinstance(name, str) else name
    payload = F.concat(_binary(javaser.class_header(class_name, uid)), encode_field(id_), encode_field(name))
    if record_is_null is not None:
        payload = F.when(record_is_null, _binary(b"")).otherwise(payload)
    return payload


def with_encoded_payload(df: DataFrame, id_: str, name: str, class_name: str, uid: int,
                         out: str = "value") -> DataFrame:
    """``df`` plus the payload column ``out``, for when later steps read the bytes again (e.g. decode them).

    The bytes come out of a one-row generator, so later expressions refer to the computed column instead of
    copying the whole encoding into each place that reads it.
    """
    return settle(df, {out: encode_payload(id_, name, class_name, uid)})

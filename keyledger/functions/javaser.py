"""Pure-Python codec for the record payloads: one Java-serialized object with two string fields.

Spark-side code (``keyledger.functions.payload``) handles the common layout with built-in column
expressions. The functions here are the exact, per-row fallback used inside Arrow-batched pandas UDFs for
the few payloads the JVM path does not settle (unusual layouts, modified UTF-8 text, dirty bytes).

Layout of a well-formed payload, from the Java Object Serialization Specification, chapter 6::

    AC ED 00 05                         stream magic and version
    73 72 <u16 n> <class name> <uid>    new object, new class descriptor
    02 00 02                            serializable, two fields
    4C 00 02 "id"   74 00 12 "Ljava/lang/String;"
    4C 00 04 "name" 71 00 7E 00 01      same type string, by back-reference
    78 70                               end of annotations, no superclass
    <id> <name>                         each 70 (null), 74 <u16> <bytes>, 7C <u64> <bytes>,
                                        or 71 <handle> (a string written earlier in the stream)
"""

from __future__ import annotations

import re
import struct

# Stream constants of the Java Object Serialization Specification (section 6.4.2).
STREAM_MAGIC = b"\xac\xed"
STREAM_VERSION = b"\x00\x05"
TC_NULL = 0x70
TC_REFERENCE = 0x71
TC_CLASSDESC = 0x72
TC_OBJECT = 0x73
TC_STRING = 0x74
TC_ARRAY = 0x75
TC_CLASS = 0x76
TC_BLOCKDATA = 0x77
TC_ENDBLOCKDATA = 0x78
TC_RESET = 0x79
TC_BLOCKDATALONG = 0x7A
TC_EXCEPTION = 0x7B
TC_LONGSTRING = 0x7C
TC_PROXYCLASSDESC = 0x7D
TC_ENUM = 0x7E
BASE_WIRE_HANDLE = 0x7E0000
SC_WRITE_METHOD = 0x01
SC_SERIALIZABLE = 0x02
SC_EXTERNALIZABLE = 0x04
SC_BLOCK_DATA = 0x08

# Byte size of each primitive field type code.
PRIMITIVE_SIZES = {"B": 1, "C": 2, "D": 8, "F": 4, "I": 4, "J": 8, "S": 2, "Z": 1}

STRING_TYPE = "Ljava/lang/String;"
SERIALIZED_NULL = STREAM_MAGIC + STREAM_VERSION + bytes([TC_NULL])

# Payload statuses, in the order the checks apply.
OK = "ok"
NULL_PAYLOAD = "null_payload"
EMPTY = "empty"
WRONG_CLASS = "wrong_class"
MALFORMED = "malformed"

_SUPPLEMENTARY = re.compile("[\U00010000-\U0010ffff]")


# ---------------------------------------------------------------------------------------------------------
# Modified UTF-8 (java.io.DataInput): U+0000 is C0 80; characters above U+FFFF are two 3-byte surrogates.
# ---------------------------------------------------------------------------------------------------------

def _split_surrogates(match: re.Match) -> str:
    cp = ord(match.group(0)) - 0x10000
    return chr(0xD800 + (cp >> 10)) + chr(0xDC00 + (cp & 0x3FF))


def encode_modified_utf8(text: str) -> bytes:
    """Encode text the way ``DataOutputStream.writeUTF`` does, without its 65,535-byte limit."""
    if _SUPPLEMENTARY.search(text):
        text = _SUPPLEMENTARY.sub(_split_surrogates, text)
    data = text.encode("utf-8", "surrogatepass")
    if b"\x00" in data:
        data = data.replace(b"\x00", b"\xc0\x80")
    return data


def _join_surrogates(text: str) -> str:
    """Combine surrogate pairs into code points; a lone surrogate becomes U+FFFD."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def decode_modified_utf8(data: bytes) -> str:
    """Decode bytes as ``DataInputStream.readUTF`` does; raise ValueError where Java raises."""
    if not any(b >= 0xF0 for b in data):
        try:
            return data.decode("utf-8")
        except UnicodeDecodeError:
            pass
    chars = []
    i, n = 0, len(data)
    while i < n:
        b = data[i]
        if b < 0x80:
            chars.append(b)
            i += 1
        elif b >> 5 == 0b110:
            if i + 1 >= n or data[i + 1] & 0xC0 != 0x80:
                raise ValueError("malformed input around byte %d" % i)
            chars.append(((b & 0x1F) << 6) | (data[i + 1] & 0x3F))
            i += 2
        elif b >> 4 == 0b1110:
            if i + 2 >= n or data[i + 1] & 0xC0 != 0x80 or data[i + 2] & 0xC0 != 0x80:
                raise ValueError("malformed input around byte %d" % i)
            chars.append(((b & 0x0F) << 12) | ((data[i + 1] & 0x3F) << 6) | (data[i + 2] & 0x3F))
            i += 3
        else:
            raise ValueError("malformed input around byte %d" % i)
    return _join_surrogates("".join(map(chr, chars)))


# ---------------------------------------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------------------------------------

def class_header(class_name: str, uid: int) -> bytes:
    """Bytes from the stream magic to the end of the class descriptor, for the two-string-field class."""
    name = class_name.encode("utf-8")
    return b"".join([
        STREAM_MAGIC, STREAM_VERSION,
        bytes([TC_OBJECT, TC_CLASSDESC]), struct.pack(">H", len(name)), name,
        struct.pack(">q", _signed64(uid)),
        bytes([SC_SERIALIZABLE]), struct.pack(">H", 2),
        b"L", struct.pack(">H", 2), b"id", bytes([TC_STRING]), struct.pack(">H", 18), STRING_TYPE.encode(),
        b"L", struct.pack(">H", 4), b"name", bytes([TC_REFERENCE]), struct.pack(">I", BASE_WIRE_HANDLE + 1),
        bytes([TC_ENDBLOCKDATA, TC_NULL]),
    ])


def _signed64(value: int) -> int:
    return value - (1 << 64) if value >= (1 << 63) else value


def encode_string_field(text: str | None) -> bytes:
    """One string field value: null, short string or long string."""
    if text is None:
        return bytes([TC_NULL])
    data = encode_modified_utf8(text)
    if len(data) <= 0xFFFF:
        return bytes([TC_STRING]) + struct.pack(">H", len(data)) + data
    return bytes([TC_LONGSTRING]) + struct.pack(">Q", len(data)) + data


def encode_user(id_: str | None, name: str | None, class_name: str, uid: int) -> bytes:
    """Whole payload for one record; ``name`` is always written in full, never as a reference."""
    return class_header(class_name, uid) + encode_string_field(id_) + encode_string_field(name)


# ---------------------------------------------------------------------------------------------------------
# Decoding: a reader for the stream grammar that classifies any payload by its bytes alone.
# ---------------------------------------------------------------------------------------------------------

class _Malformed(Exception):
    pass


class _ClassDesc:
    __slots__ = ("name", "uid", "flags", "fields", "super_desc")

    def __init__(self, name, uid, flags, fields, super_desc):
        self.name, self.uid, self.flags, self.fields, self.super_desc = name, uid, flags, fields, super_desc


class _Object:
    __slots__ = ("desc", "values")

    def __init__(self, desc):
        self.desc, self.values = desc, {}


class _Reader:
    """Reads one stream; raises _Malformed on anything that is not a complete, valid stream."""

    def __init__(self, data: bytes):
        self.data, self.pos, self.handles = data, 0, []

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.data):
            raise _Malformed("truncated")
        chunk = self.data[self.pos:self.pos + n]
        self.pos += n
        return chunk

    def u8(self) -> int:
        return self.take(1)[0]

    def peek(self) -> int:
        if self.pos >= len(self.data):
            raise _Malformed("truncated")
        return self.data[self.pos]

    def u16(self) -> int:
        return struct.unpack(">H", self.take(2))[0]

    def i32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def i64(self) -> int:
        return struct.unpack(">q", self.take(8))[0]

    def utf(self) -> str:
        try:
            return decode_modified_utf8(self.take(self.u16()))
        except ValueError as exc:
            raise _Malformed(str(exc)) from exc

    def long_utf(self) -> str:
        length = self.i64()
        try:
            return decode_modified_utf8(self.take(length))
        except ValueError as exc:
            raise _Malformed(str(exc)) from exc

    def new_handle(self, obj) -> int:
        self.handles.append(obj)
        return len(self.handles) - 1

    def reference(self):
        handle = self.i32() - BASE_WIRE_HANDLE
        if handle < 0 or handle >= len(self.handles) or self.handles[handle] is None:
            raise _Malformed("invalid handle")
        return self.handles[handle]

    def read(self):
        """The next object. The methods below yield the parts they need read, and this loop keeps them on a
        stack of its own, so nesting is limited by memory only."""
        parts, value = [self.object()], None
        while parts:
            try:
                parts.append(parts[-1].send(value))
                value = None
            except StopIteration as done:
                parts.pop()
                value = done.value
        return value

    # content := object | blockdata
    def content(self):
        tc = self.peek()
        if tc == TC_BLOCKDATA:
            self.u8()
            self.take(self.u8())
            return None
        if tc == TC_BLOCKDATALONG:
            self.u8()
            self.take(self.i32())
            return None
        return (yield self.object())

    def object(self):
        tc = self.u8()
        while tc == TC_RESET:
            self.handles = []
            tc = self.u8()
        if tc == TC_NULL:
            return None
        if tc == TC_REFERENCE:
            return self.reference()
        if tc == TC_STRING:
            text = self.utf()
            self.new_handle(text)
            return text
        if tc == TC_LONGSTRING:
            text = self.long_utf()
            self.new_handle(text)
            return text
        if tc in (TC_CLASSDESC, TC_PROXYCLASSDESC):
            self.pos -= 1
            return (yield self.class_desc())
        if tc == TC_OBJECT:
            return (yield self.new_object())
        if tc == TC_ARRAY:
            return (yield self.array())
        if tc == TC_CLASS:
            desc = yield self.class_desc()
            self.new_handle(desc)
            return desc
        if tc == TC_ENUM:
            desc = yield self.class_desc()
            slot = self.new_handle(None)
            constant = yield self.object()
            if not isinstance(constant, str):
                raise _Malformed("enum constant is not a string")
            self.handles[slot] = ("enum", desc, constant)
            return self.handles[slot]
        raise _Malformed("unexpected type code %#x" % tc)

    def class_desc(self):
        tc = self.u8()
        if tc == TC_NULL:
            return None
        if tc == TC_REFERENCE:
            desc = self.reference()
            if not isinstance(desc, _ClassDesc):
                raise _Malformed("reference is not a class descriptor")
            return desc
        if tc == TC_CLASSDESC:
            name = self.utf()
            uid = self.i64()
            slot = self.new_handle(None)
            flags = self.u8()
            fields = []
            for _ in range(self.u16()):
                code = chr(self.u8())
                field_name = self.utf()
                if code in PRIMITIVE_SIZES:
                    fields.append((code, field_name, None))
                elif code in ("L", "["):
                    type_name = yield self.object()
                    if not isinstance(type_name, str):
                        raise _Malformed("field type is not a string")
                    fields.append((code, field_name, type_name))
                else:
                    raise _Malformed("bad field type code")
            yield self.annotation()
            desc = _ClassDesc(name, uid, flags, fields, None)
            self.handles[slot] = desc
            desc.super_desc = yield self.class_desc()
            return desc
        if tc == TC_PROXYCLASSDESC:
            slot = self.new_handle(None)
            for _ in range(self.i32()):
                self.utf()
            yield self.annotation()
            desc = _ClassDesc("<proxy>", 0, SC_SERIALIZABLE, [], None)
            self.handles[slot] = desc
            desc.super_desc = yield self.class_desc()
            return desc
        raise _Malformed("expected a class descriptor")

    def annotation(self):
        while self.peek() != TC_ENDBLOCKDATA:
            yield self.content()
        self.u8()

    def new_object(self):
        desc = yield self.class_desc()
        if desc is None:
            raise _Malformed("object without class")
        obj = _Object(desc)
        self.new_handle(obj)
        chain = []
        while desc is not None:
            chain.append(desc)
            if len(chain) > self.pos:  # each takes at least a byte
                raise _Malformed("a class is its own superclass")
            desc = desc.super_desc
        for level in reversed(chain):
            if level.flags & SC_EXTERNALIZABLE:
                if not level.flags & SC_BLOCK_DATA:
                    raise _Malformed("externalizable data without block data")
                yield self.annotation()
                continue
            for code, field_name, _ in level.fields:
                if code in PRIMITIVE_SIZES:
                    obj.values[field_name] = self.take(PRIMITIVE_SIZES[code])
                else:
                    obj.values[field_name] = yield self.object()
            if level.flags & SC_WRITE_METHOD:
                yield self.annotation()
        return obj

    def array(self):
        desc = yield self.class_desc()
        if desc is None or not desc.name.startswith("["):
            raise _Malformed("array without array class")
        self.new_handle(desc)
        size = self.i32()
        if size < 0:
            raise _Malformed("negative array size")
        element = desc.name[1:2]
        if element in PRIMITIVE_SIZES:
            self.take(size * PRIMITIVE_SIZES[element])
        else:
            for _ in range(size):
                yield self.object()
        return desc


def decode_user(value: bytes | None, class_name: str, uid: int | None = None):
    """Return ``(status, id, name)`` for one payload; id and name are None unless the status is ok."""
    if value is None:
        return NULL_PAYLOAD, None, None
    value = bytes(value)
    if len(value) == 0:
        return EMPTY, None, None
    if value == SERIALIZED_NULL:
        return NULL_PAYLOAD, None, None
    reader = _Reader(value)
    try:
        if reader.take(4) != STREAM_MAGIC + STREAM_VERSION:
            raise _Malformed("bad stream header")
        obj = reader.read()
        if reader.pos != len(value):
            raise _Malformed("trailing bytes")
    except (_Malformed, struct.error, IndexError, OverflowError, MemoryError):
        return MALFORMED, None, None
    if obj is None:
        return NULL_PAYLOAD, None, None
    if not isinstance(obj, _Object) or not _is_user_class(obj.desc, class_name, uid):
        return WRONG_CLASS, None, None
    id_, name = obj.values.get("id"), obj.values.get("name")
    if not (id_ is None or isinstance(id_, str)) or not (name is None or isinstance(name, str)):
        return WRONG_CLASS, None, None
    return OK, id_, name


def _is_user_class(desc: _ClassDesc, class_name: str, uid: int | None) -> bool:
    if desc.name != class_name or desc.super_desc is not None:
        return False
    if uid is not None and desc.uid != _signed64(uid):
        return False
    if desc.flags & (SC_EXTERNALIZABLE | SC_WRITE_METHOD) or not desc.flags & SC_SERIALIZABLE:
        return False
    return desc.fields == [("L", "id", STRING_TYPE), ("L", "name", STRING_TYPE)]

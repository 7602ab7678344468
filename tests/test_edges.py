"""Hand-built inputs: one payload under several keys, key edge cases, case folding and payloads."""

import datetime as dt
from collections import Counter
import struct

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyledger import schemas
from keyledger.functions import javaser, payload
from keyledger.functions.casefold import equals_ignore_case, fold_case
from keyledger.functions.payload import decode_payload
from keyledger.operators import counts, records, routing

CLS, UID = "example.User", 1
TS = dt.datetime(2026, 3, 1)


def raw_frame(spark, keys, values=None):
    values = values or [javaser.encode_user("same id", None, CLS, UID)] * len(keys)
    data = [("user", 0, i, TS, None if k is None else bytearray(k), None if v is None else bytearray(v))
            for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(data, schemas.RAW)


def rule_table(spark, rules):
    return spark.createDataFrame(rules, schemas.ROUTE_RULES)


def as_dict(df):
    return {r["key"]: r["count"] for r in df.collect()}


def test_counts_by_record_key_not_payload_id(spark):
    keys = [b"user/%d" % (i * i % 11) for i in range(50)]  # squares share remainders, so counts differ
    got = as_dict(counts.count_by_key(records.audit_records(raw_frame(spark, keys))))
    assert got == {k.decode(): n for k, n in Counter(keys).items()}


def test_key_edge_cases(spark):
    raw = raw_frame(spark, [b"a", b"A", b"", None, b"a", b"a\xff", b"a\xfe", b"a "])
    got = as_dict(counts.count_by_key(records.audit_records(raw)))
    assert got == {"a": 2, "A": 1, "": 1, "a�": 2, "a ": 1}
    assert records.audit_records(raw).count() == 8


def test_no_records_and_unseen_lookups(spark):
    empty = spark.createDataFrame([], schemas.RAW)
    probes = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], schemas.LOOKUP_KEYS)
    assert counts.count_by_key(records.audit_records(empty)).count() == 0
    got = sorted(tuple(r) for r in counts.lookup_counts(probes, records.audit_records(empty)).collect())
    assert got == [(1, "a", None), (2, None, None), (3, "a", None)]


@pytest.mark.parametrize("name,literal,matches", [
    ("SABINE", "sabine", True),
    ("prefixed", "prefix", False),
    ("\u017fabine", "sabine", True),   # long s
    ("sabine\n", "sabine", False),
    ("sabine ", "sabine", False),
    ("straße", "strasse", False),        # sharp s does not expand
    ("\u0130d", "id", True),            # dotted capital I
    ("\u0131d", "id", True),            # dotless small i
    ("\u212aessa", "kessa", True),      # Kelvin sign
    ("\uff4bessa", "kessa", False),     # fullwidth k
    ("ke\u0301ssa", "kessa", False),    # combining accent
    (None, "sabine", False),
    ("a.c", "a.c", True),
    ("abc", "a.c", False),                    # regex characters are literal
    ("x\\Ey", "x\\Ey", True),
])
def test_equals_ignore_case(spark, name, literal, matches):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(equals_ignore_case("name", literal)).first()[0] is matches


def test_characters_fold_as_java_compares_them(spark):
    """Every character up to U+FFFF equals the same others as in a case-insensitive Java pattern."""
    chars = [chr(i) for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000]
    df = spark.createDataFrame([(c,) for c in chars], "c string").withColumn("fold", fold_case("c"))
    # next to another character, as a pattern of one character without a case is compared exactly
    same = F.expr("concat('x', c) rlike concat('(?iu)\\\\A\\\\Qx', fold, '\\\\E\\\\z')")
    folded = df.where("c != fold").cache()
    unequal = {r["c"] for r in folded.where(~same).collect()}
    character = spark._jvm.java.lang.Character
    assert folded.count() > 1000 and not [c for c in unequal if character.isDefined(ord(c))]
    # and nothing else has a case: a character that Java's upper or lower case changes is folded or is a fold
    known = {x for r in folded.collect() for x in r}
    cased = {r["c"] for r in df.where("length(upper(c)) = 1 and upper(c) != c or length(lower(c)) = 1 and lower(c) != c").collect()}
    assert not [c for c in cased - known if character.toUpperCase(ord(c)) != ord(c) or character.toLowerCase(ord(c)) != ord(c)]


def test_letters_beyond_two_bytes_match_only_themselves(spark):
    df = spark.createDataFrame([("\U00010400",), ("\U00010428",)], "name string")  # one Deseret letter, both cases
    assert [r[0] for r in df.select(equals_ignore_case("name", "\U00010400")).collect()] == [True, False]


def test_many_rules(spark):
    rules = rule_table(spark, [(i, "Name%d" % i, "t%d" % (i % 7)) for i in range(20_000)])
    df = spark.createDataFrame([("nAME19999",), ("name20000",)], "name string")
    assert {r["name"]: (r["rule_no"], r["route"]) for r in routing.route(df, rules).collect()} == {
        "nAME19999": (19999, "t0"), "name20000": (None, None)}


def test_first_match_wins_and_unmatched_is_null(spark):
    rules = [(1, "ann", "a"), (2, "ANN", "shadowed"), (3, "bob", "b")]
    df = spark.createDataFrame([("Ann",), ("bob",), ("carl",), (None,)], "name string")
    got = {r["name"]: r["route"] for r in routing.route(df, rule_table(spark, rules)).collect()}
    assert got == {"Ann": "a", "bob": "b", "carl": None, None: None}
    with_catch_all = rules + [(4, None, "rest"), (5, "carl", "never")]
    got = {r["name"]: r["route"] for r in routing.route(df, rule_table(spark, with_catch_all)).collect()}
    assert got == {"Ann": "a", "bob": "b", "carl": "rest", None: "rest"}


H = javaser.class_header(CLS, UID)


# Payloads made up for the test, several of them deliberately corrupted (truncated, junk, trailing bytes).
@pytest.mark.parametrize("value,status,id_,name", [
    (H + bytes.fromhex("740003713432740003416461"), "ok", "q42", "Ada"),
    (H + bytes.fromhex("7070"), "ok", None, None),
    (H + bytes.fromhex("74000070"), "ok", "", None),
    (H + bytes.fromhex("7400017871007E0003"), "ok", "x", "x"),
    (H + bytes.fromhex("740002C080740006EDA0BDEDB880"), "ok", "\x00", "\U0001F600"),
    (H + bytes.fromhex("707C0000000000010000") + b"x" * 65536, "ok", None, "x" * 65536),
    (None, "null_payload", None, None),
    (b"", "empty", None, None),
    (H + bytes.fromhex("7400046964"), "malformed", None, None),
    (bytes.fromhex("DEADBEEF"), "malformed", None, None),
    (H + bytes.fromhex("7070") + b"\x00", "malformed", None, None),
    (bytes.fromhex("ACED000574000178"), "wrong_class", None, None),
    (javaser.class_header("other.Thing", UID) + bytes.fromhex("7070"), "wrong_class", None, None),
    (bytes.fromhex("ACED000570"), "null_payload", None, None),
    (H + bytes.fromhex("7071007E0003"), "malformed", None, None),  # reference to a handle never assigned
    (H + bytes.fromhex("740001F0") + bytes.fromhex("70"), "malformed", None, None),  # 4-byte lead byte
    (H + bytes.fromhex("740002C18170"), "ok", "A", None),  # overlong form that Java accepts
])
def test_payload_statuses(spark, value, status, id_, name):
    df = spark.createDataFrame([(None if value is None else bytearray(value),)], "value binary")
    got = decode_payload(df, "value", CLS, UID).select("status", "id", "name").first()
    assert tuple(got) == (status, id_, name)
    assert javaser.decode_user(value, CLS, UID) == (status, id_, name)


@pytest.mark.parametrize("text", ["हिन्दी", "ภาษาไทย", "한국어", "q\x00q", "\U0001F600 ok", "ÿé", ""])
def test_text_reads_as_in_java(spark, text):
    """Java writes the field and reads it back; only text above U+FFFF or with U+0000 may need Python."""
    out = spark._jvm.java.io.ByteArrayOutputStream()
    spark._jvm.java.io.DataOutputStream(out).writeUTF(text)
    field = bytes(out.toByteArray())
    assert spark._jvm.java.io.DataInputStream(spark._jvm.java.io.ByteArrayInputStream(bytearray(field))).readUTF() == text
    df = spark.createDataFrame([(bytearray(H + b"\x70\x74" + field),)], "value binary")
    assert tuple(decode_payload(df, "value", CLS, UID).select("status", "id", "name").first()) == ("ok", None, text)


@pytest.mark.parametrize("text,jvm", [("हिन्दी", True), ("ภาษาไทย", True), ("한국어", True), ("\U0001F600", False)])
def test_ordinary_text_stays_out_of_python(spark, monkeypatch, text, jvm):
    @F.pandas_udf(payload.PAYLOAD_STRUCT)
    def marks(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None if v is None else "python", None, None) for v in values],
                            columns=["status", "id", "name"], dtype=object)

    monkeypatch.setattr(payload, "_rest_decoder", lambda class_name, uid: marks)
    df = spark.createDataFrame([(bytearray(javaser.encode_user("a", text, CLS, UID)),)], "value binary")
    assert decode_payload(df, "value", CLS, UID).first()["status"] == ("ok" if jvm else "python")


def test_newest_record_of_each_user(spark):
    def user(name):
        return javaser.encode_user("i", name, CLS, UID)
    keys = [b"a", b"a", b"b", b"b", b"a\xff", b"a\xfe", None, b"c"]
    # made-up records; the last is deliberately corrupted
    values = [user("old"), user("new"), user("gone"), None, user("x"), user(None), user("no key"), b"junk"]
    got = {bytes(r["key"]): (r["name"], r["offset"]) for r in records.latest_users(raw_frame(spark, keys, values), CLS, UID).collect()}
    assert got == {b"a": ("new", 1), b"a\xff": ("x", 4), b"a\xfe": (None, 5)}


def test_uid_is_checked_only_when_given(spark):
    other_uid = javaser.encode_user("a", "b", CLS, 2)
    df = spark.createDataFrame([(bytearray(other_uid),)], "value binary")
    assert decode_payload(df, "value", CLS, UID).first()["status"] == "wrong_class"
    assert tuple(decode_payload(df, "value", CLS).select("status", "id", "name").first()) == ("ok", "a", "b")


def test_encode_writes_modified_utf8_and_long_strings(spark):
    rows = spark.createDataFrame([(1, "\x00", "\U0001F600"), (2, None, "y" * 70000), (3, "", None)],
                                 schemas.PUBLISH_ROWS)
    got = {r["row_no"]: bytes(r["value"]) for r in records.encode_records(rows, CLS, UID).collect()}
    assert got[1] == H + bytes.fromhex("740002C080740006EDA0BDEDB880")
    assert got[2] == H + b"\x70" + b"\x7c" + struct.pack(">Q", 70000) + b"y" * 70000
    assert got[3] == H + bytes.fromhex("74000070")
    assert records.verify_roundtrip(rows, CLS, UID).first()["mismatches"] == 0


def test_audit_line_prints_real_partition_and_null_key(spark):
    raw = raw_frame(spark, [None, b"k"]).withColumn("partition", F.lit(7))
    lines = sorted(r["line"] for r in records.audit_log_lines(raw).collect())
    assert lines == ["Offset: 0 for topic: user and key: null at partition: 7",
                     "Offset: 1 for topic: user and key: k at partition: 7"]


def test_publishing_appends_after_existing_records(spark):
    import uuid

    from keyledger.sources.publish import publish
    from keyledger.sources.topics import write_topic_table
    work = "%s/tests-%s" % (spark.conf.get("spark.checkpoint.dir").rstrip("/"), uuid.uuid4().hex)
    existing = raw_frame(spark, [b"old", None, b"older"])
    write_topic_table(existing, work + "/topic")
    before = {str(r) for r in spark.read.parquet(work + "/topic").select(*existing.columns).collect()}
    rows = spark.createDataFrame([(5, "west", "Mo"), (6, None, "no id"), (7, "west", None)], schemas.PUBLISH_ROWS)
    got = publish(spark, rows, existing, work + "/topic", "user", 3, CLS, UID, work + "/published").collect()
    after = decode_payload(spark.read.parquet(work + "/topic"), "value", CLS, UID)
    assert len(before) == 3 and before <= {str(r) for r in after.select(*existing.columns).collect()}
    assert sorted((r["key"] and bytes(r["key"]).decode() or "") for r in got) == ["", "west", "west"]
    assert after.count() == 6 and {r["status"] for r in after.collect()} == {"ok"}
    assert all(r["offset"] > 2 for r in got if r["partition"] == 0)


def test_validate_reports_or_fails(spark):
    bad = raw_frame(spark, [b"k", None], values=[javaser.encode_user("a", "b", CLS, UID), b"\x00"])
    reported = {r["offset"]: r["status"] for r in records.validate_records(bad, CLS, UID, on_error="report").collect()}
    assert reported == {0: "ok", 1: "malformed"}
    with pytest.raises(records.BadRecordError) as info:
        records.validate_records(bad, CLS, UID)
    assert (info.value.partition, info.value.offset, info.value.status) == (0, 1, "malformed")
    good = raw_frame(spark, [b"k", None])
    assert records.validate_records(good, CLS, UID).count() == 2


def test_branch_selects_one_route(spark):
    rules = rule_table(spark, [(1, "ann", "a"), (2, None, "rest")])
    df = spark.createDataFrame([("ANN",), ("bob",), (None,)], "name string")
    assert [r["name"] for r in routing.branch(df, rules, "a").collect()] == ["ANN"]
    assert sorted(r["name"] or "" for r in routing.branch(df, rules, "rest").collect()) == ["", "bob"]

"""Properties over generated inputs, many examples per Spark job."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyledger import schemas
from keyledger.functions import javaser
from keyledger.functions.payload import decode_payload
from keyledger.operators import counts, records
from keyledger.sources.topics import kafka_starting_offsets

CLS, UID = "example.User", 1
# any code point except lone surrogates, which a Spark string cannot hold
TEXT = st.one_of(st.none(), st.text(st.characters(exclude_categories=["Cs"]), max_size=40),
                 st.just("\x00"), st.just("x" * 70000), st.just("\U0001F600" * 3))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=60))
def test_decoding_inverts_encoding(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], schemas.PUBLISH_ROWS)
    check = records.verify_roundtrip(rows, CLS, UID).first()
    assert (check["rows_checked"], check["mismatches"]) == (len(pairs), 0)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.binary(max_size=4)), max_size=80))
def test_counts_sum_to_records_with_a_key(spark, keys):
    data = [("user", 0, i, None, k, None) for i, k in enumerate(keys)]
    raw = spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, "
                                      "key binary, value binary")
    got = counts.count_by_key(records.audit_records(raw)).collect()
    assert sum(r["count"] for r in got) == sum(k is not None for k in keys)
    texts = {None if k is None else k.decode("utf-8", "replace") for k in keys}
    assert {r["key"] for r in got} == texts - {None}


def test_kafka_starting_offsets_name_only_committed_partitions(spark):
    committed = spark.createDataFrame(
        [("acct-counter", "user", 0, 5), ("acct-counter", "user", 3, 0), ("acct-counter", "other", 1, 9)],
        schemas.COMMITTED_OFFSETS)
    assert json.loads(kafka_starting_offsets(committed, ["user"])) == {"user": {"0": 5, "3": 0}}


PAYLOADS = st.builds(
    lambda a, b: javaser.encode_user(a, b, CLS, UID),
    st.one_of(st.none(), st.text(max_size=8)), st.one_of(st.none(), st.text(max_size=8)))


@st.composite
def damaged(draw):
    """A payload made up for the test, then cut, flipped, extended or spliced on purpose."""
    data = bytearray(draw(PAYLOADS))
    how = draw(st.sampled_from(["cut", "flip", "insert", "tail", "none"]))
    if how == "cut":
        data = data[:draw(st.integers(0, len(data)))]
    elif how == "flip" and data:
        i = draw(st.integers(0, len(data) - 1))
        data[i] = draw(st.integers(0, 255))
    elif how == "insert":
        i = draw(st.integers(0, len(data)))
        data[i:i] = draw(st.binary(min_size=1, max_size=3))
    elif how == "tail":
        data += draw(st.binary(min_size=1, max_size=3))
    return bytes(data)


@settings(max_examples=300, deadline=None)
@given(damaged())
def test_python_codec_never_raises(value):
    status, id_, name = javaser.decode_user(value, CLS, UID)
    assert status in {"ok", "null_payload", "empty", "wrong_class", "malformed"}
    if status != "ok":
        assert id_ is None and name is None


def test_python_codec_survives_deep_nesting():
    # made up for the test: class descriptors nested in each other's annotations, far deeper than a stack
    level = bytes([javaser.TC_CLASS, javaser.TC_CLASSDESC]) + b"\x00\x01A" + bytes(8) + b"\x02\x00\x00"
    nested = javaser.STREAM_MAGIC + javaser.STREAM_VERSION + level * 5000
    assert javaser.decode_user(nested, CLS, UID) == ("malformed", None, None)
    resets = javaser.STREAM_MAGIC + javaser.STREAM_VERSION + bytes([javaser.TC_RESET]) * 100000 + b"\x70"
    assert javaser.decode_user(resets, CLS, UID)[0] == "null_payload"


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(damaged(), min_size=50, max_size=150))
def test_spark_decode_agrees_with_python_on_damaged_payloads(spark, values):
    df = spark.createDataFrame([(bytearray(v),) for v in values], "value binary")
    got = [tuple(r) for r in decode_payload(df, "value", CLS, UID).select("status", "id", "name").collect()]
    assert got == [javaser.decode_user(v, CLS, UID) for v in values]


def test_nesting_depth_does_not_change_the_status():
    # made up for the test: an array of one array of one array, and so on, complete down to a null
    first = bytes.fromhex("757200") + b"\x13[Ljava.lang.Object;" + bytes(8) + bytes.fromhex("02000078700000" "0001")
    for levels in (0, 200, 5000):
        inner = bytes.fromhex("75" "71007e0000" "00000001") * levels
        payload = javaser.STREAM_MAGIC + javaser.STREAM_VERSION + first + inner + b"p"
        assert javaser.decode_user(payload, CLS, UID) == ("wrong_class", None, None)
        assert javaser.decode_user(payload[:-1], CLS, UID) == ("malformed", None, None)

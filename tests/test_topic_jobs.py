"""Jobs over whole topics that depend on the order of records, on summaries, or rewrite a topic, checked against plain
Python over whole tables."""

import datetime as dt
import itertools
import math
import uuid
from collections import Counter, defaultdict

import pytest

from keyledger import schemas
from keyledger.functions import javaser
from keyledger.operators import ordered, sizing, topics
from keyledger.plans import jobs
from tests import brute
from tests.conftest import normalize

FIRST, LAST = dt.date(2026, 3, 8), dt.date(2026, 3, 14)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = "%s/%s" % (data_dir, request.param)
    return folder, brute.decoded_user_rows(folder)


@pytest.fixture(autouse=True)
def short_parts(monkeypatch):
    """Parts so short that the tables' groups have many."""
    monkeypatch.setattr(ordered, "PART", 3000)


@pytest.fixture()
def work(spark):
    return "%s/tests-%s" % (spark.conf.get("spark.checkpoint.dir").rstrip("/"), uuid.uuid4().hex)


@pytest.fixture()
def one_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def multiset(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def once(rows):
    """Every record once."""
    return list({(r["topic"], r["partition"], r["offset"]): r for r in rows}.values())


def test_missing_offsets(spark, case):
    archived = defaultdict(set)
    for r in brute.rows(case[0], "topic_log"):
        archived[r["topic"], r["partition"]].add(r["offset"])
    want = [(*place, a + 1, b - 1, b - a - 1) for place, found in archived.items()
            for a, b in itertools.pairwise(sorted(found)) if b - a > 1]
    assert multiset(jobs.missing_offsets(spark, case[0]).collect()) == Counter(want)


def test_user_history(spark, case):
    folder, rows = case
    want, by_key = [], defaultdict(list)
    for r in once(rows):
        if r["key"] is not None and r["status"] not in ("malformed", "wrong_class"):
            by_key[r["key"]].append(r)
    for key, found in by_key.items():
        found.sort(key=lambda r: (r["offset"], r["partition"]))
        runs = [list(run) for _, run in itertools.groupby(found, key=lambda r: (r["status"] == "ok", r["id"], r["name"]))]
        for run, after in itertools.zip_longest(runs, runs[1:]):
            place = [[r and normalize(r[c]) for c in ("partition", "offset", "timestamp")] for r in (run[0], after and after[0])]
            if run[0]["status"] == "ok":
                want.append((key, run[0]["id"], run[0]["name"], len(run), *place[0], *(place[1] if after else [None] * 3)))
    assert multiset(jobs.user_history(spark, folder).collect()) == Counter(want)


def test_payload_sizes(spark, case):
    sizes = defaultdict(list)
    for r in brute.rows(case[0], "topic_log"):
        if r["value"] is not None and FIRST <= r["timestamp"].date() <= LAST:
            sizes[r["topic"], r["partition"]].append(len(r["value"]))
    got = jobs.payload_sizes(spark, case[0]).collect()
    assert {(r["topic"], r["partition"]): (r["records"], r["largest"]) for r in got} == {
        place: (len(found), max(found)) for place, found in sizes.items()}
    for r in got:
        found = sizes[r["topic"], r["partition"]]
        for share, size in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            assert size in found
            assert sum(s < size for s in found) <= (share + 0.01) * len(found)
            assert sum(s <= size for s in found) >= (share - 0.01) * len(found)


def test_route_audience(spark, case):
    folder, rows = case
    users, rules = defaultdict(set), brute.rows(folder, "route_rules")
    for r in rows:
        rule = brute.first_rule(r["name"], rules) if r["status"] == "ok" else None
        if rule and r["key"] is not None and FIRST <= r["timestamp"].date() <= LAST:
            users[rule["target_topic"]].add(r["key"])
    got = {(r["route_a"], r["route_b"]): r["users"] for r in jobs.route_audience(spark, folder).collect()}
    assert set(got) == {(a, b) for a in users for b in users if a <= b}
    for (a, b), count in got.items():
        assert abs(count - len(users[a] & users[b])) <= math.ceil(0.03 * len(users[a] | users[b]))


def test_hot_keys(spark, case):
    counts = brute.count(r["key"] for r in case[1])
    total = sum(counts.values())
    got = {bytes(r["key"]): r["records"] for r in jobs.hot_keys(spark, case[0]).collect()}
    assert {k for k, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert all(counts[k] >= 0.004 * total and abs(counts[k] - n) <= 0.001 * total for k, n in got.items())


def test_state_changes_equal_the_feed(spark, case):
    want = brute.count(r["key_text"] for r in case[1])
    got = {r["key"]: r["count"] for r in jobs.count_changes_in_state(spark, case[0]).collect()}
    assert got == dict(want)


def test_route_by_contained_name(spark, case):
    folder, rows = case
    rules = sorted(brute.rows(folder, "route_rules"), key=lambda r: r["rule_no"])

    def folded(text):
        return "".join(map(brute.fold, text))

    def target(name):
        return next((r["target_topic"] for r in rules if r["match_name"] is None
                     or name is not None and folded(r["match_name"]) in folded(name)), None)
    want = Counter((r["partition"], r["offset"], target(r["name"])) for r in rows if r["status"] == "ok")
    got = jobs.route_by_contained_name(spark, folder).select("partition", "offset", "route").collect()
    assert Counter(map(tuple, got)) == want


def plain_murmur2(data):
    """The hash one byte at a time, as published."""
    factor, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    for i in range(0, len(data) // 4 * 4, 4):
        k = int.from_bytes(data[i:i + 4], "little") * factor & mask
        h = h * factor & mask ^ (k ^ k >> 24) * factor & mask
    if len(data) % 4:
        h = (h ^ int.from_bytes(data[len(data) // 4 * 4:], "little")) * factor & mask
    h = (h ^ h >> 13) * factor & mask
    return h ^ h >> 15


def test_repartition_topic(spark, case):
    assert (plain_murmur2(b"foobar") & 0x7FFFFFFF) % 48 == 30
    source = {(r["partition"], r["offset"]): r for r in once(case[1])}
    got = jobs.repartition_topic(spark, case[0]).collect()
    assert len(got) == len(source)
    new = defaultdict(list)
    for r in got:
        old = source[r["source_partition"], r["source_offset"]]
        assert (r["key"], r["value"], normalize(r["timestamp"])) == (old["key"], old["value"], normalize(old["timestamp"]))
        if old["key"] is not None:
            assert r["partition"] == (plain_murmur2(old["key"]) & 0x7FFFFFFF) % 48
        new[r["partition"]].append((r["offset"], r["source_partition"], r["source_offset"]))
    for rows in new.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows))) and sorted(rows, key=lambda r: r[1:]) == rows
    assert set(new) <= set(range(48))


def plain_message(*fields):
    out = b""
    for tag, text in zip(b"\x0a\x12", fields):
        if text is not None:
            data = text.encode()
            size, length = len(data), b""
            while size > 127:
                length, size = length + bytes([size & 127 | 128]), size >> 7
            out += bytes([tag]) + length + bytes([size]) + data
    return out


def test_migrate_payloads(spark, case):
    want = {}
    for r in once(case[1]):
        if r["status"] in ("ok", "null_payload", "empty"):
            want[r["partition"], r["offset"]] = (r["key"], plain_message(r["id"], r["name"]) if r["status"] == "ok" else None)
    got = {(r["partition"], r["offset"]): (r["key"], r["value"]) for r in jobs.migrate_payloads(spark, case[0]).collect()}
    assert got == want


def test_half_characters_are_set_aside(spark):
    from keyledger.operators.topics import as_messages
    # made-up names: half of a surrogate pair, a real replacement character, a whole pair
    halves = [javaser.encode_user("i", n, "example.User", 1) for n in ("abc", "a�c", "a\U0001f600�")]
    halves[0] = halves[0].replace(b"abc", b"\xed\xa0\x80")
    rows = [("user", 0, i, dt.datetime(2026, 3, 1), None, bytearray(v)) for i, v in enumerate(halves)]
    got = as_messages(spark.createDataFrame(rows, schemas.RAW), "example.User", 1).orderBy("offset").collect()
    assert [r["problem"] for r in got] == ["half_character", None, None]
    assert bytes(got[2]["message"]) == plain_message("i", "a\U0001f600�")


def test_erase_users(spark, case):
    folder = case[0]
    asked = {r["key"] for r in brute.rows(folder, "lookup_keys")} - {None}
    asked_bytes = {k.encode() for k in asked}

    def erased(r):
        status, id_, _ = javaser.decode_user(r["value"], brute.USER_CLASS, brute.USER_UID)
        return r["key"] in asked_bytes or status == "ok" and id_ in asked
    want = [tuple(normalize(v) for v in r.values()) for r in brute.rows(folder, "topic_log") if not erased(r)]
    assert multiset(jobs.erase_users(spark, folder).collect()) == Counter(want)


def test_resume_publish(spark, case, work):
    folder, rows = case
    held = Counter((r["id"], r["name"]) for r in once(rows)
                   if r["status"] == "ok" and r["key"] == (None if r["id"] is None else r["id"].encode()))
    want = []
    for r in sorted(brute.rows(folder, "publish_rows"), key=lambda r: r["row_no"]):
        held[r["id"], r["name"]] -= 1
        if held[r["id"], r["name"]] < 0:
            want.append(r["row_no"])
    assert sorted(r["row_no"] for r in jobs.resume_publish(spark, folder, work).collect()) == want
    assert jobs.resume_publish(spark, folder, work).count() == 0


def test_every_published_row_is_acknowledged(spark, data_dir):
    folder = data_dir + "/sf0.001"
    got = jobs.publish_acknowledgements(spark, folder).collect()
    assert sorted(r["row_no"] for r in got) == sorted(r["row_no"] for r in brute.rows(folder, "publish_rows"))
    assert all(r["seen_at"] for r in got)


def test_a_publishing_stream_fails_on_a_lost_row(spark, data_dir, monkeypatch):
    from keyledger.sources.publish import PublishMismatchError
    from keyledger.streaming import publish
    whole = publish.published_rows
    monkeypatch.setattr(publish, "published_rows", lambda *args: whole(*args).where("row_no != 5"))
    with pytest.raises(PublishMismatchError, match="1 of"):
        jobs.publish_stream(spark, data_dir + "/sf0.001")


def test_publish_stream_reads_a_table_of_several_files(spark, work):
    rows = [(n, "user %d" % (n % 3), "name %d" % n) for n in range(20)]
    spark.createDataFrame(rows, schemas.PUBLISH_ROWS).repartition(3).write.parquet(work + "/publish_rows.parquet")
    spark.createDataFrame([("user", 0, 41, dt.datetime(2026, 3, 1), None, None)], schemas.RAW).write.parquet(work + "/topic_log.parquet")
    got = {r["row_no"]: (bytes(r["key"]), bytes(r["value"])) for r in jobs.publish_stream(spark, work).collect()}
    assert got == {n: (i.encode(), javaser.encode_user(i, name, jobs.USER_CLASS, jobs.USER_UID)) for n, i, name in rows}


def test_larger_topics_are_sorted_in_more_parts(spark, case, monkeypatch):
    monkeypatch.setattr(sizing, "PART_BYTES", 20_000)
    log = jobs.topic_log(spark, case[0])
    found = topics.distinct_records(log)
    assert found.rdd.getNumPartitions() == sizing.parts(log) > 10
    assert found.count() == len(once(r for r in brute.rows(case[0], "topic_log") if r["topic"] == "user"))

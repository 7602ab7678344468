"""Jobs that decode payloads, checked against a row-by-row Python version over whole tables."""

import uuid
from collections import Counter

import pytest

from keyledger.operators.records import BadRecordError
from keyledger.plans import jobs
from tests import brute
from tests.conftest import normalize

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = "%s/%s" % (data_dir, request.param)
    return folder, brute.decoded_user_rows(folder)


def multiset(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def test_decode_records(spark, case):
    folder, rows = case
    got = jobs.decode_records(spark, folder).collect()
    want = [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["key_text"], r["id"], r["name"], r["status"])
            for r in rows]
    assert multiset(got) == multiset(want)


def test_count_valid_by_key(spark, case):
    folder, rows = case
    got = {r["key"]: r["count"] for r in jobs.count_valid_by_key(spark, folder).collect()}
    assert got == dict(brute.count(r["key_text"] for r in rows if r["status"] == "ok"))


def test_group_by_selector(spark, case):
    folder, rows = case
    got = {r["key"]: r["count"] for r in jobs.group_by_selector(spark, folder).collect()}
    assert got == dict(brute.count(r["id"] for r in rows if r["status"] == "ok"))


def test_quarantine_bad_records(spark, case):
    folder, rows = case
    got = jobs.quarantine_bad_records(spark, folder).collect()
    want = [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["key"], r["value"], r["status"])
            for r in rows if r["status"] != "ok"]
    assert want and multiset(got) == multiset(want)


def test_ingest_user_archive_reconciles(spark, case):
    folder, rows = case
    got = jobs.ingest_user_archive(spark, folder).collect()
    want = [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["key_text"], r["id"], r["name"])
            for r in rows if r["status"] == "ok"]
    assert multiset(got) == multiset(want)


def test_validate_records_names_a_bad_record(spark, case):
    folder, rows = case
    bad = {(r["topic"], r["partition"], r["offset"], r["status"]) for r in rows if r["status"] != "ok"}
    with pytest.raises(BadRecordError) as info:
        jobs.validate_records(spark, folder)
    err = info.value
    assert (err.topic, err.partition, err.offset, err.status) in bad


def test_filter_ignore_case(spark, case):
    folder, rows = case
    got = jobs.filter_ignore_case(spark, folder).collect()
    want = [(r["partition"], r["offset"], r["key_text"], r["name"]) for r in rows
            if r["status"] == "ok" and brute.equals_ignore_case(r["name"], jobs.NAME_LITERAL)]
    assert want and multiset(got) == multiset(want)


def test_branch_first_match_and_route_counts(spark, case):
    folder, rows = case
    rules = brute.rows(folder, "route_rules")
    routed = [(r, brute.first_rule(r["name"], rules)) for r in rows if r["status"] == "ok"]
    got = jobs.branch_first_match(spark, folder).collect()
    want = [(r["partition"], r["offset"], r["key_text"], r["name"], rule and rule["target_topic"]) for r, rule in routed]
    assert multiset(got) == multiset(want)

    got_counts = {(r["route"], r["key"]): r["count"] for r in jobs.count_by_route(spark, folder).collect()}
    want_counts = Counter((rule["target_topic"], r["key_text"]) for r, rule in routed
                          if rule is not None and r["key_text"] is not None)
    assert got_counts == dict(want_counts)

    volume = {r["rule_no"]: r["records"] for r in jobs.route_volume(spark, folder).collect()}
    per_rule = Counter(rule["rule_no"] for _, rule in routed if rule is not None)
    assert volume == {rule["rule_no"]: per_rule.get(rule["rule_no"], 0) for rule in rules}


def test_route_user_topics_writes_routed_bytes(spark, case):
    folder, rows = case
    rules = brute.rows(folder, "route_rules")
    got = jobs.route_user_topics(spark, folder).collect()
    want = []
    for r in rows:
        rule = brute.first_rule(r["name"], rules) if r["status"] == "ok" else None
        if rule is not None:
            want.append((rule["target_topic"], r["partition"], r["offset"], r["key"], r["value"]))
    assert multiset(got) == multiset(want)


def test_encode_and_verify_roundtrip(spark, case):
    folder, _ = case
    source = brute.rows(folder, "publish_rows")
    got = {r["row_no"]: (bytes(r["key"]) if r["key"] is not None else None, bytes(r["value"]))
           for r in jobs.encode_records(spark, folder).collect()}
    for r in source:
        key = None if r["id"] is None else r["id"].encode("utf-8")
        assert got[r["row_no"]] == (key, brute.javaser.encode_user(r["id"], r["name"], brute.USER_CLASS, brute.USER_UID))
    check = jobs.verify_roundtrip(spark, folder).first()
    assert (check["rows_checked"], check["mismatches"]) == (len(source), 0)


@pytest.mark.parametrize("job", [jobs.publish_user_rows, jobs.publish_stream])
def test_publish_appends_after_existing_records(spark, case, job):
    folder, _ = case
    source = {r["row_no"]: r for r in brute.rows(folder, "publish_rows")}
    ends = {}
    for r in brute.rows(folder, "topic_log"):
        if r["topic"] == "user":
            ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"])
    got = job(spark, folder).collect()
    assert sorted(r["row_no"] for r in got) == sorted(source)
    seen, by_key = set(), {}
    for r in sorted(got, key=lambda x: x["row_no"]):
        src = source[r["row_no"]]
        assert r["topic"] == "user" and 0 <= r["partition"] < 12
        assert bytes(r["value"]) == brute.javaser.encode_user(src["id"], src["name"], brute.USER_CLASS, brute.USER_UID)
        assert (None if r["key"] is None else bytes(r["key"])) == (None if src["id"] is None else src["id"].encode())
        assert r["offset"] > ends.get(r["partition"], -1)
        assert (r["partition"], r["offset"]) not in seen
        seen.add((r["partition"], r["offset"]))
        if src["id"] is not None:
            assert by_key.setdefault(src["id"], r["partition"]) == r["partition"]
    for p in range(12):
        offsets = [r["offset"] for r in sorted(got, key=lambda x: x["row_no"]) if r["partition"] == p]
        assert offsets == sorted(offsets)


def test_user_count_app_stops_on_bad_payload(spark, case):
    folder, rows = case
    bad = {(r["topic"], r["partition"], r["offset"]) for r in rows if r["status"] != "ok"}
    with pytest.raises(BadRecordError) as info:
        jobs.user_count_app(spark, folder)
    err = info.value
    assert (err.topic, err.partition, err.offset) in bad


def test_payload_status_by_partition(spark, data_dir):
    folder = data_dir + "/odd"
    want = {}
    for r in brute.rows(folder, "topic_log"):
        if r["topic"] in ("user", "user-eu"):
            status = brute.javaser.decode_user(r["value"], brute.USER_CLASS, brute.USER_UID)[0]
            n, lo, hi = want.get((r["topic"], r["partition"], status), (0, r["offset"], r["offset"]))
            want[(r["topic"], r["partition"], status)] = (n + 1, min(lo, r["offset"]), max(hi, r["offset"]))
    got = {(r["topic"], r["partition"], r["status"]): (r["records"], r["first_offset"], r["last_offset"])
           for r in jobs.payload_status_by_partition(spark, folder).collect()}
    assert got == want


def test_user_count_app_counts_clean_topic(spark, data_dir):
    folder = data_dir + "/odd"
    rows = brute.decoded_user_rows(folder)
    clean = "%s/tests-clean-%s" % (spark.conf.get("spark.checkpoint.dir").rstrip("/"), uuid.uuid4().hex)
    # a topic holding only the decodable records of the odd tables, derived with Spark
    ok = jobs.user_records(spark, folder).where("status = 'ok'").select("offset", "partition")
    (jobs.topic_log(spark, folder).join(ok.distinct(), ["offset", "partition"], "left_semi")
     .write.parquet(clean + "/topic_log.parquet"))
    got = {r["key"]: r["count"] for r in jobs.user_count_app(spark, clean).collect()}
    assert got == dict(brute.count(r["key_text"] for r in rows if r["status"] == "ok"))


def test_key_twins(spark, case):
    folder, rows = case
    per_key = brute.count(r["key_text"] for r in rows)
    groups = {}
    for key, n in per_key.items():
        variants, records = groups.get(key.strip(" ").lower(), (0, 0))
        groups[key.strip(" ").lower()] = (variants + 1, records + n)
    want = {k: v for k, v in groups.items() if v[0] > 1}
    got = {r["folded"]: (r["variants"], r["records"]) for r in jobs.key_twins(spark, folder).collect()}
    assert want and got == want


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_latest_users(spark, data_dir, sub):
    folder = "%s/%s" % (data_dir, sub)
    newest = {}
    for r in brute.decoded_user_rows(folder):
        place = (r["offset"], r["partition"])
        if r["key"] is not None and r["status"] not in ("malformed", "wrong_class") and place >= newest.get(r["key"], (place,))[0]:
            newest[r["key"]] = (place, r)
    want = {(k, r["id"], r["name"], r["partition"], r["offset"]) for k, (_, r) in newest.items() if r["status"] == "ok"}
    got = [(bytes(r["key"]), *r[1:5]) for r in jobs.latest_users(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want

"""Streams over small landed files: restarts, rewritten batches, the checked count and the audit trail."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from keyledger import schemas
from keyledger.functions import javaser
from keyledger.operators.counts import latest_counts
from keyledger.streaming.feed import ChangeFeed

CLS, UID = "example.User", 1
GOOD = javaser.encode_user("any", "one", CLS, UID)


@pytest.fixture()
def work(spark):
    return "%s/tests-%s" % (spark.conf.get("spark.checkpoint.dir").rstrip("/"), uuid.uuid4().hex)


def land(spark, folder, keys, start=0, values=None):
    """Write one file of records with the given keys to the landing folder."""
    values = values or [GOOD] * len(keys)
    data = [("user", 0, start + i, dt.datetime(2026, 3, 1), None if k is None else bytearray(k),
             None if v is None else bytearray(v)) for i, (k, v) in enumerate(zip(keys, values))]
    spark.createDataFrame(data, schemas.RAW).coalesce(1).write.mode("append").parquet(folder)


def counts_of(feed):
    return {r["key"]: r["count"] for r in feed.current().collect()}


def test_counts_are_read_where_spark_writes_no_marker_files(spark, work):
    conf = spark._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        feed = ChangeFeed(spark, work + "/feed")
        feed.write(spark.createDataFrame([("k", 3)], "key string, count bigint"), 0)
        assert counts_of(feed) == {"k": 3}
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_folding_keeps_answers_batches_and_later_changes(spark, work):
    feed = ChangeFeed(spark, work + "/feed")
    feed.write(spark.createDataFrame([("a", 1), ("b", 2)], "key string, count bigint"), 0)
    feed.write(spark.createDataFrame([("a", 5)], "key string, count bigint"), 1)
    before = sorted(tuple(r) for r in feed.current().collect())
    feed.fold(1)
    assert sorted(tuple(r) for r in feed.recent().collect()) == before == [("a", 5, 1), ("b", 2, 0)]
    assert feed.read().count() == 3
    feed.write(spark.createDataFrame([("b", 9), ("c", 1)], "key string, count bigint"), 2)
    assert counts_of(feed) == {"a": 5, "b": 9, "c": 1}


def test_counts_match_latest_of_feed(spark):
    feed = spark.createDataFrame([("a", 1, 0), ("a", 3, 2), ("a", 3, 2), ("b", 2, 1)], schemas.UPDATES)
    assert sorted(tuple(r) for r in latest_counts(feed).collect()) == [("a", 3, 2), ("b", 2, 1)]


def test_a_batch_written_again_replaces_only_itself(spark, work):
    feed = ChangeFeed(spark, work + "/feed")
    for rows, batch in [([("a", 1)], 0), ([("b", 6)], 1), ([("b", 7)], 1)]:
        feed.write(spark.createDataFrame(rows, "key string, count bigint"), batch)
    assert sorted(tuple(r) for r in feed.read().collect()) == [("a", 1, 0), ("b", 7, 1)]


def job_folder(spark, folder, values, rules=()):
    """Input tables of the jobs that read a topic and its routing rules."""
    from keyledger.plans import jobs
    data = [("user", 0, i, dt.datetime(2026, 3, 1), bytearray(b"k"), bytearray(v)) for i, v in enumerate(values)]
    spark.createDataFrame(data, schemas.RAW).write.parquet(folder + "/topic_log.parquet")
    spark.createDataFrame(list(rules), schemas.ROUTE_RULES).write.parquet(folder + "/route_rules.parquet")
    return jobs


def test_topic_names_of_digits_stay_text_and_no_match_is_no_error(spark, work):
    user = javaser.encode_user("i", "ann", *job_class())
    jobs = job_folder(spark, work + "/a", [user], [(1, "Ann", "0042")])
    assert [r["target_topic"] for r in jobs.route_user_topics(spark, work + "/a").collect()] == ["0042"]
    jobs = job_folder(spark, work + "/b", [user], [(1, "bea", "0042")])
    assert jobs.route_user_topics(spark, work + "/b").count() == 0


def test_archives_that_are_all_good_or_all_bad(spark, work):
    jobs = job_folder(spark, work + "/good", [javaser.encode_user("i", "ann", *job_class())] * 2)
    assert jobs.ingest_user_archive(spark, work + "/good").count() == 2
    assert jobs.quarantine_bad_records(spark, work + "/good").count() == 0
    # made-up junk instead of payloads
    jobs = job_folder(spark, work + "/bad", [b"junk", b""])
    assert jobs.ingest_user_archive(spark, work + "/bad").count() == 0
    assert {r["status"] for r in jobs.quarantine_bad_records(spark, work + "/bad").collect()} == {"malformed", "empty"}


def job_class():
    from keyledger.plans import jobs
    return jobs.USER_CLASS, jobs.USER_UID


@pytest.fixture()
def growing(spark, work):
    """Input tables whose topic grows: ``grow(keys, start)`` adds one file of records to it."""
    folder = work + "/tables"
    good = javaser.encode_user("i", "n", *job_class())
    rows = {"count_changes": ([("a", 10, 4), ("a", 11, 5), ("quiet", 3, 2)], schemas.UPDATES),
            "lookup_keys": ([(1, "a"), (2, "quiet"), (3, None), (4, "b")], schemas.LOOKUP_KEYS),
            "committed_offsets": ([(app, "user", 0, 2) for app in ("acct-counter", "acct-audit")], schemas.COMMITTED_OFFSETS)}
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet("%s/%s.parquet" % (folder, name))

    def grow(keys, start):
        land(spark, folder + "/topic_log.parquet", keys, start, [good] * len(keys))
    return folder, grow


def test_application_continues_in_its_home(spark, work, growing):
    from keyledger.plans import jobs
    folder, grow = growing
    grow([b"a", None, b"a"], 0)
    assert {tuple(r) for r in jobs.user_count_app(spark, folder, work + "/home").collect()} == {("a", 2)}
    grow([b"b", b"a"], 3)
    for _ in range(2):
        assert {tuple(r) for r in jobs.user_count_app(spark, folder, work + "/home").collect()} == {("a", 3), ("b", 1)}
    assert sorted(r["offset"] for r in spark.read.parquet(work + "/home/audit").collect()) == [0, 1, 2, 3, 4]
    found = {r["probe_no"]: r["count"] for r in jobs.query_counts(spark, folder, work + "/home").collect()}
    assert found == {1: 3, 2: None, 3: None, 4: 1}
    with pytest.raises(ValueError, match="written by a stream"):
        jobs.resume_counts(spark, folder, work + "/home")


@pytest.mark.parametrize("job", ["resume_counts", "resume_counts_stream"])
def test_resumed_counts_continue_in_their_home(spark, work, growing, job):
    from keyledger.plans import jobs
    folder, grow = growing
    grow([b"a", b"a", b"a", None], 0)  # the first two are committed already
    totals = [{"a": 12, "quiet": 3}, {"a": 13, "quiet": 3, "b": 1}, {"a": 13, "quiet": 3, "b": 1}]
    for step, want in enumerate(totals):
        if step == 1:
            grow([b"b", b"a"], 4)
        assert {r["key"]: r["count"] for r in getattr(jobs, job)(spark, folder, work + "/home").collect()} == want
        reached = jobs.count_store(spark, work + "/home").positions().collect()
        assert [tuple(r) for r in reached] == [("acct-counter", "user", 0, 6 if step else 4)]


def test_resumed_audit_continues_in_its_home(spark, work, growing):
    from keyledger.plans import jobs
    from keyledger.streaming.feed import BatchTable
    folder, grow = growing
    grow([b"a", b"a", b"a", None], 0)
    new = [sorted(r["offset"] for r in jobs.resume_audit(spark, folder, work + "/home").collect())]
    grow([b"b"], 4)
    new += [sorted(r["offset"] for r in jobs.resume_audit(spark, folder, work + "/home").collect()) for _ in range(2)]
    trail = BatchTable(spark, work + "/home", schemas.AUDIT)
    assert new == [[2, 3], [4], []] and sorted(r["offset"] for r in trail.read().collect()) == [2, 3, 4]
    assert [r["next_offset"] for r in trail.positions().collect()] == [5]


def test_appended_batch_is_read_with_its_history(spark, work, growing):
    from keyledger.plans import jobs
    folder, grow = growing
    grow([b"a", b"b", b"b"], 1)
    assert {tuple(r) for r in jobs.append_count_batch(spark, folder, work + "/home").collect()} == {("b", 2, 6)}
    assert counts_of(jobs.count_store(spark, work + "/home")) == {"a": 11, "b": 2, "quiet": 3}


def test_a_feed_says_when_it_begins_after_the_asked_batch(spark, work):
    feed = ChangeFeed(spark, work + "/feed")
    feed.write_totals(spark.createDataFrame([("a", 5, 9)], schemas.UPDATES), 9)
    with pytest.raises(LookupError):
        feed.recent(as_of=8)


class CrashAfterWrite(ChangeFeed):
    """A feed whose first batch write succeeds and then fails, as a process would die before the commit."""

    crashed = False

    def write(self, rows, batch_id):
        super().write(rows, batch_id)
        if not CrashAfterWrite.crashed:
            CrashAfterWrite.crashed = True
            raise RuntimeError("lost before the commit")

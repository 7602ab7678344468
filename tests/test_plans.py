"""Plan shapes: one shuffle for a count, none for record-level jobs, filters and pruning at the scan."""

import pytest

from keyledger.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir + "/sf0.001"


def test_count_is_partial_then_one_exchange(spark, folder):
    text = plan(jobs.count_by_key(spark, folder))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user)" in text or "EqualTo(topic,user)" in text
    assert "ReadSchema: struct<topic:string,key:binary>" in text


@pytest.mark.parametrize("job", ["decode_records", "audit_records", "audit_log_lines",
                                 "filter_ignore_case", "quarantine_bad_records", "encode_records"])
def test_record_level_jobs_do_not_shuffle(spark, folder, job):
    text = plan(getattr(jobs, job)(spark, folder))
    assert "Exchange" not in text


def test_routing_broadcasts_the_rules_and_does_not_shuffle_the_log(spark, folder):
    text = plan(jobs.branch_first_match(spark, folder))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    # the only shuffle folds the rules to one row per name
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "offset" not in shuffles[0]


def test_committed_positions_reach_the_scan(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        lines = plan(jobs.read_from_commits(spark, folder)).splitlines()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in lines if "topic_log.parquet" in line)
    assert "GreaterThanOrEqual(offset," in scan.split("PushedFilters")[1]


def test_python_sees_only_the_payload_and_runs_once(spark, folder):
    text = plan(jobs.count_valid_by_key(spark, folder))
    assert text.count("ArrowEvalPython") == 1
    assert text.count("Exchange hashpartitioning") == 1
    # the status filter sits above the generator instead of copying the parse into itself
    filter_line = next(line for line in text.splitlines() if "Filter" in line and "status" in line)
    assert "substring" not in filter_line


def test_few_positions_need_no_join_and_many_are_broadcast(spark, folder, monkeypatch):
    from keyledger.operators import offsets
    text = plan(jobs.read_from_commits(spark, folder))
    assert "Join" not in text and "Exchange" not in text
    few = sorted(tuple(r) for r in jobs.read_from_commits(spark, folder).select("topic", "partition", "offset").collect())
    monkeypatch.setattr(offsets, "PUSHED_POSITIONS", 0)
    many = jobs.read_from_commits(spark, folder)
    text = plan(many)
    assert "BroadcastHashJoin" in text
    # the only shuffle folds the positions table to one row per partition, before it is broadcast
    assert text.count("Exchange hashpartitioning") == 1 and "partial_max(next_offset" in text
    assert sorted(tuple(r) for r in many.select("topic", "partition", "offset").collect()) == few


def test_point_lookup_on_the_feed_reaches_the_scan(spark, folder):
    import uuid

    from keyledger.streaming.feed import ChangeFeed
    root = "%s/tests-feed-%s" % (spark.conf.get("spark.checkpoint.dir").rstrip("/"), uuid.uuid4().hex)
    feed = ChangeFeed(spark, root)
    feed.write(spark.createDataFrame([("a", 1), ("b", 2)], "key string, count bigint"), 0)
    text = plan(feed.current().where("key = 'a'"))
    assert "EqualTo(key,a)" in text


@pytest.mark.parametrize("job", ["lookup_count", "lookup_materialized_count", "read_from_commits"])
def test_results_do_not_depend_on_the_broadcast_bound(spark, folder, job, monkeypatch):
    from keyledger.operators import sizing
    broadcast = sorted(tuple(r) for r in getattr(jobs, job)(spark, folder).collect())
    monkeypatch.setattr(sizing, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = getattr(jobs, job)(spark, folder)
        assert "BroadcastExchange" not in plan(shuffled_df)
        assert sorted(tuple(r) for r in shuffled_df.collect()) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

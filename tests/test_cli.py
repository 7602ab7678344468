"""The command-line runner writes a job's result as Parquet."""

import uuid

import pytest

from keyledger.plans.__main__ import JOB_NAMES, main


def test_job_names_cover_the_jobs():
    assert {"count_by_key", "user_count_app", "publish_user_rows", "route_volume"} <= set(JOB_NAMES)
    assert "table" not in JOB_NAMES and "topic_log" not in JOB_NAMES


def test_runs_a_job_into_a_folder(spark, data_dir):
    out = "%s/tests-cli-%s" % (spark.conf.get("spark.checkpoint.dir").rstrip("/"), uuid.uuid4().hex)
    assert main(["count_by_key", data_dir + "/sf0.001", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and sum(r["count"] for r in rows) > 0


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "x", "y"])

"""Each job whose result SQL can state equals its reference SQL run in DuckDB over the same tables."""

import pytest

from keyledger.plans import jobs
from keyledger.plans.reference import reference_names, reference_sql
from tests.conftest import duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = "%s/%s" % (data_dir, folder)
    result = getattr(jobs, name)(spark, path)
    expected = rows_of_duck(duck(path), reference_sql(name), result.columns)
    assert rows_of_spark(result) == expected

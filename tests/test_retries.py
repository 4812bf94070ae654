"""Check that results stay exact when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from rollcall.plans import archive, archive_sql, inputs, reports, reports_sql
from rollcall.sources.tables import read_table
from tests.support import assert_same_table, run_sql


def unreliable_table(spark, data_dir, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    df = read_table(spark, data_dir, name)
    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(reports.entity_report, reports_sql.ENTITY_REPORT, id="report"),
        pytest.param(archive.tagged_posts, archive_sql.TAGGED_POSTS, id="tags"),
    ],
)
def test_retried_tasks_do_not_double_count(
    shuffling_spark, odd_dir, monkeypatch, job, sql
):
    for module in (inputs, reports):
        monkeypatch.setattr(module, "read_table", unreliable_table)
    assert_same_table(job(shuffling_spark, odd_dir).toArrow(), run_sql(odd_dir, sql))

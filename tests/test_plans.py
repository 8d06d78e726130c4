"""Physical plans keep the properties that matter at scale."""

import pytest

from babeltide.plans import common, detection, sketches, submissions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    detection.detect_fixed, detection.account_language_profile, detection.mixed_language_messages,
    submissions.latest_revisions,
    sketches.sample_per_language, sketches.approx_distinct_accounts_per_language,
])
def test_no_single_partition_exchange(spark, sf0001, job):
    assert "SinglePartition" not in _plan(job(spark, sf0001))


def test_latest_revision_combines_before_the_shuffle(spark, sf0001):
    plan = _plan(common.latest(spark, sf0001))
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning(sub_id") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(common.latest(spark, sf0001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "body" in read_schema and "title" not in read_schema and "tags" not in read_schema

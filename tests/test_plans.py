"""Physical plans: filters reach the scan, columns are pruned, and no job pairs all rows."""

import pytest

from paddock.jobs import cdc, governance, qa, quality, star


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_feed_scan(spark, sf0001):
    plan = _plan(star.fact_results(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,results.race.v1)]" in plan
    feed_scans = [line for line in plan.split("\n") if "result_feed.parquet" in line or "ReadSchema: struct<topic" in line]
    assert feed_scans
    assert all("message_key" not in line and "kafka_partition" not in line for line in feed_scans)


@pytest.mark.parametrize("job", [
    star.race_results_board, star.driver_standing, quality.quality_gate, quality.profile_tables,
    governance.role_visibility_audit, cdc.cdc_catchup_history, qa.keyword_retrieve,
])
def test_no_job_pairs_all_rows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_row_filter_is_an_equi_join(spark, sf0001):
    plan = _plan(governance.row_filter(spark, sf0001, "viewer.t9@racing.example.com"))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan

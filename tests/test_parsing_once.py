"""Payloads are parsed once per row with the optimizer's default settings, not once per field."""

import pytest

from paddock.jobs.push import REQUIRED, typed_contract
from paddock.plans.rescue import type_with_rescue

FEED = "topic string, kafka_partition int, kafka_offset long, raw_json string, broker_ts timestamp, _ingested_at timestamp"


# The contract reads one form of each payload, rescued data two: as sent, and with quoted numbers.
@pytest.mark.parametrize("job, forms", [(typed_contract, 1), (type_with_rescue, 2)])
def test_each_payload_is_parsed_once(spark, job, forms):
    name = "spark.sql.optimizer.enableJsonExpressionOptimization"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        feed = spark.createDataFrame([("results.race.v1", 0, 1, '{"resultId": " 7 ", "points": 5.50}', None, None), ("results.race.v1", 0, 2, "no object", None, None)], FEED)
        found = job(feed)
        assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == forms
        assert found.where("points = 5.5").count() == 1
    finally:
        spark.conf.set(name, before)


def test_rejects_need_only_the_required_fields(spark):
    payload = '{"resultId": "\\t7 ", "raceId": "1", "driverId": "2", "constructorId": "3", "grid": " 4\\n", "positionOrder": "5", "laps": "6", "statusId": "8", "positionText": " R ", "points": "5.50 "}'
    rows = [("results.race.v1", 0, 1, payload.replace("\t", "\\t").replace("\n", "\\n"), None, None), ("results.race.v1", 0, 2, '{"resultId": "7 7"}', None, None)]
    feed = spark.createDataFrame(rows, FEED)
    whole, few = typed_contract(feed), typed_contract(feed, REQUIRED)
    assert set(few.columns) == {*REQUIRED, "_source_file", "_produced_at", "_accepted"}
    assert sorted(whole.select(few.columns).collect(), key=str) == sorted(few.collect(), key=str)
    kept = few.where("_accepted").first()
    assert (kept.result_id, kept.grid, kept.position_text, kept.points) == (7, 4, "R", 5.5) and few.where("not _accepted").count() == 1

"""Rescued values keep the text that the payload holds."""

import json

from paddock.plans.rescue import type_with_rescue


def test_numbers_are_rescued_as_written(spark):
    payloads = [
        '{"resultId": 1, "grid": 5.50, "laps": 1e3, "points": 7.50}',
        '{"resultId":2,"time":"a \\"grid\\": 9.90, 12:30","grid":-0.10,"nested":{"grid":7.70}}',
        '{"resultId": "3", "grid": "x1.0", "time": 1.20, "position": true, "laps": null, "raceId": "\\\\N"}',
        '{"resultId": 4, "grid": {"a": 1.50}, "laps": 99999999999}',
        '{"resultId": 5, "time": "' + "long 12 \\\\ text " * 20000 + '", "grid": 2.0}',
        "[1, 2]", "broken", None,
    ]
    rows = {r.resultId: r for r in type_with_rescue(spark.createDataFrame([(p,) for p in payloads], "raw_json string")).collect()}
    rescued = {k: json.loads(r._rescued_data) if r._rescued_data else None for k, r in rows.items()}
    assert rescued[1] == {"grid": "5.50", "laps": "1e3"} and rows[1].points == 7.5
    assert rescued[2] == {"grid": "-0.10"} and rows[2].time == 'a "grid": 9.90, 12:30'
    assert rescued[3] == {"grid": "x1.0", "position": "true"} and rows[3].time == "1.20"
    assert rescued[4]["laps"] == "99999999999" and json.loads(rescued[4]["grid"]) == {"a": 1.5}
    assert rescued[5] == {"grid": "2.0"} and len(rows[5].time) > 200000
    assert len(rows) == 5

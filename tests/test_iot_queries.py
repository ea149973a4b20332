"""Sensor-fleet queries checked against the same questions asked in SQL."""

from __future__ import annotations

import pytest

from fleetlake.plans import iot
from tests.oracle import assert_same, duck

CASES = [
    (iot.daily_device_avg_job, iot.DAILY_DEVICE_AVG_SQL),
    (iot.daily_device_avg_rolling_job, iot.DAILY_DEVICE_AVG_ROLLING_SQL),
    (iot.daily_device_avg_all_time_job, iot.DAILY_DEVICE_AVG_ALL_TIME_SQL),
    (iot.daily_device_avg_from_rollup_job, iot.DAILY_DEVICE_AVG_FROM_ROLLUP_SQL),
    (iot.daily_rollup_job, iot.DAILY_ROLLUP_SQL),
    (iot.rollup_merge_job, iot.DAILY_ROLLUP_SQL),
    (iot.device_window_mean_job, iot.DEVICE_WINDOW_MEAN_SQL),
    (iot.device_extremes_ranked_job, iot.DEVICE_EXTREMES_RANKED_SQL),
    (iot.device_extremes_union_job, iot.DEVICE_EXTREMES_UNION_SQL),
    (iot.device_extremes_single_job, iot.DEVICE_EXTREMES_SINGLE_SQL),
    (iot.sensor_min_max_job, iot.SENSOR_MIN_MAX_SQL),
    (iot.sensor_avg_gap_job, iot.SENSOR_AVG_GAP_SQL),
    (iot.sensor_avg_gap_seconds_job, iot.SENSOR_AVG_GAP_SECONDS_SQL),
    (iot.sensor_subset_job, iot.SENSOR_SUBSET_SQL),
    (iot.fleet_avg_gap_job, iot.FLEET_AVG_GAP_SQL),
    (iot.enrich_readings_job, iot.ENRICH_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)

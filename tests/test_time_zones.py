"""Reports on zone-less timestamps do not move with the session time zone."""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs
from tests.conftest import data_root, rows_of

TIME_REPORTS = ["monthly_trend", "weekday_distribution", "daily_volume", "month_completeness",
                "late_arrivals", "arrival_delay_distribution", "account_sessions", "account_velocity",
                "monthly_channel_volume", "date_range"]


@pytest.mark.parametrize("name", TIME_REPORTS)
def test_same_result_in_another_zone(spark, name):
    folder = f"{data_root()}/sf0.001"
    utc = rows_of([tuple(r) for r in getattr(jobs, name)(spark, folder).collect()])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
        other = rows_of([tuple(r) for r in getattr(jobs, name)(spark, folder).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == other

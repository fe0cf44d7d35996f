"""Month and day buckets are UTC whatever the session time zone."""

from __future__ import annotations

import os

import pytest

from helpers import normalized, rows
from tillslip.plans import analytics as A
from tillslip.plans import marts as M
from tillslip.plans.model import Warehouse

JOBS = [A.top_brands_latest_month, A.brand_rank_month_over_month, A.new_user_cohort_top_brand,
        M.status_by_scan_month, M.late_exports_by_month, M.signup_cohort_activity]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, job):
    wh = Warehouse.from_exports(spark, os.path.join(data_dir, "odd"))
    in_utc = normalized(rows(job(wh)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = normalized(rows(job(Warehouse.from_exports(
            spark, os.path.join(data_dir, "odd")))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc

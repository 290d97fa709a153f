"""Every job with an exact answer matches its DuckDB reference SQL on the sample tables."""

import os

import pytest

from compare import assert_same_rows, duck
from taxilens.operators import  reports, text
from taxilens.plans import jobs, sql

ORDERED = {"daily_district_counts": reports.DAILY_DISTRICT_COUNTS_SQL, "weekend_hourly_counts": reports.WEEKEND_HOURLY_COUNTS_SQL}
ORDERED_RUNNERS = {"daily_district_counts": jobs.run_daily_district_counts, "weekend_hourly_counts": jobs.run_weekend_hourly_counts}

SCALES = ["odd", "sf0.001", "sf0.01"]


def _folder(data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_reports(spark, data_root, scale, name):
    folder = _folder(data_root, scale)
    assert_same_rows(ORDERED_RUNNERS[name](spark, folder), duck(folder), ORDERED[name], ordered=True)

"""Invariants over the sample tables: counts add up, and session settings change nothing."""

import pytest
from pyspark.sql import functions as F

from taxilens.operators import reports
from taxilens.operators.cleaning import cleaning_audit
from taxilens.plans import jobs
from taxilens.sources.tables import read_feed, table_path
from taxilens.streaming.decode import decode_trips, enrich


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _total(df, column="trips"):
    return df.agg(F.sum(column)).collect()[0][0]


def test_grouped_counts_sum_to_clean_rows(spark, folder):
    clean = jobs.clean(spark, folder)
    n = clean.count()
    for report in (
        reports.hourly_counts,
        reports.daily_district_counts,
        reports.vendor_day_hour_counts,
        reports.vendor_hour_counts,
        reports.district_hour_counts,
        reports.origin_destination_counts,
        reports.date_district_counts,
    ):
        assert _total(report(clean)) == n, report.__name__
    audit = {r["outcome"]: r["rows"] for r in cleaning_audit(jobs.trips(spark, folder)).collect()}
    assert sum(audit.values()) == jobs.trips(spark, folder).count()
    assert audit["kept"] == n


def test_feed_counts_sum_to_lines(spark, folder):
    lines = read_feed(spark, table_path(folder, "trip_feed"))
    enriched = enrich(decode_trips(lines))
    assert _total(reports.hourly_counts(enriched)) == lines.count()
    assert _total(reports.vendor_day_hour_counts(enriched)) == lines.count()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, folder, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        lines = read_feed(spark, table_path(folder, "trip_feed"))
        decoded = sorted((tuple(r) for r in enrich(decode_trips(lines)).select("seq", "id", "hour", "vendor_id", "trip_duration").collect()), key=repr)
        clean = sorted((tuple(r) for r in reports.hourly_counts(jobs.clean(spark, folder)).collect()), key=repr)
        means = sorted((tuple(r) for r in reports.district_avg_distance(jobs.clean(spark, folder)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    spark.conf.set("spark.sql.ansi.enabled", "true" if ansi == "false" else "false")
    try:
        lines = read_feed(spark, table_path(folder, "trip_feed"))
        assert decoded == sorted((tuple(r) for r in enrich(decode_trips(lines)).select("seq", "id", "hour", "vendor_id", "trip_duration").collect()), key=repr)
        assert clean == sorted((tuple(r) for r in reports.hourly_counts(jobs.clean(spark, folder)).collect()), key=repr)
        assert means == sorted((tuple(r) for r in reports.district_avg_distance(jobs.clean(spark, folder)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)

"""Batch jobs over a folder of Parquet tables.

Each ``run_*`` function takes a session and the folder holding the tables
(``taxi_trips``, ``trip_feed``, ``lookup_requests``, ``documents``) and
returns the job's result as a DataFrame. Jobs that must write a table
(landing, word-count output, CSV round trips) write under a fresh folder in
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.functions.calendar import calendar_parts
from taxilens.operators import demand, lookups, models, quality, reports, sharing, sketches
from taxilens.operators.cleaning import (
    clean_trips,
    cleaning_audit,
    geofence,
    with_distance,
    with_districts,
)
from taxilens.operators.text import word_count
from taxilens.plans import landing, report_store
from taxilens.plans.menu import run_menu_report
from taxilens.plans.sql import district_whole_km
from taxilens.session import run_folder
from taxilens.sources.tables import (
    read_documents,
    read_feed,
    read_requests,
    read_trips,
    table_path,
)
from taxilens.streaming.decode import decode_trips, enrich

# Parameters of the point-and-hour report: a point in district 2 at 18:00.
POINT_LONGITUDE = -73.99
POINT_LATITUDE = 40.75
POINT_HOUR = 18


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "taxi_trips"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(trips(spark, data_dir))


def run_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with both ends inside the city box, rows unchanged."""
    return geofence(trips(spark, data_dir))


def run_district_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end district of each fenced trip."""
    return with_districts(geofence(trips(spark, data_dir))).select(
        "id", "district_start", "district_end"
    )


def run_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded great-circle distance of each fenced trip."""
    return with_distance(geofence(trips(spark, data_dir))).select("id", "distance_km")


def run_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month, hour, day of year and weekday of every trip's pickup."""
    parts = calendar_parts("pickup_datetime")
    return trips(spark, data_dir).select("id", *[c.alias(n) for n, c in parts.items()])


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips: fenced, tagged, measured, dated, zero distances dropped."""
    return clean(spark, data_dir)


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaning outcome over the whole export."""
    return cleaning_audit(trips(spark, data_dir))


def run_daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 1: trips per day of month and start district, ordered."""
    return reports.daily_district_counts(clean(spark, data_dir))


def run_district_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 2: mean trip duration per start district."""
    return reports.district_avg_duration(clean(spark, data_dir))


def run_top_district_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 2: the district with the longest mean duration."""
    return reports.top_district_by_duration(clean(spark, data_dir))


def run_district_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 2: whole-km and exact mean distance per start district."""
    return reports.district_avg_distance(clean(spark, data_dir))


def run_top_district_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 2: the district with the longest whole-km mean distance."""
    return reports.top_district_by_distance(clean(spark, data_dir))


def run_long_group_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 3: trips of at least 1 km and 10 minutes with three or more passengers."""
    return reports.long_group_trips(clean(spark, data_dir)).select(
        "distance_km", "trip_duration", "passenger_count"
    )


def run_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 4: trips per hour of day."""
    return reports.hourly_counts(clean(spark, data_dir))


def run_point_hour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 5: trips starting in the district of a point at 18:00."""
    return reports.trips_at(clean(spark, data_dir), POINT_LONGITUDE, POINT_LATITUDE, POINT_HOUR)


def run_point_hour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 5: the number of those trips, as one row."""
    return reports.count_at(clean(spark, data_dir), POINT_LONGITUDE, POINT_LATITUDE, POINT_HOUR)


def run_district_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 2 in one pass, with the leading districts flagged."""
    return reports.district_summary(clean(spark, data_dir))


def run_implausible_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose duration is missing, not positive or implies over 100 km/h."""
    return reports.implausible_speed_trips(clean(spark, data_dir))


def run_hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip speed per start district and hour of day."""
    return reports.hourly_speed_profile(clean(spark, data_dir))


def run_vendor_day_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 6: trips per day of year, vendor and hour."""
    return reports.vendor_day_hour_counts(clean(spark, data_dir))


def run_vendor_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of day and vendor."""
    return reports.vendor_hour_counts(clean(spark, data_dir))


def run_weekend_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 7: trips per hour on Sundays and Saturdays, ordered."""
    return reports.weekend_hourly_counts(clean(spark, data_dir))


def run_vendor_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu report 8: busiest hour per vendor on days 1 to 7 of the year."""
    return reports.vendor_peak_hours(clean(spark, data_dir), (1, 7))


def run_vendor_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hour per vendor on every day of the year."""
    return reports.vendor_peak_hours(clean(spark, data_dir), None)


def run_daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day-long tumbling window of pickup time."""
    return reports.window_counts(clean(spark, data_dir), "1 day")


def run_time_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour-long window of the time of day, dates folded together."""
    return reports.time_of_day_counts(clean(spark, data_dir), 3600)


def run_district_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start district and hour: every point-and-hour answer at once."""
    return reports.district_hour_counts(clean(spark, data_dir))


def run_origin_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pair of start and end district."""
    return reports.origin_destination_counts(clean(spark, data_dir))


def run_date_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar date and start district."""
    return reports.date_district_counts(clean(spark, data_dir))


def run_top_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten exact pickup points where most trips start."""
    return reports.top_pickup_points(clean(spark, data_dir), 10)


def run_lookup_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every stored point-and-hour request."""
    requests = read_requests(spark, table_path(data_dir, "lookup_requests"))
    return lookups.lookup_request_counts(requests, clean(spark, data_dir))


def run_lookup_answers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every stored point-and-hour request as they stood when it was asked."""
    requests = read_requests(spark, table_path(data_dir, "lookup_requests"))
    return lookups.lookup_answers_as_of(requests, clean(spark, data_dir))


def run_lookup_request_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips behind every stored point-and-hour request."""
    requests = read_requests(spark, table_path(data_dir, "lookup_requests"))
    return lookups.lookup_request_trips(requests, clean(spark, data_dir))


def run_duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids exported more than once, with copies and versions."""
    return quality.duplicate_trip_report(trips(spark, data_dir))


def run_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-and-forward flag variants of the export and their normalized value."""
    return quality.flag_audit(trips(spark, data_dir))


def run_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per trip-duration outcome of the export."""
    return quality.duration_audit(trips(spark, data_dir))


def _decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trips(read_feed(spark, table_path(data_dir, "trip_feed")), isolate=False)


def run_feed_missing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported trip ids that no feed line delivered."""
    return quality.missing_from_feed(trips(spark, data_dir), _decoded_feed(spark, data_dir))


def run_stream_batch_hourly_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour in the export and in the feed, and the gap."""
    return quality.hourly_reconcile(trips(spark, data_dir), enrich(_decoded_feed(spark, data_dir)))


def run_daily_distinct_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trip ids per pickup date."""
    return sketches.daily_distinct_trips_approx(trips(spark, data_dir))


def run_district_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of duration per start district."""
    return sketches.district_duration_quantiles(clean(spark, data_dir))


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest number of trips under way at once on each date, and when it is reached."""
    return reports.peak_trips_under_way(clean(spark, data_dir))


def run_trip_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed trips, stored anew with those of one district and hour together."""
    uri = run_folder(spark, "trip_lookup_layout")
    landing.land_trips(trips(spark, data_dir), uri)
    landing.lay_out_for_lookups(spark, uri)
    return landing.read_landed(spark, uri)


def run_trip_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four demand reports, answered from stored counts that are refreshed month by month."""
    uri = run_folder(spark, "trip_report_refresh")
    report_store.refresh_counts(trips(spark, data_dir), uri)
    return report_store.stored_reports(spark, uri)


def run_shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that could have shared a taxi with another, per start district and hour."""
    return sharing.shareable_trips(clean(spark, data_dir))


def run_pickup_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where pickups crowd together, as places for taxis to wait."""
    return demand.pickup_hot_spots(clean(spark, data_dir))


def run_unusual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per date, district and hour, with the hours flagged that are far from usual."""
    return demand.unusual_demand(clean(spark, data_dir))


def run_district_taxis_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis that must stand in each district at midnight to serve the date's trips."""
    return demand.district_taxis_needed(clean(spark, data_dir))


def run_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the clean trips."""
    return sketches.trip_sample(trips(spark, data_dir), 0.01)


def run_pickup_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters of pickup points, seeded at the district centres."""
    return models.pickup_kmeans(clean(spark, data_dir))


def run_district_flow_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of taxis per district from start-to-end flows."""
    return models.district_flow_stationary(clean(spark, data_dir))


def run_trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of every clean trip from a fitted log-linear model."""
    return models.trip_duration_model(clean(spark, data_dir))


def run_hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day trips per start district and hour."""
    return models.hourly_demand_forecast(clean(spark, data_dir))


def run_sql_trip_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole-km distance per start district, answered in SQL."""
    return district_whole_km(spark, clean(spark, data_dir))


def run_trip_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the clean trips under a fresh folder and return the landed table."""
    uri = f"{run_folder(spark, 'trip_landing')}/trips"
    landing.land_trips(trips(spark, data_dir), uri)
    return landing.read_landed(spark, uri)


def run_month_hourly_counts(spark: SparkSession, data_dir: str, landed: str | None = None) -> DataFrame:
    """March trips per hour, from the March partition of the table at ``landed``, or of one landed now."""
    uri = landed or f"{run_folder(spark, 'month_hourly_counts')}/trips"
    if not landed:
        landing.land_trips(trips(spark, data_dir), uri)
    return landing.month_hourly_counts(spark, uri, 3)


def run_trip_report_menu(spark: SparkSession, data_dir: str, report: int = 5) -> DataFrame:
    """Clean once, then answer one menu report (default: the point-and-hour trips)."""
    return run_menu_report(
        clean(spark, data_dir), report, lon=POINT_LONGITUDE, lat=POINT_LATITUDE, hour=POINT_HOUR
    )


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words of the documents, write the counts to an output folder, read them back."""
    out = f"{run_folder(spark, 'word_count')}/counts"
    word_count(read_documents(spark, table_path(data_dir, "documents"))).write.mode(
        "errorifexists"
    ).parquet(out)
    return spark.read.parquet(out)

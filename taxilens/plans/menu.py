"""The report menu: load and clean the trip export once, then answer the chosen reports.

Reports, by number:

1. trips per day of month and start district;
2. mean duration and mean distance per start district, with the top districts;
3. long group trips (at least ``min_km``, ``min_seconds`` and ``min_passengers``);
4. trips per hour of day;
5. trips starting in the district of a point (``lon``, ``lat``) at ``hour``;
6. trips per day of year, vendor and hour;
7. weekend trips per weekday and hour;
8. the busiest hour per vendor and day of year (``first_day`` to ``last_day``).

Run from the command line, for example::

    python -m taxilens.plans.menu --trips s3://bucket/trips.parquet --report 1 4 5 \\
        --lon -73.99 --lat 40.75 --hour 18 --output s3://bucket/reports

Each report goes to its own folder ``report_<number>`` of the output, or is printed in full.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import reports
from taxilens.operators.cleaning import clean_trips
from taxilens.plans.landing import read_landed
from taxilens.sources.csv import read_trips_csv
from taxilens.sources.tables import read_trips

REPORTS = {
    1: "trips per day of month and start district",
    2: "mean duration and distance per start district",
    3: "long group trips",
    4: "trips per hour of day",
    5: "trips near a point at an hour",
    6: "trips per day of year, vendor and hour",
    7: "weekend trips per hour",
    8: "busiest hour per vendor and day",
}


def run_menu_report(
    clean: DataFrame,
    report: int,
    lon: float = -73.99,
    lat: float = 40.75,
    hour: int = 18,
    min_km: float = 1.0,
    min_seconds: int = 600,
    min_passengers: int = 3,
    first_day: int = 1,
    last_day: int = 7,
) -> DataFrame:
    """Answer menu report ``report`` (1 to 8) over clean trips."""
    if report == 1:
        return reports.daily_district_counts(clean)
    if report == 2:
        return reports.district_summary(clean)
    if report == 3:
        return reports.long_group_trips(clean, min_km, min_seconds, min_passengers).select(
            "distance_km", "trip_duration", "passenger_count"
        )
    if report == 4:
        return reports.hourly_counts(clean)
    if report == 5:
        return reports.trips_at(clean, lon, lat, hour)
    if report == 6:
        return reports.vendor_day_hour_counts(clean)
    if report == 7:
        return reports.weekend_hourly_counts(clean)
    if report == 8:
        return reports.vendor_peak_hours(clean, (first_day, last_day))
    raise ValueError(f"unknown report {report}; choose one of {sorted(REPORTS)}")


def load_clean(spark: SparkSession, trips_path: str, fmt: str = "parquet", persist: bool = True, multi_line: bool = True) -> DataFrame:
    """Clean trips from the export (``parquet`` or header ``csv``) or from a table that is ``landed`` already.

    An export is cleaned once and persisted for several reports. ``multi_line``
    is for CSV values that hold line breaks; without it, large files are split over tasks.
    """
    if fmt == "landed":
        return read_landed(spark, trips_path)
    trips = read_trips_csv(spark, trips_path, multi_line) if fmt == "csv" else read_trips(spark, trips_path)
    clean = clean_trips(trips)
    return clean.persist(StorageLevel.MEMORY_AND_DISK) if persist else clean


def print_rows(table: DataFrame) -> None:
    """Print a whole table, tab-separated under its column names, a partition at a time."""
    print(*table.columns, sep="\t")
    for row in table.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--trips", required=True, help="trip export, or landed table with --format landed")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "landed"))
    parser.add_argument("--single-line", action="store_true", help="no CSV value holds a line break: split large files over tasks")
    parser.add_argument("--report", type=int, nargs="+", required=True, choices=sorted(REPORTS), help="one or more report numbers")
    parser.add_argument("--lon", type=float, default=-73.99)
    parser.add_argument("--lat", type=float, default=40.75)
    parser.add_argument("--hour", type=int, default=18)
    parser.add_argument("--min-km", type=float, default=1.0)
    parser.add_argument("--min-seconds", type=int, default=600)
    parser.add_argument("--min-passengers", type=int, default=3)
    parser.add_argument("--first-day", type=int, default=1)
    parser.add_argument("--last-day", type=int, default=7)
    parser.add_argument("--output", help="folder for the reports as Parquet; printed when left out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("taxilens-menu").getOrCreate()
    clean = load_clean(spark, args.trips, args.format, persist=len(args.report) > 1, multi_line=not args.single_line)
    for number in args.report:
        result = run_menu_report(
            clean, number, lon=args.lon, lat=args.lat, hour=args.hour, min_km=args.min_km, min_seconds=args.min_seconds,
            min_passengers=args.min_passengers, first_day=args.first_day, last_day=args.last_day,
        )
        if args.output:
            result.write.mode("errorifexists").parquet(f"{args.output.rstrip('/')}/report_{number}")
        else:
            print(f"# {number}: {REPORTS[number]}")
            print_rows(result)


if __name__ == "__main__":
    main()

"""Every report with a reference query returns exactly what that query returns."""

import pytest

from cabflow.plans import (
    landing_reports, publishing, time_reports, trip_quality, weather_reports, zone_reports,
)
from tests.oracle import assert_matches_sql

CASES = [
    (landing_reports.monthly_file_manifest, landing_reports.MONTHLY_FILE_MANIFEST_SQL),
    (time_reports.trips_by_pickup_hour, time_reports.PICKUP_HOUR_PROFILE_SQL),
    (time_reports.trips_by_pickup_weekday, time_reports.PICKUP_WEEKDAY_PROFILE_SQL),
    (time_reports.trips_by_weekday_hour, time_reports.WEEKDAY_HOUR_PROFILE_SQL),
    (time_reports.trips_by_pickup_week, time_reports.PICKUP_WEEK_PROFILE_SQL),
    (time_reports.trips_with_time_parts, time_reports.TIME_PARTS_SQL),
    (time_reports.monthly_service_summary, time_reports.MONTHLY_SERVICE_SUMMARY_SQL),
    (time_reports.daily_trips_rolling, time_reports.DAILY_TRIPS_ROLLING_SQL),
    (time_reports.running_monthly_revenue, time_reports.RUNNING_MONTHLY_REVENUE_SQL),
    (time_reports.busiest_hours_per_weekday, time_reports.BUSIEST_HOURS_PER_WEEKDAY_SQL),
    (time_reports.trip_duration_by_hour, time_reports.TRIP_DURATION_BY_HOUR_SQL),
    (time_reports.tip_rate_by_hour, time_reports.TIP_RATE_BY_HOUR_SQL),
    (time_reports.dst_gap_pickups, time_reports.DST_GAP_PICKUPS_SQL),
    (time_reports.overnight_trips, time_reports.OVERNIGHT_TRIPS_SQL),
    (time_reports.late_arriving_trips, time_reports.LATE_ARRIVING_TRIPS_SQL),
    (time_reports.month_over_month_growth, time_reports.MONTH_OVER_MONTH_GROWTH_SQL),
    (trip_quality.stacked_services, trip_quality.STACKED_SERVICES_SQL),
    (trip_quality.dedupe_trips, trip_quality.DEDUPE_TRIPS_SQL),
    (trip_quality.duplicate_trip_rows, trip_quality.DUPLICATE_TRIP_ROWS_SQL),
    (trip_quality.amount_consistency_check, trip_quality.AMOUNT_CONSISTENCY_CHECK_SQL),
    (trip_quality.data_quality_summary, trip_quality.DATA_QUALITY_SUMMARY_SQL),
    (trip_quality.speed_outliers, trip_quality.SPEED_OUTLIERS_SQL),
    (trip_quality.passenger_count_distribution, trip_quality.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (trip_quality.vendor_monthly_share, trip_quality.VENDOR_MONTHLY_SHARE_SQL),
    (trip_quality.rate_code_summary, trip_quality.RATE_CODE_SUMMARY_SQL),
    (trip_quality.revenue_by_payment_type, trip_quality.REVENUE_BY_PAYMENT_TYPE_SQL),
    (trip_quality.green_trip_type_split, trip_quality.GREEN_TRIP_TYPE_SPLIT_SQL),
    (zone_reports.trips_with_zones, zone_reports.TRIPS_WITH_ZONES_SQL),
    (zone_reports.borough_flow_matrix, zone_reports.BOROUGH_FLOW_MATRIX_SQL),
    (zone_reports.top_pickup_zones_per_borough, zone_reports.TOP_PICKUP_ZONES_PER_BOROUGH_SQL),
    (zone_reports.top_routes, zone_reports.TOP_ROUTES_SQL),
    (zone_reports.airport_trips_monthly, zone_reports.AIRPORT_TRIPS_MONTHLY_SQL),
    (zone_reports.unknown_zone_trips, zone_reports.UNKNOWN_ZONE_TRIPS_SQL),
    (zone_reports.hourly_zone_demand, zone_reports.HOURLY_ZONE_DEMAND_SQL),
    (zone_reports.zone_hour_rank, zone_reports.ZONE_HOUR_RANK_SQL),
    (zone_reports.fare_per_mile_by_borough, zone_reports.FARE_PER_MILE_BY_BOROUGH_SQL),
    (zone_reports.round_trip_share, zone_reports.ROUND_TRIP_SHARE_SQL),
    (zone_reports.service_share_by_borough, zone_reports.SERVICE_SHARE_BY_BOROUGH_SQL),
    (zone_reports.route_travel_times, zone_reports.ROUTE_TRAVEL_TIMES_SQL),
    (zone_reports.weekly_borough_flows, zone_reports.WEEKLY_BOROUGH_FLOWS_SQL),
    (publishing.published_weekday_hour_profile, publishing.PUBLISHED_WEEKDAY_HOUR_PROFILE_SQL),
    (weather_reports.enrich_with_weather, weather_reports.ENRICH_WITH_WEATHER_SQL),
    (weather_reports.pickups_without_weather, weather_reports.PICKUPS_WITHOUT_WEATHER_SQL),
    (weather_reports.weather_condition_demand, weather_reports.WEATHER_CONDITION_DEMAND_SQL),
    (weather_reports.weather_feed_check, weather_reports.WEATHER_FEED_CHECK_SQL),
    (landing_reports.file_inventory, landing_reports.FILE_INVENTORY_SQL),
    (landing_reports.landing_status, landing_reports.LANDING_STATUS_SQL),
    (landing_reports.split_csv_fields, landing_reports.SPLIT_CSV_FIELDS_SQL),
    (landing_reports.apply_trip_schema, landing_reports.APPLY_TRIP_SCHEMA_SQL),
    (landing_reports.quarantine_report, landing_reports.QUARANTINE_REPORT_SQL),
    (landing_reports.header_drift_report, landing_reports.HEADER_DRIFT_REPORT_SQL),
    (landing_reports.backfill_plan, landing_reports.BACKFILL_PLAN_SQL),
    (landing_reports.delivery_corrections, landing_reports.DELIVERY_CORRECTIONS_SQL),
    (publishing.merge_service_files, publishing.MERGE_SERVICE_FILES_SQL),
    (publishing.csv_to_parquet, publishing.CSV_TO_PARQUET_SQL),
    (publishing.csv_to_avro, publishing.CSV_TO_AVRO_SQL),
    (publishing.publish_trip_formats, publishing.PUBLISH_TRIP_FORMATS_SQL),
    (publishing.verify_published_outputs, publishing.VERIFY_PUBLISHED_OUTPUTS_SQL),
    (publishing.backfill_months, publishing.BACKFILL_MONTHS_SQL),
    (publishing.reference_schema_parquet, publishing.REFERENCE_SCHEMA_PARQUET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


# Tables with nulls, repeated rows and repeated keys.
ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "trips_by_weekday_hour", "trips_with_time_parts", "dedupe_trips", "duplicate_trip_rows",
    "amount_consistency_check", "data_quality_summary", "passenger_count_distribution", "vendor_monthly_share",
    "trips_with_zones", "unknown_zone_trips", "enrich_with_weather", "weather_condition_demand",
    "weather_feed_check", "apply_trip_schema", "quarantine_report", "csv_to_parquet", "verify_published_outputs",
}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[j.__name__ for j, _ in ODD_CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_root, job, sql):
    assert_matches_sql(job(spark, odd_root), sql, odd_root)

"""Access to the operational tables stored as Parquet, one file or folder per table.

Reads go through ``spark.read.parquet`` so that Catalyst prunes columns and
pushes filters into the scan; nothing here materialises data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the operational tables. A column that a table lacks reads as NULL of its type.
SCHEMAS = {
    "parcel_orders": (
        "id long, order_number string, customer_id long, service_name string, order_date timestamp_ntz, "
        "due_date timestamp_ntz, reference_one string, reference_two string, notes string, pod_name string"
    ),
    "shipper_accounts": "id long, account_number string, customer_name string",
    "order_jobs": (
        "order_id long, job_type string, name string, address_one string, address_two string, city string, "
        "state string, zip string, phone string, driver_id long, driver_name string"
    ),
    "order_pieces": "order_id long, weight double",
    "order_events": (
        "id long, order_id long, event_id int, event_timestamp timestamp_ntz, event_note string, "
        "created_at timestamp_ntz"
    ),
    "order_fees": "id long, order_id long, name string, amount string, created_at timestamp_ntz",
    "zip_codes": "id long, zip string, terminal_id long, zone_id long, updated_at timestamp_ntz",
    "territories": "id long, kind string, name string, updated_at timestamp_ntz",
    "pods": (
        "id long, order_id long, order_number string, assignee_name string, pod_datetime timestamp_ntz, "
        "event_name string, event string"
    ),
    "driver_hours": (
        "report_id string, last_name string, first_name string, hub string, route string, date date, "
        "scheduled_time string, clock_in timestamp_ntz, clock_out timestamp_ntz, first_break timestamp_ntz, "
        "second_break timestamp_ntz, lunch_start_radio_button timestamp_ntz, lunch_start timestamp_ntz, "
        "lunch_end timestamp_ntz, total_hours double, reg_hours double, ot_hours double, dt_hours double, "
        "lunch_time double, miles double, sorting_start timestamp_ntz, sorting_end timestamp_ntz, "
        "sorting_time double, pickup_dropoff_start timestamp_ntz, pickup_dropoff_end timestamp_ntz, "
        "pickup_dropoff_time double, line_haul_start timestamp_ntz, line_haul_end timestamp_ntz, "
        "line_haul_time double, vehicle_maintenance_start timestamp_ntz, vehicle_maintenance_end timestamp_ntz, "
        "vehicle_maintenance_time double"
    ),
    "employee_directory": (
        "report_id date, department_no string, last_name string, first_name string, job_title string, "
        "employee_status string, location string, hire_date date, termination_date date, pay_rate_1 double, "
        "pay_rate_7 double, scan_name string"
    ),
    "tracking_pages": "page_id long, listing_html string, detail_html string",
    "delivery_rules": (
        "id long, rule string, value string, amount double, hub string, region string, review_group string, "
        "min_stops_per_hour double, max_stops_per_hour double, earnings_code int"
    ),
    "audited_lines": (
        "id long, employee_status string, name string, hub string, route string, date date, "
        "clock_in timestamp_ntz, clock_out timestamp_ntz, reg_hours double, ot_hours double, dt_hours double, "
        "clock_in_clock_out_errors string, lunch_start timestamp_ntz, lunch_end timestamp_ntz, "
        "lunch_errors string, first_pod timestamp_ntz, second_pod timestamp_ntz, tenth_pod timestamp_ntz, "
        "tenth_last_pod timestamp_ntz, second_last_pod timestamp_ntz, last_pod timestamp_ntz, pod_errors string, "
        "end_of_shift_protocol string"
    ),
    "reviewed_errors": (
        "id long, returned_at timestamp_ntz, name string, hub string, route string, date string, "
        "clock_in string, clock_out string, lunch_start string, lunch_end string, approved string"
    ),
    "driver_notes": "id long, name string, hub string, directory_name string, date date, waived_check string",
}
TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``), an operational one by its declared columns."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).pods`` reads ``pods`` once per accessor."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

"""Declared schemas of the input tables and of the tables the monitor owns."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(28, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SNAPSHOTS = _struct(
    ("snap_id", LongType()),
    ("instance_number", IntegerType()),
    ("startup_time", TimestampNTZType()),
    ("begin_interval_time", TimestampNTZType()),
    ("end_interval_time", TimestampNTZType()),
    ("snap_time", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
)

STAT_COUNTERS = _struct(
    ("snap_id", LongType()),
    ("instance_number", IntegerType()),
    ("stat_id", LongType()),
    ("statistic_no", IntegerType()),
    ("stat_name", StringType()),
    ("value", AMOUNT),
)

WAIT_COUNTERS = _struct(
    ("snap_id", LongType()),
    ("instance_number", IntegerType()),
    ("event_name", StringType()),
    ("wait_class", StringType()),
    ("time_waited_micro", AMOUNT),
    ("total_waits", AMOUNT),
)

TIME_COUNTERS = _struct(
    ("snap_id", LongType()),
    ("instance_number", IntegerType()),
    ("stat_id", LongType()),
    ("stat_name", StringType()),
    ("value", AMOUNT),
)

STAT_NAMES = _struct(
    ("stat_id", LongType()),
    ("statistic_no", IntegerType()),
    ("stat_name", StringType()),
    ("class", IntegerType()),
)

EVENT_NAMES = _struct(("name", StringType()), ("wait_class", StringType()))

TIME_NAMES = _struct(("stat_id", LongType()), ("stat_name", StringType()))

CATALOG = _struct(
    ("metric_type", StringType()),
    ("name", StringType()),
    ("monitored", StringType()),
    ("who", StringType()),
    ("pct_threshold", AMOUNT),
    ("amt_threshold", AMOUNT),
    ("spike_threshold", AMOUNT),
    ("updated", TimestampNTZType()),
)

HISTORY = _struct(
    ("log_time", DateType()),
    ("metric_type", StringType()),
    ("name", StringType()),
    ("instance_number", IntegerType()),
    ("begin_snap_id", LongType()),
    ("end_snap_id", LongType()),
    ("counted", StringType()),
    ("value", AMOUNT),
    ("startup_time", TimestampNTZType()),
    ("daily_min", AMOUNT),
    ("daily_avg", DoubleType()),
    ("daily_max", AMOUNT),
    ("comments", StringType()),
)

JOB_OUTPUTS = _struct(
    ("target_name", StringType()),
    ("target_type", StringType()),
    ("job_owner", StringType()),
    ("job_name", StringType()),
    ("step_name", StringType()),
    ("end_time", TimestampNTZType()),
    ("output", StringType()),
)

RECIPIENTS = _struct(("email_address", StringType()))

# When daily totals passed their threshold.
CROSSINGS = _struct(
    ("log_time", DateType()),
    ("metric_type", StringType()),
    ("name", StringType()),
    ("instance_number", IntegerType()),
    ("snap_id", LongType()),
    ("crossed_at", TimestampNTZType()),
    ("running_value", AMOUNT),
    ("high_threshold", DoubleType()),
)

# Input tables by the file name they are stored under.
TABLES = {
    "snapshots": SNAPSHOTS,
    "stat_counters": STAT_COUNTERS,
    "wait_counters": WAIT_COUNTERS,
    "time_counters": TIME_COUNTERS,
    "stat_names": STAT_NAMES,
    "event_names": EVENT_NAMES,
    "time_names": TIME_NAMES,
    "metric_catalog": CATALOG,
    "metric_history": HISTORY,
    "job_outputs": JOB_OUTPUTS,
    "recipients": RECIPIENTS,
}

"""Warning reports: exceedance figures, report and export lines, the parsed
fleet report and the mail digest.

Lines are built with column expressions; a day's report text is assembled
by Spark per day, never on the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterwatch.functions.columns import plain_number, round2
from counterwatch.operators.alerts import DAILY_MAX, SPIKE, TOTAL

KEY = ["log_time", "metric_type", "name", "instance_number"]
# The line that opens and closes a report banner.
RULE = "#" * 80


def exceedance(warnings: DataFrame) -> DataFrame:
    """Observed and threshold values of each warning, chosen by its type, with
    their whole-percent distance above the baseline."""
    wt = F.col("warning_type")

    def pick(total, dmax, spike):
        return (F.when(wt == TOTAL, total).when(wt == DAILY_MAX, dmax)
                .when(wt == SPIKE, spike).otherwise(F.lit(0)))

    x = pick(F.col("value").cast("double"), F.col("daily_max").cast("double"),
             F.col("spike_value"))
    t = pick(F.col("high_threshold"), F.col("daily_max_threshold"),
             F.col("spike_threshold").cast("double"))
    base = (F.when(wt == TOTAL, F.col("avg_value"))
            .when(wt == DAILY_MAX, F.col("max_daily_max").cast("double")))
    ok = base.isNotNull() & (base != 0)

    def pct(v):
        return F.when(ok, F.round((v / base - 1) * 100).cast("bigint"))

    exact_obs = pick(F.col("value"), F.col("daily_max"), F.lit(None))
    observed = F.coalesce(F.round(exact_obs, 2).cast("decimal(38,2)"), round2(x))
    return warnings.select(*KEY, "warning_type", observed.alias("observed"),
                           round2(t).alias("threshold"),
                           pct(x).alias("observed_pct"), pct(t).alias("threshold_pct"))


def _pct_part(pct_col, bracket=True, absent=""):
    wt = F.col("warning_type")
    kind = F.when(wt == TOTAL, "avg").when(wt == DAILY_MAX, "max")
    text = F.concat(pct_col.cast("string"), F.lit("% above "), kind)
    if bracket:
        text = F.concat(F.lit(" ("), text, F.lit(")"))
    return (F.when(kind.isNull(), F.lit(absent))
            .when(pct_col.isNull(), F.lit(" ")).otherwise(text))


def _s(c):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def warning_lines(warnings: DataFrame) -> DataFrame:
    """One report line per warning."""
    e = exceedance(warnings)
    line = F.concat(F.rpad(_s("warning_type"), 30, " "), F.lit(":  # Type - "), _s("metric_type"),
                    F.lit(" # Name(Instance) - "), _s("name"), F.lit("("), _s("instance_number"),
                    F.lit(")"), F.lit(" # Value - "), F.coalesce(plain_number("observed"), F.lit("")),
                    _pct_part(F.col("observed_pct")), F.lit(" # Threshold - "),
                    F.coalesce(plain_number("threshold"), F.lit("")),
                    _pct_part(F.col("threshold_pct")))
    return e.select(*KEY, "warning_type", line.alias("line"))


def endpoint_warning_lines(warnings: DataFrame) -> DataFrame:
    """Endpoint report line per warning, always measured against the average."""
    avg = F.col("avg_value")
    ok = avg.isNotNull() & (avg != 0)

    def part(v):
        n = F.round((v.cast("double") / avg - 1) * 100).cast("bigint")
        return F.when(ok, F.concat(F.lit(" ("), n.cast("string"), F.lit("% above avg)"))) \
            .otherwise(F.lit(" "))

    line = F.concat(F.lit("WARNING:  # Type - "), _s("metric_type"), F.lit(" # Name(Instance) - "),
                    _s("name"), F.lit("("), _s("instance_number"), F.lit(")"),
                    F.lit(" # Value - "),
                    F.coalesce(plain_number(F.round(F.col("value"), 2)), F.lit("")),
                    part(F.col("value")), F.lit(" # Threshold - "),
                    F.coalesce(plain_number(round2("high_threshold")), F.lit("")),
                    part(F.col("high_threshold")))
    return warnings.select(*KEY, F.lit("WARNING").alias("warning_type"), line.alias("line"))


def export_warnings(warnings: DataFrame) -> DataFrame:
    """One '@|'-introduced, pipe-delimited record of eight fields per warning."""
    e = exceedance(warnings)
    fields = [_s("warning_type"), _s("metric_type"), _s("name"), _s("instance_number"),
              F.coalesce(plain_number("observed"), F.lit("")),
              _pct_part(F.col("observed_pct"), bracket=False, absent=" "),
              F.coalesce(plain_number("threshold"), F.lit("")),
              _pct_part(F.col("threshold_pct"), bracket=False, absent=" ")]
    line = F.concat(F.lit("@|"), F.concat_ws("|", *fields), F.lit("|"))
    return e.select(*KEY, line.alias("line"))


EXPORT_FIELDS = ["exception", "statistic_type", "statistic_name", "instance", "error_value",
                 "error_percent", "threshold_value", "threshold_percent"]


def export_outputs(job_outputs: DataFrame, target_type: str = "database_instance",
                   job_owner: str = "CAPMON", job_name_like: str = "CAPACITY_EXPORT_%",
                   step_name: str = "export_warnings") -> DataFrame:
    """Target, end time and text of the collected outputs that hold export records."""
    return (job_outputs.where((F.col("target_type") == target_type)
                              & (F.col("job_owner") == job_owner)
                              & F.col("job_name").like(job_name_like)
                              & (F.col("step_name") == step_name)
                              & F.col("output").isNotNull())
            .select("target_name", "end_time", "output"))


def export_records(outputs: DataFrame) -> DataFrame:
    """The records in ``export_outputs``, with their fields.

    Each output is cut into maximal runs without '@'; runs starting with a
    pipe are records; field k is the trimmed text between the k-th and
    (k+1)-th pipe, NULL when empty or when a pipe is missing. Every record is kept.
    """
    j = (outputs.select("target_name", "end_time",
                        F.explode(F.regexp_extract_all("output", F.lit("[^@]+"), 0)).alias("run"))
         .where(F.col("run").startswith("|"))
         .withColumn("parts", F.split("run", r"\|")))
    closed = lambda k: F.when(F.size("parts") > k + 1, F.get(F.col("parts"), k))
    cols = [F.nullif(F.trim(closed(k)), F.lit("")).alias(n)
            for k, n in enumerate(EXPORT_FIELDS, start=1)]
    return j.select("target_name", "end_time", *cols)


def parse_exports(job_outputs: DataFrame, **chosen: str) -> DataFrame:
    """Fleet report: the export records of collected job outputs, by target and latest
    first. ``chosen``: which outputs, as ``export_outputs`` takes them."""
    month = F.upper(F.date_format("end_time", "dd-MMM-yyyy HH:mm:ss"))
    return (export_records(export_outputs(job_outputs, **chosen))
            .select("target_name", month.alias("job_time"), *EXPORT_FIELDS, "end_time")
            .orderBy(F.col("target_name"), F.col("end_time").desc())
            .drop("end_time"))


ALIKE = ["target_name", "exception", "statistic_type", "statistic_name", "instance"]


def fleet_incidents(job_outputs: DataFrame, **chosen: str) -> DataFrame:
    """Incidents of the fleet: runs of a target's successive export days that each hold
    the same warning.

    A day without any export doesn't end an incident, an export without the record
    does. The target's export days are numbered; days of an incident have successive
    numbers, so number minus rank stays the same throughout. ``peak_value`` is the
    largest value that is a plain decimal number; an incident is open if it reaches
    the target's latest export day.
    """
    outputs = export_outputs(job_outputs, **chosen)
    day = F.to_date("end_time").alias("day")
    target = Window.partitionBy("target_name")
    days = (outputs.select("target_name", day).distinct()
            .withColumn("number", F.row_number().over(target.orderBy("day")))
            .withColumn("latest", F.max("day").over(target)))
    number = F.when(F.col("error_value").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                    F.col("error_value").try_cast("decimal(38,2)"))
    daily = (export_records(outputs).groupBy(*ALIKE, day)
             .agg(F.count("*").alias("records"), F.max(number).alias("peak_value"))
             .join(days, ["target_name", "day"]))
    rank = F.row_number().over(Window.partitionBy(*ALIKE).orderBy("day"))
    return (daily.withColumn("run", F.col("number") - rank).groupBy(*ALIKE, "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("*").alias("days"), F.sum("records").alias("records"),
                 F.max("peak_value").alias("peak_value"), F.max("latest").alias("latest"))
            .select(*ALIKE, "first_day", "last_day", "days", "records", "peak_value",
                    (F.col("last_day") == F.col("latest")).alias("is_open")))


def banner_lines(spark, day=None, job="capacity monitor", host="", schedule="daily at 01:00",
                 path="", contact="", version="", tables="history, warnings, catalog"):
    """The report banner as ``(seq, line)`` rows: fields between two rules of '#'."""
    fields = [("Job", job), ("Host", host), ("Schedule", schedule), ("Report", path),
              ("Contact", contact), ("Version", version), ("Tables", tables)]
    lines = [RULE] + [f"# {k}: {v}" for k, v in fields] + [RULE]
    return spark.createDataFrame(list(enumerate(lines)), "seq int, line string")


def report_text(lines: DataFrame, banner: DataFrame) -> DataFrame:
    """Per day, the whole report (banner, then the day's lines sorted by type,
    metric type, name and instance) joined by line feeds.

    The sort happens inside each day's group, on the executors.
    """
    per_day = (lines.groupBy("log_time")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "warning_type", "metric_type", "name", "instance_number", "line")))
                    .alias("ls")))
    head = banner.agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("seq", "line"))), lambda s: s["line"]), "\n").alias("head"))
    return (per_day.withColumn("_k", F.lit(0))
            .join(F.broadcast(head.withColumn("_k", F.lit(0))), "_k")
            .select("log_time",
                    F.concat_ws("\n", "head",
                                F.array_join(F.transform("ls", lambda s: s["line"]), "\n"))
                    .alias("body"),
                    F.size("ls").cast("bigint").alias("warnings")))


def alert_digest(lines: DataFrame, banner: DataFrame, recipients: DataFrame, system: str,
                 host: str) -> DataFrame:
    """Outbox row per day with warnings: the report mailed to every recipient.

    No row when there are no recipients: the inner join to their single
    aggregated row is empty then.
    """
    to = (recipients.agg(F.array_join(F.collect_list("email_address"), ",").alias("recipients"),
                         F.count("*").alias("n"))
          .where(F.col("n") > 0).withColumn("_k", F.lit(0)))
    text = report_text(lines, banner)
    return (text.withColumn("_k", F.lit(0)).join(F.broadcast(to), "_k")
            .select("log_time", F.lit(f"{system.lower()}@{host}").alias("sender"), "recipients",
                    F.lit(f"Capacity warnings for {system}").alias("subject"), "body"))


def warning_trend(warnings: DataFrame) -> DataFrame:
    """Warnings per metric, instance and week (weeks start on Monday), split
    by rule, to tell chronic offenders from one-off bursts."""
    wt = F.col("warning_type")
    return (warnings.groupBy("metric_type", "name", "instance_number",
                             F.date_trunc("week", F.col("log_time")).cast("date").alias("week"))
            .agg(F.count("*").alias("warnings"),
                 F.count(F.when(wt == TOTAL, 1)).alias("total_warnings"),
                 F.count(F.when(wt == DAILY_MAX, 1)).alias("daily_max_warnings"),
                 F.count(F.when(wt == SPIKE, 1)).alias("spike_warnings")))

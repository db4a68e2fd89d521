"""Since when each metric has run at its present level."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterwatch.operators.baselines import SERIES, monitored_catalog

LEVELS = ("metric_type string, name string, instance_number int, first_day date, last_day date, "
          "days bigint, level double, change_pct double, is_current boolean")
SAME = 1e-9  # relative difference below which two costs are a tie


def stretch_starts(values: np.ndarray, min_days: int) -> tuple:
    """Where the stretches of a series begin, the first at 0.

    They are the cut into stretches of at least ``min_days`` values whose squared
    distances from their means, plus a price per stretch, are smallest. The price
    is 3 ln(n) times the variance that day-to-day steps suggest, so that noise
    makes no stretch. Ties go to fewer stretches, then to earlier cuts.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * min_days or noise == 0:
        return (0,)
    scaled = (values - values.mean()) / math.sqrt(noise)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (scaled, scaled ** 2))
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    for end in range(min_days, n + 1):
        start = np.arange(end - min_days + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        whole = cost[start] + np.maximum(spread, 0.0) + 3 * math.log(n)
        cost[end] = whole.min()
        tied = np.flatnonzero(whole <= cost[end] * (1 + SAME))
        cuts[end] = min((cuts[i] + (int(i),) for i in tied), key=lambda c: (len(c), c))
    return cuts[n]


def _levels_of(series: pd.DataFrame, min_days: int) -> pd.DataFrame:
    series = series.sort_values("log_time")
    values, days = series["value"].to_numpy(float), series["log_time"].to_numpy()
    starts = stretch_starts(values, min_days)
    ends = (*starts[1:], len(values))
    levels = [math.fsum(values[a:b]) / (b - a) for a, b in zip(starts, ends)]
    changes = [None] + [100 * (new / old - 1) if old else None for old, new in zip(levels, levels[1:])]
    return pd.DataFrame({
        **{c: series[c].iloc[0] for c in SERIES},
        "first_day": [days[a] for a in starts], "last_day": [days[b - 1] for b in ends],
        "days": [b - a for a, b in zip(starts, ends)], "level": levels,
        "change_pct": pd.Series(changes, dtype=float), "is_current": [b == len(values) for b in ends]})


def usage_levels(history: DataFrame, catalog: DataFrame, min_days: int = 7) -> DataFrame:
    """The stretches of days on which a monitored metric ran at one level, with the
    change from the stretch before.

    Only counted days with a value are looked at. A series is one group: it holds one
    row per retained day, whatever the size of the fleet.
    """
    values = (history.where("counted = 'Y' AND value IS NOT NULL")
              .join(monitored_catalog(catalog).select("metric_type", "name"), ["metric_type", "name"], "left_semi")
              .select(*SERIES, "log_time", F.col("value").cast("double").alias("value"))
              .dropDuplicates([*SERIES, "log_time"]))
    found = values.groupBy(*SERIES).applyInPandas(lambda series: _levels_of(series, min_days), LEVELS)
    return found.withColumn("change_pct", F.nanvl("change_pct", F.lit(None).cast("double")))

"""counterwatch: capacity monitoring of cumulative performance counters on Spark.

Snapshots of cumulative counters from many database instances become restart-aware
daily usage per metric and instance; a catalog chooses the monitored metrics and
holds their thresholds; history gives each metric a baseline; days that exceed it
become warnings, reports and exports. Every operator is a function from DataFrames
to DataFrames built on Spark's own operators, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"

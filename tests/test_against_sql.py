"""Every job with a DuckDB statement of its result must return the same rows."""

import pytest

from counterwatch import compare, expected_sql
from counterwatch.plans import jobs

STATEMENTS = expected_sql.load()

# Jobs whose result is legitimately empty on these tables: no stored daily row
# has a spike score near the spike thresholds (hand-built cases cover the rule).
MAY_BE_EMPTY = {"spike_alerts"}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name + "_job")(spark, sf001)
    rows = df.collect()
    cols, expected = compare.duckdb_rows(sf001, STATEMENTS[name])
    assert rows or name in MAY_BE_EMPTY, f"{name} returned no rows"
    assert not compare.differences(rows, df.columns, expected, cols)

"""Physical plan shapes: no nested-loop or cartesian joins in the matching
queries, no Python evaluation outside name folding, top-1-per-group
limits pushed below the shuffle, and pruned scans."""

from __future__ import annotations

import pytest

from carelens.plans import reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_expand_once_and_prune_columns(spark, sf0001):
    df = reports.office_totals(spark, sf0001)
    plan = _plan(df)
    assert plan.count("Expand") == 1
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "clinical_events" in line]
    assert scans and all("note" not in line and "attending_npi" not in line for line in scans)

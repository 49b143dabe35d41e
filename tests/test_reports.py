"""Grouping-set reports: NULL labels, ordering, empty input, identities."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelens.plans import reports
from tests.feeds import event, office, write_feeds

OFFICES = [office(1, "ALPHA", "EAST"), office(2, "ZETA", "EAST"), office(3, "MID", None)]


def _base(spark, events):
    return write_feeds(spark, {"offices": OFFICES, "clinical_events": events})


def test_null_office_and_total_share_the_label_and_sort_alphabetically(spark):
    base = _base(spark, [event(1, 7, "2024-01-01", office_id=1, cost=10),
                         event(2, 7, "2024-01-02", office_id=2, cost=None),
                         event(3, 7, "2024-01-03", office_id=999, cost=4.01)])
    rows = reports.office_totals(spark, base).collect()
    assert [r["office_name"] for r in rows] == ["ALPHA", "COMPANY TOTAL", "COMPANY TOTAL", "ZETA"]
    total = [r for r in rows if r["event_count"] == 3][0]
    assert float(total["total_cost"]) == 14.01 and total["avg_cost"] == 7.01


def test_levels_come_from_grouping_not_nulls(spark):
    base = _base(spark, [event(1, 7, "2024-01-01", office_id=3),
                         event(2, 7, "2024-01-02", office_id=None),
                         event(3, 7, "2024-01-02", office_id=1)])
    rows = [tuple(r) for r in reports.labelled_rollup_levels(spark, base).collect()]
    assert rows[-1] == (None, None, 3, "GRAND TOTAL")
    assert (None, None, 1, "DETAIL") in rows and (None, "MID", 1, "DETAIL") in rows
    assert ("EAST", "ALPHA", 1, "DETAIL") in rows
    assert rows.index(("EAST", "ALPHA", 1, "DETAIL")) < rows.index(("EAST", None, 1,
                                                                    "REGION SUBTOTAL"))


def test_executive_report_lines_and_order(spark):
    base = write_feeds(spark, {"offices": OFFICES, "clinical_events": [
        event(1, 7, "2024-01-01", office_id=1), event(2, 8, "2024-01-01", office_id=2),
        event(3, 9, "2024-01-01", office_id=3)]})
    rows = [tuple(r) for r in reports.executive_claims_report(spark, base).collect()]
    assert rows[0] == (">> EAST TOTAL", 2, 0, 0.0, 1)
    assert [r[0] for r in rows[1:3]] == ["ALPHA", "ZETA"]
    # Regions sort NULL last, then total, subtotal and office lines: the
    # company total and the NULL region's subtotal (no line item) follow EAST.
    assert rows[3:] == [("=== COMPANY TOTAL ===", 3, 0, 0.0, 0), (None, 1, 0, 0.0, 1),
                        ("MID", 1, 0, 0.0, 2)]


def test_empty_input_gives_no_rows(spark):
    base = _base(spark, [])
    assert reports.office_totals(spark, base).count() == 0
    assert reports.region_office_rollup(spark, base).count() == 0


def test_rollup_equals_stacked_groupings(spark, sf001):
    rows = reports.report_rows(reports.Feeds(spark, sf001))
    rolled = reports.region_office_rollup(spark, sf001)
    parts = [rows.groupBy("region", "office_name").count(),
             rows.groupBy("region").count().withColumn("office_name", F.lit(None)),
             rows.groupBy().count().withColumn("region", F.lit(None))
             .withColumn("office_name", F.lit(None))]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        F.coalesce("region", F.lit("TOTAL")).alias("region"),
        F.coalesce("office_name", F.lit("SUBTOTAL")).alias("office_name"),
        F.col("count").alias("event_count"))
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, stacked.collect()))


def test_cube_equals_all_subsets(spark, sf001):
    cube = reports.region_match_cube(spark, sf001)
    rows = reports.matched_rows(reports.Feeds(spark, sf001))
    stacked = None
    for dims in (["region", "match_type"], ["region"], ["match_type"], []):
        part = rows.groupBy(*dims).count()
        for c in ("region", "match_type"):
            if c not in dims:
                part = part.withColumn(c, F.lit(None).cast("string"))
        part = part.select(F.coalesce("region", F.lit("ALL")).alias("region"),
                           F.coalesce("match_type", F.lit("ALL")).alias("match_type"),
                           F.col("count").alias("event_count"))
        stacked = part if stacked is None else stacked.unionByName(part)
    assert sorted(map(tuple, cube.collect())) == sorted(map(tuple, stacked.collect()))

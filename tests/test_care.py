"""Attribution, notification timing, episodes, spans and validation."""

from __future__ import annotations

import random

from carelens.operators.intervals import merge_intervals
from carelens.plans import care
from tests.feeds import claim, d, event, hie, office, write_feeds


def test_attribution_counts_visit_days_and_breaks_ties(spark):
    base = write_feeds(spark, {
        "offices": [office(1, "B office", "R"), office(2, "A office", "R")],
        "claims": [claim(1, 7, "2024-01-01", office_id=1), claim(2, 7, "2024-01-01", office_id=1),
                   claim(3, 7, "2024-01-05", office_id=2),
                   claim(4, 7, "2024-01-06", office_id=2, status="DENIED"),
                   claim(5, 8, "2024-01-01", office_id=1), claim(6, 8, "2024-01-01", office_id=2)]})
    rows = {r["patient_id"]: r for r in care.patient_office_attribution(spark, base).collect()}
    assert (rows[7]["office_id"], rows[7]["visit_count"]) == (2, 1)
    assert rows[8]["office_name"] == "A office"


def test_notification_timing_counts_never_notified(spark):
    base = write_feeds(spark, {"hie_encounters": [
        hie(1, 7, "2024-01-10", "2024-01-12", notified="2024-01-12 08:00:00"),
        hie(1, 7, "2024-01-10", "2024-01-12", message="DISCHARGE", notified="2024-01-11 08:00:00"),
        hie(2, 7, "2024-01-20", None, facility="F"),
        hie(3, 8, "2024-01-05", "2024-01-06", notified="2024-01-04 00:00:00")]})
    rows = care.notification_timing_job(spark, base).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["encounters"], r["never_notified"], r["max_lag_days"]) == (3, 1, 1)
    assert (r["within_0"], r["within_2"], r["mean_lag_days"]) == (1, 2, 0.0)


def test_episodes_chain_back_to_back_stays(spark):
    base = write_feeds(spark, {"clinical_events": [
        event(5, 7, "2024-01-01", "2024-01-05", cost=1), event(4, 7, "2024-01-06", "2024-01-08"),
        event(3, 7, "2024-01-10", "2024-01-11", cost=2), event(2, 7, "2024-01-10", "2024-01-10"),
        event(1, 7, "2024-02-01", None)]})
    rows = sorted(tuple(r) for r in care.stay_episodes(spark, base).collect())
    assert [(str(r[1]), str(r[2]), r[3], r[4]) for r in rows] == [
        ("2024-01-01", "2024-01-08", 2, 5), ("2024-01-10", "2024-01-11", 2, 2)]
    assert float(rows[0][5]) == 1.0


def test_merge_intervals_equals_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        start = d("2024-01-01").toordinal() + rng.randrange(0, 200)
        rows.append((rng.randrange(0, 5), i, start, start + rng.randrange(0, 6)))
    import datetime as dt
    df = spark.createDataFrame([(k, i, dt.date.fromordinal(s), dt.date.fromordinal(e))
                                for k, i, s, e in rows], "k int, id long, s date, e date")
    got = sorted((r["k"], r["span_start"].toordinal(), r["span_end"].toordinal(), r["members"],
                  r["first_id"])
                 for r in merge_intervals(df, ["k"], "s", "e", 1, id_col="id").collect())
    expected = []
    for k in range(5):
        items = sorted((s, i, e) for kk, i, s, e in rows if kk == k)
        cur = None
        for s, i, e in items:
            if cur and s <= cur[1] + 1:
                cur = [cur[0], max(cur[1], e), cur[2] + 1, cur[3]]
            else:
                if cur:
                    expected.append((k, *cur))
                cur = [s, e, 1, i]
        if cur:
            expected.append((k, *cur))
    assert got == sorted(expected)


def test_feed_validation_one_row_per_rule(spark):
    base = write_feeds(spark, {
        "offices": [office(100, "A", "R")],
        "clinical_events": [event(1, 7, None, event_type="bad", office_id=None),
                            event(1, 7, None, event_type="bad", office_id=None),
                            event(2, 7, "2024-01-05", "2024-01-01")],
        "claims": [claim(3, 7, "2024-01-01", npi=" 123 "), claim(4, 7, "2024-01-01", npi=None),
                   claim(5, 7, "2024-01-01", npi=" 1234567890 ")]})
    rows = sorted((r["source"], r["record_id"], r["reason"])
                  for r in care.feed_validation_quarantine(spark, base).collect())
    assert rows == sorted([("clinical_events", 1, "missing_admit")] * 2
                          + [("clinical_events", 1, "bad_event_type")] * 2
                          + [("clinical_events", 1, "unknown_office")] * 2
                          + [("clinical_events", 2, "discharge_before_admit"),
                             ("claims", 3, "bad_npi"), ("claims", 4, "bad_npi")])

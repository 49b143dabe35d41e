"""Laws of the jobs over changes in time, on small made-up feeds."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from carelens.plans import history
from carelens.plans.curation import curated_events
from carelens.sources import Feeds
from tests.feeds import claim, event, office, write_feeds


def test_replaying_corrections_gives_the_latest_version(spark, odd):
    versions = defaultdict(dict)
    for r in Feeds(spark, odd).clinical_events.select(
            "event_id", "created_timestamp", *[F.col(c).cast("string") for c in history.CORRECTABLE]).collect():
        versions[r.event_id][r.created_timestamp] = r.asDict()
    changes = defaultdict(list)
    for r in history.event_correction_history(spark, odd).collect():
        changes[r.event_id].append(r)
    assert changes
    for event_id, found in versions.items():
        state = dict(found[min(found)])
        for r in sorted(changes[event_id], key=lambda r: r.created_timestamp):
            assert state[r.field] == r.old_value
            state[r.field] = r.new_value
        latest = found[max(found)]
        assert all(state[c] == latest[c] for c in history.CORRECTABLE)


def test_census_runs(spark, odd):
    runs = history.inpatient_census_history(spark, odd)
    days = runs.select(F.sum(F.col("census") * (F.datediff("to_date", "from_date") + 1))).first()[0]
    stays = curated_events(Feeds(spark, odd)).where("event_type = 'ADMISSION'")
    assert days == stays.select(F.sum(F.datediff("discharge_date", "admit_date") + 1)).first()[0]
    base = write_feeds(spark, {"offices": [office(1, "A", "R")], "clinical_events": [
        event(1, 1, "2024-01-01", "2024-01-03", office_id=1), event(2, 2, "2024-01-04", "2024-01-05", office_id=1),
        event(3, 2, "2024-01-05", "2024-01-05", office_id=1), event(4, 3, "2024-02-01", None, office_id=1)]})
    found = [(str(r.from_date), str(r.to_date), r.census)
             for r in history.inpatient_census_history(spark, base).orderBy("from_date").collect()]
    assert found == [("2024-01-01", "2024-01-04", 1), ("2024-01-05", "2024-01-05", 2)]


def test_claim_that_changes_office_counts_once(spark):
    base = write_feeds(spark, {"claims": [
        claim(1, 1, "2024-01-05", office_id=1, status="DENIED", received="2024-01-06 00:00:00"),
        claim(1, 1, "2024-01-05", office_id=2, status="PAID", received="2024-02-06 00:00:00"),
        claim(2, 1, "2024-01-07", office_id=2, status="DENIED", received="2024-02-06 00:00:00")]})
    rows = history.claims_denial_rates(spark, base).collect()
    assert [(r.office_id, r.claims, r.denied, r.denial_pct, r.resubmitted, r.overturned) for r in rows] \
        == [(2, 2, 1, 50.0, 1, 1)]


def test_file_changes_add_up(spark, odd):
    per_file = {r.file_date: r.n for r in Feeds(spark, odd).eligibility_npis.where("trim(npi) <> ''")
                .groupBy("file_date").agg(F.count_distinct(F.trim("npi")).alias("n")).collect()}
    sign = F.when(F.col("change") == "left", -1).otherwise(1)
    changes = {r.file_date: r.n for r in history.eligibility_file_changes(spark, odd)
               .groupBy("file_date").agg(F.sum(sign).alias("n")).collect()}
    files = sorted(per_file)
    for before, after in zip(files, files[1:]):
        assert per_file[after] - per_file[before] == changes.get(after, 0)

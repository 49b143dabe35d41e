"""Side tables of the billing jobs, and feeds without claims."""

from __future__ import annotations

from carelens.plans import billing
from tests.feeds import claim, d, event, write_feeds


def _beside(df, name):
    return df.sparkSession.read.parquet(df.inputFiles()[0].rsplit("/", 2)[0] + f"/{name}")


def test_a_claim_counts_for_the_stay_that_began_last_or_for_none(spark):
    base = write_feeds(spark, {
        "clinical_events": [event(1, 7, "2024-01-01", "2024-01-20", cost=50), event(2, 7, "2024-01-10", "2024-01-12"),
                            event(3, 7, "2024-02-01")],
        "claims": [claim(1, 7, "2024-01-11"), claim(2, 7, "2024-01-15"), claim(3, 7, "2024-02-02"),
                   claim(4, 8, "2024-01-11")]})
    out = billing.stay_billing_job(spark, base)
    assert {r.event_id: (r.claims, r.difference) for r in out.collect()} == {1: (1, -40), 2: (1, None), 3: (0, None)}
    assert {r.claim_id for r in _beside(out, "claims_without_stay").collect()} == {3, 4}


def test_feeds_without_claims_give_no_months(spark):
    member = dict(coverage_id=1, payer_id=1, patient_id=7, coverage_start=d("2024-01-01"),
                  coverage_end=d("2024-03-01"), pcp_npi=None)
    base = write_feeds(spark, {"payer_members": [member]})
    for job in (billing.member_month_cost_job, billing.claims_completion_job, billing.claim_payment_job):
        assert job(spark, base).count() == 0

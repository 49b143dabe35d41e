"""Reconciliation of all payers against one run per payer, and tables that are
published and read by name."""

from __future__ import annotations

from collections import Counter

import pytest

from carelens.plans import catalog, payers
from carelens.plans.curation import CURATED_CLAIMS_SQL
from carelens.sources import Feeds
from tests.feeds import claim, d, write_feeds
from tests.oracle import duck


def _one_payer(con, payer):
    """Counter of (subject, systems) for one payer, from sets of keys."""
    keys = lambda sql: {r[0] for r in con.sql(sql).fetchall() if r[0] is not None}
    con.execute(f"""CREATE OR REPLACE VIEW latest AS SELECT * FROM (
        SELECT DISTINCT ON (payer_claim_id) * FROM payer_claims ORDER BY payer_claim_id, processed_timestamp DESC)
        WHERE claim_id IS NOT NULL AND payer_id = {payer}""")
    con.execute(f"CREATE OR REPLACE VIEW cc AS {CURATED_CLAIMS_SQL}")
    mine, ours = f"FROM payer_members WHERE payer_id = {payer}", "FROM latest JOIN cc USING (claim_id)"
    sources = {
        "members": [keys(f"SELECT patient_id {mine}"), keys(f"SELECT patient_id {ours}")],
        "claims": [
            keys(f"""SELECT claim_id FROM cc JOIN (SELECT * {mine}) USING (patient_id) WHERE service_date
                     BETWEEN coverage_start AND coalesce(coverage_end, DATE '9999-01-01')"""),
            keys("SELECT claim_id FROM latest"), keys(f"SELECT claim_id {ours} WHERE payer_status = claim_status")],
        "providers": [
            keys(f"SELECT nullif(trim(pcp_npi), '') {mine}"), keys(f"SELECT billing_npi {ours}"),
            keys("SELECT trim(npi) FROM provider_registry"), keys("SELECT trim(npi) FROM crm_providers"),
            keys("""SELECT trim(npi) FROM eligibility_npis
                    WHERE file_date = (SELECT max(file_date) FROM eligibility_npis)""")]}
    return Counter((subject, tuple(name for name, found in zip(payers.SYSTEMS[subject], sets) if key in found))
                   for subject, sets in sources.items() for key in set().union(*sets[:2]))


def test_all_payers_at_once_equal_separate_runs(spark, odd):
    con = duck(odd)
    found = payers.multi_payer_reconciliation(spark, odd).collect()
    ids = {r.payer_id for r in found}
    assert len(ids) > 5
    for payer in ids:
        assert {(r.subject, tuple(r.systems)): r.records for r in found if r.payer_id == payer} \
            == _one_payer(con, payer)


def _member(coverage_id, payer_id, patient_id, start, end=None):
    return dict(coverage_id=coverage_id, payer_id=payer_id, patient_id=patient_id, coverage_start=d(start),
                coverage_end=d(end) if end else None, pcp_npi=None)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_coverage_is_joined_without_copies(spark):
    base = write_feeds(spark, {
        "claims": [claim(k, 7, f"{1990 + k}-06-01") for k in range(1, 31)] + [claim(40, 8, "2000-01-01")],
        "payer_members": [_member(1, 1, 7, "1991-01-01"), _member(2, 2, 7, "1995-01-01", "1999-12-31"),
                          _member(3, 2, 7, "2000-01-01", "2001-06-01"), _member(4, 2, 7, "1996-01-01", "1996-02-01"),
                          _member(5, 3, 7, "2010-01-01", "2000-01-01"), _member(6, 2, 7, "2003-06-01", "2003-06-01")]})
    feeds = Feeds(spark, base)
    pairs = payers.covering_pairs(feeds, feeds.claims)
    assert Counter(map(tuple, pairs.collect())) == Counter(
        [(k, 1) for k in range(1, 31)] + [(k, 2) for k in (5, 6, 7, 8, 9, 10, 11, 13)])
    assert "Generate" not in _plan(pairs)


def test_reconciliation_sends_no_claims_to_every_task(spark):
    base = write_feeds(spark, {"claims": [claim(1, 7, "2024-01-01")], "payer_members": [_member(1, 1, 7, "2020-01-01")]})
    found = payers.multi_payer_reconciliation(spark, base)
    assert {(r.subject, tuple(r.systems), r.records) for r in found.collect()} == {
        ("members", ("member_file",), 1), ("claims", ("covered",), 1)}
    assert "BroadcastHashJoin [claim_id" not in _plan(found)
    assert "Generate" not in _plan(found)


@pytest.fixture(scope="module")
def published(spark, odd):
    return sorted(map(tuple, catalog.catalog_publish_job(spark, odd).collect()))


def test_publishing_again_gives_the_same_totals(spark, odd, published):
    assert sorted(map(tuple, catalog.catalog_publish_job(spark, odd).collect())) == published

"""Claims, members and providers compared with what each payer holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import blank_to_null
from carelens.operators.dedup import latest_version
from carelens.operators.intervals import merge_intervals, overlap_pairs
from carelens.plans.common import output_root, write_table
from carelens.plans.curation import CURATED_CLAIMS_SQL, curated_claims
from carelens.sources import Feeds

# Where a member, claim or provider of a payer can be known, in the order of
# the bits of its signature.
SYSTEMS = {
    "members": ("member_file", "billed"),
    "claims": ("covered", "processed", "status_agrees"),
    "providers": ("primary_care", "billing", "registry", "crm", "eligibility"),
}


def covering_pairs(feeds: Feeds, claims: DataFrame) -> DataFrame:
    """(claim_id, payer_id) of every payer whose coverage of the patient
    holds on the service date, once for each row of ``claims``; open coverage
    has no end.

    Coverage lasts for years, so spreading it over date bins would multiply
    it.  Merged, a payer has few spans of even the busiest patient, and the
    patient alone is key enough.
    """
    visits = claims.select("claim_id", "patient_id", "service_date", F.col("service_date").alias("service_end"))
    end = F.coalesce("coverage_end", F.lit("9999-12-31").cast("date"))
    coverage = feeds.payer_members.withColumn("coverage_end", end).where("coverage_start <= coverage_end")
    spans = merge_intervals(coverage, ["patient_id", "payer_id"], "coverage_start", "coverage_end")
    return overlap_pairs(visits, spans, ["patient_id"], ("service_date", "service_end"),
                         ("span_start", "span_end"), bin_days=None) \
        .select("claim_id", "payer_id")


def claim_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Every curated claim with the payers that cover its service date and
    those that processed it, written as the claim coverage table."""
    feeds = Feeds(spark, base)
    claims = curated_claims(feeds).select("claim_id", "patient_id", "service_date")
    # Stored feeds are far smaller than their rows in memory, so Spark might
    # broadcast a payer list per claim; a merge join needs no more shuffles.
    payers = lambda pairs, name: pairs.groupBy("claim_id").agg(
        F.array_sort(F.collect_set("payer_id")).alias(name)).hint("merge")
    out = claims.join(payers(covering_pairs(feeds, claims), "covering_payers"), "claim_id", "left") \
        .join(payers(feeds.payer_claims, "processing_payers"), "claim_id", "left")
    covering, processing = (F.coalesce(c, F.array().cast("array<bigint>"))
                            for c in ("covering_payers", "processing_payers"))
    state = F.when(F.size("covering_payers") == 0, "uncovered") \
        .when(F.size("processing_payers") == 0, "unsent") \
        .when(F.size(F.array_except("processing_payers", "covering_payers")) > 0, "wrong-payer") \
        .otherwise("ok")
    out = out.withColumns({"covering_payers": covering, "processing_payers": processing}) \
        .withColumn("coverage_state", state)
    return write_table(out, f"{output_root(spark, base)}/claim_coverage")


def _bit(subject: str, system: str) -> Column:
    return F.lit(1 << SYSTEMS[subject].index(system))


def multi_payer_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """How many members, claims and providers of each payer are known to
    which systems.

    Each source adds a bit to the key it knows, and one aggregate over all
    payers joins the bits into a signature.  ``systems`` names its bits:

    * members: on the payer's member file; billed with a claim it processed.
    * claims: covered by the payer on the service date; processed by it; its
      latest decision has the status that we recorded.
    * providers: primary care provider on the member file; billing a claim
      it processed; and whether the registry, the CRM and the latest
      eligibility file know the NPI.
    """
    feeds = Feeds(spark, base)
    claims = write_table(
        curated_claims(feeds).select("claim_id", "patient_id", "service_date", "billing_npi", "claim_status"),
        f"{output_root(spark, base)}/payer_claim_keys")
    # The claims' files may be small enough for a broadcast when their rows are not.
    decisions = latest_version(feeds.payer_claims, ["payer_claim_id"], "processed_timestamp") \
        .where("claim_id IS NOT NULL").join(claims.hint("merge"), "claim_id", "left")
    known = lambda rows, subject, key, bits: rows.select(
        "payer_id", F.lit(subject).alias("subject"), F.col(key).cast("string").alias("key"), bits.alias("bits"))
    members = feeds.payer_members.withColumn("pcp_npi", blank_to_null("pcp_npi"))
    agrees = F.when(F.col("payer_status") == F.col("claim_status"), _bit("claims", "status_agrees")) \
        .otherwise(0)
    keys = [known(members, "members", "patient_id", _bit("members", "member_file")),
            known(decisions, "members", "patient_id", _bit("members", "billed")),
            known(covering_pairs(feeds, claims), "claims", "claim_id", _bit("claims", "covered")),
            known(decisions, "claims", "claim_id", _bit("claims", "processed").bitwiseOR(agrees)),
            known(members, "providers", "pcp_npi", _bit("providers", "primary_care")),
            known(decisions, "providers", "billing_npi", _bit("providers", "billing"))]
    union = keys[0]
    for rows in keys[1:]:
        union = union.unionByName(rows)
    signed = union.where("key IS NOT NULL").groupBy("payer_id", "subject", "key").agg(F.bit_or("bits").alias("bits"))

    newest = feeds.eligibility_npis.select(F.max("file_date")).scalar()
    lists = [(feeds.provider_registry, "registry"), (feeds.crm_providers, "crm"),
             (feeds.eligibility_npis.where(F.col("file_date") == newest), "eligibility")]
    listed = None
    for rows, system in lists:
        rows = rows.select(F.trim("npi").alias("key"), _bit("providers", system).alias("listed"))
        listed = rows if listed is None else listed.unionByName(rows)
    listed = listed.groupBy("key").agg(F.bit_or("listed").alias("listed")).withColumn("subject", F.lit("providers"))
    counts = signed.join(listed, ["subject", "key"], "left") \
        .groupBy("payer_id", "subject", F.col("bits").bitwiseOR(F.coalesce("listed", F.lit(0))).alias("bits")) \
        .agg(F.count(F.lit(1)).alias("records"))
    names = F.create_map(*[x for subject, systems in SYSTEMS.items()
                           for x in (F.lit(subject), F.array(*map(F.lit, systems)))])
    systems = F.filter(names[F.col("subject")], lambda _, k: F.getbit(F.col("bits").cast("long"), k) == 1)
    return counts.join(feeds.payers.select("payer_id", "payer_name"), "payer_id", "left") \
        .select("payer_id", "payer_name", "subject", systems.alias("systems"), "records")


# --- independent SQL (DuckDB) over the raw feeds, used to test the plans -----------

CLAIM_COVERAGE_JOB_SQL = f"""
WITH cc AS ({CURATED_CLAIMS_SQL}),
found AS (SELECT claim_id, patient_id, service_date,
    list_sort(array(SELECT DISTINCT m.payer_id FROM payer_members m WHERE m.patient_id = cc.patient_id
      AND cc.service_date >= m.coverage_start AND NOT coalesce(m.coverage_end < cc.service_date, false)))
      AS covering_payers,
    list_sort(array(SELECT DISTINCT p.payer_id FROM payer_claims p WHERE p.claim_id = cc.claim_id))
      AS processing_payers
  FROM cc)
SELECT *, CASE WHEN len(covering_payers) = 0 THEN 'uncovered' WHEN len(processing_payers) = 0 THEN 'unsent'
    WHEN list_has_all(covering_payers, processing_payers) THEN 'ok' ELSE 'wrong-payer' END AS coverage_state
FROM found
"""

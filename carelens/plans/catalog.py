"""Publish curated tables in the catalog under the names that reports read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans.common import output_root
from carelens.plans.curation import (
    CURATED_CLAIMS_SQL, CURATED_AUTHORIZATIONS_SQL, CURATED_EVENTS_SQL, curated_authorizations,
    curated_claims, curated_events, registry_current,
)
from carelens.sources import Feeds

# Published table -> feed it is made from.
PUBLISHED = {
    "clinical.events": "clinical_events",
    "authorizations": "authorizations",
    "claims": "claims",
    "reference.providers": "provider_registry",
    "crm.providers": "crm_providers",
    "eligibility_npis": "eligibility_npis",
    "claims.providers": "claims",
}


def publish(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and make it the catalog table ``name``; an
    earlier table of that name is replaced, but its files stay readable.
    Returns the table as read by its name."""
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def catalog_publish_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the curated feeds and provider lists and return, per table, the
    rows of its feed and the rows found under its name."""
    feeds, root = Feeds(spark, base), output_root(spark, base)
    newest = feeds.eligibility_npis.select(F.max("file_date")).scalar()
    content = {
        "clinical.events": curated_events(feeds),
        "authorizations": curated_authorizations(feeds),
        "claims": curated_claims(feeds),
        "reference.providers": registry_current(feeds.provider_registry),
        "crm.providers": feeds.crm_providers,
        "eligibility_npis": feeds.eligibility_npis.where(F.col("file_date") == newest),
    }
    for name, rows in content.items():
        publish(rows, name, f"{root}/{name}")
    billing = spark.table("claims").select(F.col("billing_npi").alias("npi")).where("npi IS NOT NULL")
    publish(billing.distinct(), "claims.providers", f"{root}/claims.providers")
    totals = [getattr(feeds, feed).agg(F.count(F.lit(1)).alias("source_rows")).select(
        F.lit(name).alias("table_name"), "source_rows",
        spark.table(name).select(F.count(F.lit(1))).scalar().alias("published_rows"))
        for name, feed in PUBLISHED.items()]
    return reduce(DataFrame.unionByName, totals)


# --- independent SQL (DuckDB) over the raw feeds, used to test the plans -----------

CATALOG_PUBLISH_JOB_SQL = f"""
SELECT 'clinical.events' AS table_name, (SELECT count(*) FROM clinical_events) AS source_rows,
       (SELECT count(*) FROM ({CURATED_EVENTS_SQL})) AS published_rows
UNION ALL SELECT 'authorizations', (SELECT count(*) FROM authorizations),
       (SELECT count(*) FROM ({CURATED_AUTHORIZATIONS_SQL}))
UNION ALL SELECT 'claims', count(*), count(DISTINCT claim_id) FROM claims
UNION ALL SELECT 'reference.providers', count(*), count(DISTINCT npi) FROM provider_registry
UNION ALL SELECT 'crm.providers', count(*), count(*) FROM crm_providers
UNION ALL SELECT 'eligibility_npis', count(*),
       count(*) FILTER (file_date = (SELECT max(file_date) FROM eligibility_npis)) FROM eligibility_npis
UNION ALL SELECT 'claims.providers', (SELECT count(*) FROM claims),
       (SELECT count(DISTINCT billing_npi) FROM ({CURATED_CLAIMS_SQL}))
"""

"""Record linkage: clusters of records that describe the same care.

Events link to the claims, HIE encounters and authorizations that match
them (same rules as multi-source matching); claims, encounters and
authorizations never link to each other directly.  A cluster is a
connected component of these links, named by its smallest event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.components import bipartite_components
from carelens.plans.common import output_root, write_table
from carelens.plans.curation import (
    CURATED_AUTHORIZATIONS_SQL, CURATED_CLAIMS_SQL, CURATED_EVENTS_SQL,
    FIRST_NOTICE_ENCOUNTERS_SQL, curated_authorizations, curated_claims, curated_events,
    first_notice_encounters,
)
from carelens.plans.matching import event_auth_pairs, event_claim_pairs, event_hie_pairs
from carelens.sources import Feeds


def linked_record_components(spark: SparkSession, base: str) -> DataFrame:
    """Every event, claim, HIE encounter and authorization with the id and
    size of its cluster (NULL id for records no event links to)."""
    f = Feeds(spark, base)
    # The keys are needed for the links and for the list of records.
    root = output_root(spark, base)
    events = write_table(curated_events(f).select(
        "event_id", "patient_id", "admit_date", "discharge_date"), f"{root}/event_keys")
    claims = write_table(curated_claims(f).select(
        "claim_id", "patient_id", "service_date"), f"{root}/claim_keys")
    hie = write_table(first_notice_encounters(f).select(
        "hie_encounter_id", "patient_id", "encounter_start", "encounter_end"), f"{root}/hie_keys")
    auths = write_table(curated_authorizations(f).select(
        "authorization_id", "patient_id", "auth_start_date", "auth_end_date"), f"{root}/authorization_keys")
    edges = (
        event_claim_pairs(events, claims)
        .select("event_id", F.lit("claim").alias("source"), F.col("claim_id").alias("record_id"))
        .unionByName(event_hie_pairs(f, events, hie).select(
            "event_id", F.lit("hie").alias("source"),
            F.col("hie_encounter_id").alias("record_id")))
        .unionByName(event_auth_pairs(f, events, auths).select(
            "event_id", F.lit("authorization").alias("source"),
            F.col("authorization_id").alias("record_id")))
    )
    ev_labels, rec_labels = bipartite_components(edges, "event_id", ["source", "record_id"])
    records = (
        events.select(F.lit("event").alias("source"), F.col("event_id").alias("record_id"))
        .unionByName(claims.select(F.lit("claim").alias("source"),
                                   F.col("claim_id").alias("record_id")))
        .unionByName(hie.select(F.lit("hie").alias("source"),
                                F.col("hie_encounter_id").alias("record_id")))
        .unionByName(auths.select(F.lit("authorization").alias("source"),
                                  F.col("authorization_id").alias("record_id")))
    )
    labels = ev_labels.select(F.lit("event").alias("source"),
                              F.col("event_id").alias("record_id"), "component_id") \
        .unionByName(rec_labels)
    out = records.join(labels, ["source", "record_id"], "left").withColumn(
        "component_id", F.when(F.col("source") == "event",
                               F.coalesce("component_id", "record_id"))
        .otherwise(F.col("component_id")))
    sizes = out.where(F.col("component_id").isNotNull()).groupBy("component_id").agg(
        F.count(F.lit(1)).alias("component_size"))
    # Unlinked records share a NULL id and have nothing to look up.
    alone = out.where(F.col("component_id").isNull()) \
        .withColumn("component_size", F.lit(1).cast("long"))
    columns = ["source", "record_id", "component_id", "component_size"]
    return out.join(sizes, "component_id").select(*columns).unionByName(alone.select(*columns))


LINKED_RECORD_COMPONENTS_SQL = f"""
WITH RECURSIVE ce AS ({CURATED_EVENTS_SQL}), cc AS ({CURATED_CLAIMS_SQL}),
ca AS ({CURATED_AUTHORIZATIONS_SQL}), fh AS ({FIRST_NOTICE_ENCOUNTERS_SQL}),
edges AS (
  SELECT e.event_id, 'claim' AS source, c.claim_id AS record_id FROM ce e JOIN cc c
    ON c.patient_id = e.patient_id AND c.service_date = e.admit_date
  UNION ALL
  SELECT e.event_id, 'hie', h.hie_encounter_id FROM ce e JOIN fh h
    ON h.patient_id = e.patient_id AND h.encounter_start <= e.discharge_date
   AND e.admit_date <= h.encounter_end
  UNION ALL
  SELECT e.event_id, 'authorization', a.authorization_id FROM ce e JOIN ca a
    ON a.patient_id = e.patient_id
   AND e.admit_date <= coalesce(a.auth_end_date, a.auth_start_date)
   AND a.auth_start_date <= e.discharge_date),
walk(event_id, label) AS (
  SELECT event_id, event_id FROM ce
  UNION
  SELECT e2.event_id, w.label FROM walk w JOIN edges e1 ON w.event_id = e1.event_id
  JOIN edges e2 ON e1.source = e2.source AND e1.record_id = e2.record_id),
ev AS (SELECT event_id, min(label) AS component_id FROM walk GROUP BY event_id),
rec AS (SELECT source, record_id, min(component_id) AS component_id
        FROM edges JOIN ev USING (event_id) GROUP BY source, record_id),
recs AS (
  SELECT 'event' AS source, event_id AS record_id, component_id FROM ev
  UNION ALL SELECT 'claim', c.claim_id, r.component_id FROM cc c
    LEFT JOIN rec r ON r.source = 'claim' AND r.record_id = c.claim_id
  UNION ALL SELECT 'hie', h.hie_encounter_id, r.component_id FROM fh h
    LEFT JOIN rec r ON r.source = 'hie' AND r.record_id = h.hie_encounter_id
  UNION ALL SELECT 'authorization', a.authorization_id, r.component_id FROM ca a
    LEFT JOIN rec r ON r.source = 'authorization' AND r.record_id = a.authorization_id)
SELECT source, record_id, component_id,
       CASE WHEN component_id IS NULL THEN 1
            ELSE count(*) OVER (PARTITION BY component_id) END AS component_size
FROM recs
"""

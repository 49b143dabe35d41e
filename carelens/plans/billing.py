"""What claims bring in: billing per stay, payers' payments per claim, cost per
member and month, and the amount that recent months will finally reach."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.columns import month_start
from carelens.operators.dedup import latest_version, top_per_group
from carelens.operators.intervals import merge_intervals, nearest_overlap
from carelens.plans.common import output_root, write_table
from carelens.plans.curation import CURATED_CLAIMS_SQL, CURATED_EVENTS_SQL, curated_claims, curated_events
from carelens.sources import Feeds

MONEY_TOTAL = "decimal(22,2)"
# Month up to which claims are known to the completion estimate, and the
# months after which a service month counts as complete.
KNOWN_UNTIL = "2024-12"
MONTHS_TO_COMPLETE = 12


def stay_billing_job(spark: SparkSession, base: str) -> DataFrame:
    """Every event with the claims billed for it and how far they are from its
    recorded cost.

    A claim belongs to the stay of its patient that holds its service date; of
    several, to the one that began last.  Writes the stay billing table and
    the claims that fit no event; returns the former.
    """
    feeds, root = Feeds(spark, base), output_root(spark, base)
    events = curated_events(feeds).select("event_id", "patient_id", "admit_date", "discharge_date", "cost")
    claims = curated_claims(feeds).withColumn("service_end", F.col("service_date"))
    # All fitting stays begin by the service date, so the nearest began last.
    placed = write_table(nearest_overlap(
        claims, events.drop("cost"), ["patient_id"], "claim_id", ("service_date", "service_end"),
        ("admit_date", "discharge_date"), "event_id", [],
        starts=feeds.starts("claims", "clinical_events")).drop("service_end", "days_apart"),
        f"{root}/claims_by_stay")
    write_table(placed.where("event_id IS NULL").drop("event_id"), f"{root}/claims_without_stay")
    billed = placed.where("event_id IS NOT NULL").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").cast(MONEY_TOTAL).alias("billed_total"))
    out = events.join(billed, "event_id", "left").select(
        "event_id", "patient_id", "admit_date", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        "billed_total", "cost", (F.col("billed_total") - F.col("cost")).cast("decimal(23,2)").alias("difference"))
    return write_table(out, f"{root}/stay_billing")


def payer_decisions(feeds: Feeds) -> DataFrame:
    """The newest version of every payer's record of a claim."""
    return latest_version(feeds.payer_claims, "payer_claim_id", "processed_timestamp")


def claim_payment_job(spark: SparkSession, base: str) -> DataFrame:
    """Every claim with what the payers decided and paid.

    ``payment_state`` is the first that holds: ``unsent`` (no payer has it),
    ``overpaid``, ``status-differs`` (a payer decided otherwise than we
    recorded; adjusted claims are exempt), ``ok``.  Writes the claim payment
    table and the payer records that fit no claim; returns the former.
    """
    feeds, root = Feeds(spark, base), output_root(spark, base)
    claims = curated_claims(feeds).select("claim_id", "patient_id", "claim_status", "billed_amount")
    decisions = write_table(payer_decisions(feeds), f"{root}/payer_decisions")
    write_table(decisions.join(claims.select("claim_id"), "claim_id", "left_anti"),
                f"{root}/payer_records_without_claim")
    # The least and the greatest status tell whether any differs from ours.
    paid = decisions.where("claim_id IS NOT NULL").groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("paid_amount").alias("paid_total"),
        F.min("payer_status").alias("least"), F.max("payer_status").alias("greatest"))
    status = F.col("claim_status")
    out = claims.join(paid, "claim_id", "left").withColumns({
        "records": F.coalesce("records", F.lit(0)).cast("long"),
        "paid_total": F.coalesce("paid_total", F.lit(0)).cast(MONEY_TOTAL),
    }).withColumn("balance", (F.col("billed_amount") - F.col("paid_total")).cast("decimal(23,2)")) \
        .withColumn("payment_state", F.when(F.col("records") == 0, "unsent")
                    .when(F.col("balance") < 0, "overpaid")
                    .when((status != "ADJUSTED") & ((F.col("least") != status) | (F.col("greatest") != status)),
                          "status-differs").otherwise("ok"))
    return write_table(out.drop("least", "greatest"), f"{root}/claim_payments")


def covered_members(coverage: DataFrame, first, last) -> DataFrame:
    """(payer_id, month, members) for every month from ``first`` to ``last``
    (None: no month) in which a payer covers somebody.

    Coverages of a patient are merged into runs of months; a run counts +1 in
    its first month and -1 after its last, so none is expanded into months.
    """
    runs = coverage.where("coverage_end IS NULL OR coverage_end >= coverage_start").select(
        "payer_id", "patient_id", F.greatest(month_start("coverage_start"), F.lit(first)).alias("start"),
        F.least(F.last_day(F.coalesce("coverage_end", F.lit(last))), F.last_day(F.lit(last))).alias("end")) \
        .where(F.lit(first is not None) & (F.col("start") <= F.col("end")))
    runs = merge_intervals(runs, ["payer_id", "patient_id"], "start", "end")
    changes = runs.select("payer_id", F.inline(F.array(
        F.struct(F.col("span_start").alias("month"), F.lit(1).alias("change")),
        F.struct(F.date_add("span_end", 1).alias("month"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("payer_id", "month").agg(F.sum("change").alias("change"))
    # From here on a payer has at most one row a month.
    by_month = Window.partitionBy("payer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last))
    return changes.withColumn("members", F.sum("change").over(by_month)).withColumn("until", until) \
        .where("members > 0") \
        .select("payer_id", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                "members")


def member_month_cost_job(spark: SparkSession, base: str) -> DataFrame:
    """What each payer pays per covered member and month of service, from the
    first to the last month with a claim; written as the member month table."""
    feeds, root = Feeds(spark, base), output_root(spark, base)
    months = write_table(curated_claims(feeds).select("claim_id", month_start("service_date").alias("month")),
                         f"{root}/claim_months")
    first, last = months.agg(F.min("month"), F.max("month")).first()
    paid = payer_decisions(feeds).where("claim_id IS NOT NULL").groupBy("payer_id", "claim_id") \
        .agg(F.sum("paid_amount").alias("paid")).join(months, "claim_id")
    none = F.lit(None)
    rows = paid.select("payer_id", "month", "paid", none.cast("long").alias("members")) \
        .unionByName(covered_members(feeds.payer_members, first, last)
                     .withColumn("paid", none.cast(MONEY_TOTAL)))
    out = rows.groupBy("payer_id", "month").agg(
        F.max("members").alias("members"), F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_TOTAL).alias("paid_total"))
    out = out.join(feeds.payers.select("payer_id", "payer_name"), "payer_id", "left").select(
        "payer_id", "month", "payer_name", F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        "paid_total", (F.col("paid_total").cast("double") / F.col("members")).alias("paid_per_member"))
    return write_table(out, f"{root}/member_months")


def billed_changes(claims: DataFrame) -> DataFrame:
    """(service_month, month, change): how much what is billed for a service
    month changed in each month of receipt.

    The last version that a claim has in a month adds its amount and takes
    back that of the version before, wherever that counted.
    """
    versions = claims.select("claim_id", "received_timestamp", month_start("service_date").alias("service_month"),
                             month_start("received_timestamp").alias("month"), "billed_amount")
    versions = top_per_group(versions, ["claim_id", "month"], [F.desc("received_timestamp")])
    history = Window.partitionBy("claim_id").orderBy("month")
    before = lambda c: F.lag(c).over(history)
    both = versions.select("month", F.array(
        F.struct("service_month", F.col("billed_amount").alias("change")),
        F.struct(before("service_month").alias("service_month"),
                 (-before("billed_amount")).cast("decimal(12,2)").alias("change"))).alias("changes"))
    return both.select("month", F.inline("changes")).where("service_month IS NOT NULL") \
        .groupBy("service_month", "month").agg(F.sum("change").alias("change"))


def claims_completion_job(spark: SparkSession, base: str, known_until: str = KNOWN_UNTIL) -> DataFrame:
    """What recent service months will finally be billed, although many of
    their claims have not arrived by the end of month ``known_until``.

    Earlier months tell by which factor the billed amount grows from one month
    of age to the next.  Writes these growth factors and the estimates;
    returns the latter, with the amount known at the last receipt to compare.
    """
    feeds, root = Feeds(spark, base), output_root(spark, base)
    changes = write_table(billed_changes(feeds.claims), f"{root}/billed_changes")
    known = F.lit(f"{known_until}-01").cast("date")
    age = lambda until: F.months_between(until, "service_month").cast("int")
    # Sums over the months of service that are old enough for both ages.
    ages = changes.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_TO_COMPLETE - 1)))) \
        .where(age(known) > F.col("age"))
    billed_by = lambda months: F.sum(F.when(age(F.col("month")) <= months, F.col("change")))
    factors = ages.groupBy("age").agg(billed_by(F.col("age")).alias("billed"),
                                      billed_by(F.col("age") + 1).alias("billed_next")) \
        .select("age", F.when(F.col("billed") != 0, F.col("billed_next").cast("double") / F.col("billed").cast("double"))
                .otherwise(1.0).alias("growth"))
    growth = dict(write_table(factors, f"{root}/claim_growth_factors").collect())
    rest = [reduce(mul, (growth.get(k, 1.0) for k in range(start, MONTHS_TO_COMPLETE)), 1.0)
            for start in range(MONTHS_TO_COMPLETE + 1)]
    months = changes.where(F.col("service_month") <= known).groupBy("service_month").agg(
        F.coalesce(F.sum(F.when(F.col("month") <= known, F.col("change"))), F.lit(0))
        .cast(MONEY_TOTAL).alias("known_amount"),
        F.sum("change").cast(MONEY_TOTAL).alias("latest_amount"))
    to_come = F.element_at(F.array(*map(F.lit, rest)), F.least(age(known), F.lit(MONTHS_TO_COMPLETE)) + 1)
    return write_table(months.select(
        "service_month", "known_amount", (F.col("known_amount").cast("double") * to_come).alias("estimated_amount"),
        "latest_amount"), f"{root}/claim_estimates")


# --- independent SQL (DuckDB) over the raw feeds, used to test the plans -----------

_CLAIMS = f"""
WITH cc AS ({CURATED_CLAIMS_SQL}),
decisions AS (SELECT DISTINCT ON (payer_claim_id) * FROM payer_claims
              ORDER BY payer_claim_id, processed_timestamp DESC)
"""

STAY_BILLING_JOB_SQL = _CLAIMS + f""",
ce AS ({CURATED_EVENTS_SQL}),
placed AS (SELECT DISTINCT ON (claim_id) claim_id, event_id, billed_amount
           FROM cc JOIN ce ON cc.patient_id = ce.patient_id
            AND service_date BETWEEN admit_date AND coalesce(discharge_date, admit_date)
           ORDER BY claim_id, admit_date DESC, event_id)
SELECT event_id, ce.patient_id, admit_date, count(claim_id) AS claims, sum(billed_amount) AS billed_total,
       cost, sum(billed_amount) - cost AS difference
FROM ce LEFT JOIN placed USING (event_id) GROUP BY event_id, ce.patient_id, admit_date, cost
"""

CLAIM_PAYMENT_JOB_SQL = _CLAIMS + """,
found AS (SELECT claim_id, patient_id, claim_status, billed_amount,
                 coalesce(bool_or(payer_status <> claim_status), false) AS differs,
                 count(payer_claim_id) AS records, coalesce(sum(paid_amount), 0) AS paid_total
          FROM cc LEFT JOIN decisions USING (claim_id) GROUP BY ALL)
SELECT claim_id, patient_id, claim_status, billed_amount, records, paid_total,
       billed_amount - paid_total AS balance,
       CASE WHEN records = 0 THEN 'unsent' WHEN paid_total > billed_amount THEN 'overpaid'
            WHEN claim_status <> 'ADJUSTED' AND differs THEN 'status-differs' ELSE 'ok' END AS payment_state
FROM found
"""

MEMBER_MONTH_COST_JOB_SQL = _CLAIMS + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(service_date)), max(service_date),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM cc),
covered AS (SELECT payer_id, month, count(DISTINCT patient_id) AS members
            FROM months JOIN payer_members ON coverage_start <= last_day(month)
             AND coalesce(coverage_end, DATE '9999-01-01') >= greatest(month, coverage_start)
            GROUP BY ALL),
paid AS (SELECT payer_id, CAST(date_trunc('month', service_date) AS DATE) AS month,
                coalesce(sum(paid_amount), 0) AS paid_total
         FROM decisions JOIN cc USING (claim_id) GROUP BY ALL)
SELECT payer_id, month, payer_name, coalesce(members, 0) AS members, coalesce(paid_total, 0) AS paid_total,
       CAST(coalesce(paid_total, 0) AS DOUBLE) / members AS paid_per_member
FROM covered FULL JOIN paid USING (payer_id, month) LEFT JOIN payers USING (payer_id)
"""

CLAIMS_COMPLETION_JOB_SQL = f"""
WITH s AS (SELECT DISTINCT CAST(date_trunc('month', service_date) AS DATE) AS s FROM claims),
m AS (SELECT CAST(unnest(generate_series(least((SELECT min(s) FROM s), min(date_trunc('month', received_timestamp))),
        greatest(max(received_timestamp), TIMESTAMP '{KNOWN_UNTIL}-01'), INTERVAL 1 MONTH)) AS DATE) AS m FROM claims),
known AS (SELECT DISTINCT ON (m, claim_id) m, CAST(date_trunc('month', service_date) AS DATE) AS s, billed_amount
          FROM m JOIN claims ON received_timestamp < m + INTERVAL 1 MONTH
          ORDER BY m, claim_id, received_timestamp DESC),
billed AS (SELECT s, m, date_diff('month', s, m) AS age, coalesce(sum(billed_amount), 0) AS amount
           FROM s CROSS JOIN m LEFT JOIN known USING (s, m) GROUP BY ALL),
growth AS (SELECT a.age, CASE WHEN sum(a.amount) = 0 THEN 1 ELSE
                  CAST(sum(b.amount) AS DOUBLE) / CAST(sum(a.amount) AS DOUBLE) END AS g
           FROM billed a JOIN billed b ON a.s = b.s AND b.age = a.age + 1
           WHERE a.age BETWEEN 0 AND {MONTHS_TO_COMPLETE - 1} AND b.m <= DATE '{KNOWN_UNTIL}-01' GROUP BY a.age)
SELECT s AS service_month, amount AS known_amount,
       CAST(amount AS DOUBLE) * coalesce((SELECT product(g) FROM growth WHERE growth.age >= billed.age), 1)
         AS estimated_amount,
       (SELECT l.amount FROM billed l WHERE l.s = billed.s ORDER BY l.m DESC LIMIT 1) AS latest_amount
FROM billed WHERE m = DATE '{KNOWN_UNTIL}-01' AND s <= m
"""

"""Multi-level reports: detail rows, subtotals and totals in one pass.

Grouping sets, ROLLUP and CUBE aggregate every level from one scan: Spark
expands each row once per level (``Expand``), aggregates partially before
the shuffle and finishes after it, instead of scanning once per level and
stacking the results.  Levels are told apart with ``grouping()``, never by
NULL, so a real NULL region or office stays a detail row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import pct_half_up
from carelens.operators.levels import (
    cube_summary, hierarchy_summary, label_levels, rollup_summary, totals_by,
)
from carelens.plans.common import output_root, write_ordered
from carelens.plans.curation import CURATED_EVENTS_SQL, curated_events
from carelens.plans.matching import _COUNTS, source_counts
from carelens.sources import Feeds

COMPANY_TOTAL = "COMPANY TOTAL"


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """sum / count as an exact decimal, rounded half up, as double."""
    ratio = F.try_divide(total, F.when(count != 0, count.cast("decimal(20,0)")))
    return F.round(ratio, places).cast("double")


def with_offices(events: DataFrame, offices: DataFrame) -> DataFrame:
    """Attach office_name and region; NULL or unknown office_id gives NULLs.

    Offices is a small dimension: the planner broadcasts it when its size
    is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    dim = offices.select("office_id", "office_name", "region")
    return events.join(dim, on="office_id", how="left")


def report_rows(feeds: Feeds) -> DataFrame:
    return with_offices(curated_events(feeds), feeds.offices)


def matched_rows(feeds: Feeds) -> DataFrame:
    return with_offices(source_counts(feeds), feeds.offices) \
        .withColumn("has_claims", (F.col("claim_count") > 0).cast("int"))


def office_totals(spark: SparkSession, base: str) -> DataFrame:
    """Events, total and average cost per office plus a company total line
    (a real NULL office also reads COMPANY TOTAL), ordered by that label."""
    rows = report_rows(Feeds(spark, base))
    g = totals_by(rows, "office_name", [
        F.count(F.lit(1)).alias("event_count"), F.sum("cost").alias("total_cost"),
        F.count("cost").alias("n_cost")], COMPANY_TOTAL)
    out = g.select("office_name", "event_count", "total_cost",
                   mean_half_up(F.col("total_cost"), F.col("n_cost")).alias("avg_cost"))
    return out.orderBy("office_name")


def region_office_match_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Events and claims capture by region, office and match type with
    subtotals at each level and a grand total."""
    rows = matched_rows(Feeds(spark, base))
    g = hierarchy_summary(
        rows, ["region", "office_name", "match_type"],
        [F.count(F.lit(1)).alias("event_count"), F.sum("has_claims").alias("claimed")],
        {"region": "ALL REGIONS", "office_name": "ALL OFFICES", "match_type": "ALL TYPES"})
    return g.select("region", "office_name", "match_type", "event_count",
                    pct_half_up(F.col("claimed"), F.col("event_count")).alias("claims_pct"))


def labelled_rollup_levels(spark: SparkSession, base: str) -> DataFrame:
    """Events per region and office with region subtotals and a grand
    total, each row labelled by level; details precede their subtotal and
    the grand total comes last."""
    rows = report_rows(Feeds(spark, base))
    return label_levels(rows, ["region", "office_name"],
                        [F.count(F.lit(1)).alias("event_count")],
                        ["DETAIL", "REGION SUBTOTAL", "GRAND TOTAL"])


def region_office_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Events per prefix of (region, office) labelled TOTAL and SUBTOTAL."""
    rows = report_rows(Feeds(spark, base))
    return rollup_summary(rows, ["region", "office_name"],
                          [F.count(F.lit(1)).alias("event_count")],
                          {"region": "TOTAL", "office_name": "SUBTOTAL"})


def region_match_cube(spark: SparkSession, base: str) -> DataFrame:
    """Events by region and match type with totals on both (long form)."""
    rows = matched_rows(Feeds(spark, base))
    return cube_summary(rows, ["region", "match_type"],
                        [F.count(F.lit(1)).alias("event_count")], "ALL")


def executive_lines(rows: DataFrame) -> DataFrame:
    """Office, region and company lines of the executive claims report."""
    g = rows.rollup("region", "office_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("claim_count") > 0).alias("with_claims"),
        F.grouping("region").alias("g_region"), F.grouping("office_name").alias("g_office"))
    line = (F.when(F.col("g_region") == 1, F.lit("=== COMPANY TOTAL ==="))
            .when(F.col("g_office") == 1, F.concat(F.lit(">> "), F.col("region"), F.lit(" TOTAL")))
            .otherwise(F.col("office_name")))
    sort_order = (F.when(F.col("g_region") == 1, 0).when(F.col("g_office") == 1, 1)
                  .otherwise(2))
    return g.select("region", "office_name", line.alias("line_item"), "events",
                    "with_claims",
                    pct_half_up(F.col("with_claims"), F.col("events")).alias("claims_pct"),
                    sort_order.alias("sort_order"))


def executive_order() -> list[Column]:
    """Display order: by region (NULL last), then total, region and office
    lines, then office name."""
    return [F.col("region").asc_nulls_last(), F.col("sort_order").asc(),
            F.col("office_name").asc_nulls_first()]


def executive_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Executive report from the matched events, written in display order."""
    from carelens.plans.matching import multi_source_match_job
    matched = multi_source_match_job(spark, base)
    lines = executive_lines(with_offices(matched, Feeds(spark, base).offices))
    return write_ordered(lines, f"{output_root(spark, base)}/executive_report", executive_order())


def executive_claims_report(spark: SparkSession, base: str) -> DataFrame:
    """The report lines only, in display order: each region's total line
    before its offices, the company total last."""
    lines = executive_lines(matched_rows(Feeds(spark, base)))
    return lines.orderBy(*executive_order()).select(
        "line_item", "events", "with_claims", "claims_pct", "sort_order")


def cost_cube_by_region_type_month(spark: SparkSession, base: str) -> DataFrame:
    """Cost totals and means over every subset of (region, event type,
    admission year); level is the bitmask of rolled-up columns."""
    rows = report_rows(Feeds(spark, base)).withColumn("admit_year", F.year("admit_date"))
    g = rows.cube("region", "event_type", "admit_year").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("events"),
        F.sum("cost").alias("total_cost"), F.count("cost").alias("n_cost"),
        F.count_if(F.col("cost").isNull()).alias("cost_missing"))
    return g.select("region", "event_type", "admit_year", "level", "events", "total_cost",
                    mean_half_up(F.col("total_cost"), F.col("n_cost")).alias("avg_cost"),
                    "cost_missing")


# --- independent SQL (DuckDB) -------------------------------------------------------

def _pct_sql(n: str, d: str) -> str:
    """100 * n / d rounded half up to one place, computed in integers."""
    return (f"CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"sign({n}) * ((2000 * abs({n}) + ({d})) // (2 * ({d}))) / 10.0 END")


def _mean_sql(total: str, n: str) -> str:
    """total / n rounded half up to cents, computed in integer cents."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({n}) = 0 THEN NULL ELSE "
            f"sign({cents}) * ((2 * abs({cents}) + ({n})) // (2 * ({n}))) / 100.0 END")


_ROWS = f"""
WITH ce AS ({CURATED_EVENTS_SQL}),
r AS (SELECT e.*, o.office_name, o.region FROM ce e
      LEFT JOIN offices o ON e.office_id = o.office_id)
"""

_MATCHED = _COUNTS + """,
r AS (SELECT c.*, o.office_name, o.region,
             CASE WHEN claim_count > 0 THEN 1 ELSE 0 END AS has_claims,
             CASE WHEN claim_count > 0 AND hie_count > 0 AND auth_count > 0 THEN 'full-match'
                  WHEN claim_count > 0 AND auth_count > 0 THEN 'claims-auth'
                  WHEN hie_count > 0 AND auth_count > 0 THEN 'hie-auth'
                  WHEN claim_count > 0 THEN 'claims-only' WHEN hie_count > 0 THEN 'hie-only'
                  WHEN auth_count > 0 THEN 'auth-only' ELSE 'orphan' END AS match_type
      FROM counts c LEFT JOIN offices o ON c.office_id = o.office_id)
"""

OFFICE_TOTALS_SQL = _ROWS + f"""
SELECT coalesce(office_name, 'COMPANY TOTAL') AS office_name, count(*) AS event_count,
       CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost,
       {_mean_sql('sum(cost)', 'count(cost)')} AS avg_cost
FROM r GROUP BY GROUPING SETS ((office_name), ())
"""

REGION_OFFICE_MATCH_HIERARCHY_SQL = _MATCHED + f"""
SELECT coalesce(region, 'ALL REGIONS') AS region, coalesce(office_name, 'ALL OFFICES')
       AS office_name, coalesce(match_type, 'ALL TYPES') AS match_type,
       count(*) AS event_count, {_pct_sql('sum(has_claims)', 'count(*)')} AS claims_pct
FROM r GROUP BY GROUPING SETS ((region, office_name, match_type), (region, office_name),
                               (region), ())
"""

LABELLED_ROLLUP_LEVELS_SQL = _ROWS + """
SELECT region, office_name, count(*) AS event_count,
       CASE WHEN grouping(region) = 1 THEN 'GRAND TOTAL'
            WHEN grouping(office_name) = 1 THEN 'REGION SUBTOTAL' ELSE 'DETAIL' END AS row_level
FROM r GROUP BY GROUPING SETS ((region, office_name), (region), ())
"""

REGION_OFFICE_ROLLUP_SQL = _ROWS + """
SELECT coalesce(region, 'TOTAL') AS region, coalesce(office_name, 'SUBTOTAL') AS office_name,
       count(*) AS event_count
FROM r GROUP BY ROLLUP (region, office_name)
"""

REGION_MATCH_CUBE_SQL = _MATCHED + """
SELECT coalesce(region, 'ALL') AS region, coalesce(match_type, 'ALL') AS match_type,
       count(*) AS event_count
FROM r GROUP BY CUBE (region, match_type)
"""

_EXEC = _MATCHED + f""",
g AS (SELECT region, office_name, grouping(region) AS gr, grouping(office_name) AS go,
             count(*) AS events, count(*) FILTER (WHERE claim_count > 0) AS with_claims
      FROM r GROUP BY ROLLUP (region, office_name))
"""

_EXEC_COLS = f"""
CASE WHEN gr = 1 THEN '=== COMPANY TOTAL ===' WHEN go = 1 THEN '>> ' || region || ' TOTAL'
     ELSE office_name END AS line_item, events, with_claims,
{_pct_sql('with_claims', 'events')} AS claims_pct,
CAST(CASE WHEN gr = 1 THEN 0 WHEN go = 1 THEN 1 ELSE 2 END AS INTEGER) AS sort_order
"""

EXECUTIVE_REPORT_JOB_SQL = _EXEC + f"SELECT region, office_name, {_EXEC_COLS} FROM g"
EXECUTIVE_CLAIMS_REPORT_SQL = _EXEC + f"SELECT {_EXEC_COLS} FROM g"

COST_CUBE_BY_REGION_TYPE_MONTH_SQL = _ROWS + f"""
SELECT region, event_type, CAST(year(admit_date) AS INTEGER) AS admit_year,
       CAST(grouping(region, event_type, year(admit_date)) AS INTEGER) AS level,
       count(*) AS events, CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost,
       {_mean_sql('sum(cost)', 'count(cost)')} AS avg_cost,
       count(*) FILTER (WHERE cost IS NULL) AS cost_missing
FROM r GROUP BY CUBE (region, event_type, year(admit_date))
"""

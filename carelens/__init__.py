"""carelens: Spark-native care and provider analytics.

Operators match clinical records across feeds by date overlap, reconcile
provider identifiers between systems, build multi-level reports with
subtotals and compute deduplication, rankings, trends, readmissions,
attribution and notification lag.  Everything is expressed with the
DataFrame API so Catalyst plans it and it runs unchanged on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

"""Ad hoc SQL over the published layers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderlake.plans.storage import TableStore

# Category revenue from the gold daily table next to the silver rows behind it.
LAYER_SUMMARY_SQL = """
SELECT g.category,
       SUM(g.order_count) AS gold_orders,
       ROUND(SUM(g.total_revenue), 2) AS gold_revenue,
       MAX(s.silver_rows) AS silver_rows
FROM {namespace}.gold_daily_sales g
LEFT JOIN (SELECT category, COUNT(*) AS silver_rows FROM {namespace}.silver_orders GROUP BY category) s
  ON g.category <=> s.category
GROUP BY g.category
"""


def register_layers(spark: SparkSession, root: str, namespace: str = "shop") -> list[str]:
    """Name every published table ``<namespace>.<table>`` in Spark's catalog, for this and other sessions."""
    return TableStore(spark, root, namespace).register()

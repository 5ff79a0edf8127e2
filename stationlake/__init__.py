"""Fuel-station registry lakehouse on Spark.

Raw API pages and bronze JSON Lines go in; a cleaned, deduplicated silver
table, gold marts, serving views and registry-history reports come out.
Every operator is a DataFrame -> DataFrame (or Column -> Column) function,
so the same code runs on a laptop session or on a large cluster.
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming"]

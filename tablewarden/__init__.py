"""tablewarden: table-health and workload analytics on Spark.

The library answers three questions about a warehouse, each as DataFrame jobs:

* which tables are badly laid out, and which rewrite fixes each partition
  (``operators.layout``, ``operators.rewrite``, ``sources.footers``);
* which statistics are stale or redundant, and how much to sample when
  rebuilding them (``operators.drift``, ``operators.profile``);
* which queries run, which are slow and where their time goes
  (``operators.requests``, ``operators.query_store``, ``operators.commands``).

Every report is a function from DataFrames to a DataFrame, so it runs the same
on exported metadata tables and on metadata scanned from Parquet footers.
"""

__version__ = "0.1.0"

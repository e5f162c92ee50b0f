"""cohortlab: customer-retention analytics for a marketplace's order exports, on Spark.

Sub-packages:

- ``sources``: declared schemas, Parquet and CSV readers, the raw-table loader;
- ``functions``: column expressions (positional time parsing, exact rounding);
- ``operators``: DataFrame -> DataFrame analyses (order fact, revenue, repeat
  buying, RFM, cohorts, reviews, approximate and model-based variants);
- ``plans``: runnable jobs over a folder of raw tables, batch refresh, incremental
  merges and report export;
- ``streaming``: Structured Streaming jobs that keep reports current as orders arrive.
"""

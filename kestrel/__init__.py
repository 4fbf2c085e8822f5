"""kestrel: Spark jobs that turn raw customer and project tables into clean, model-ready data.

Subpackages:
  sources    - typed table readers, the column catalog and the keyed table store (upserts, ids)
  functions  - column expressions (text parsing, sentinel labels, sector and amount cleaning)
  operators  - DataFrame -> DataFrame building blocks (joins, cleaning, panels, profiles,
               distributed ranks and quantiles, features, metrics, approximate statistics)
  plans      - end-to-end jobs over a folder of tables (churn table, cleaning, project enrichment,
               churn model, analytics and validation reports)
  streaming  - Structured Streaming versions of the loads
"""

__version__ = "0.1.0"

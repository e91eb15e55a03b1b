"""cohortkit: survey harmonization, prevalence and missing-data analysis on Spark.

Every public function takes and returns Spark DataFrames (or Columns) and is built
from Spark's own expressions, so the same code runs on a laptop or a cluster.

Subpackages:

- ``sources``: declared schemas, table readers, file sources and sinks.
- ``functions``: Column-level helpers (code recodes, missing-value tests,
  distribution tails, seeded draws).
- ``operators``: DataFrame -> DataFrame building blocks (deduplication, survey
  linkage, profiling, imputation, ordered series, histograms, hypothesis tests,
  record validation).
- ``plans``: end-to-end jobs over the four tables, each callable as
  ``job(spark, data_dir)``.
- ``streaming``: incremental and Structured Streaming jobs.
"""

__version__ = "0.1.0"

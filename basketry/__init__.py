"""basketry: retail-behaviour analytics and companion batch jobs on Spark.

The package is a library of ``DataFrame -> DataFrame`` functions:

* ``sources``   -- reading and validating raw inputs, writing reports and tables
* ``functions`` -- reusable column expressions (codes, tokenizer, report formats)
* ``operators`` -- the analytic building blocks (popularity, ranking, features,
  graph, clustering, wide-column cells, models)
* ``plans``     -- end-to-end jobs that read a data folder and compose operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

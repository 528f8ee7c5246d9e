"""churnwise: customer churn and revenue-risk analytics on Spark.

The package cleans and profiles customer tables, answers the churn and revenue
reports, builds features, trains and evaluates classifiers, scores tables and
streams, explains scores, prices the revenue at risk and recommends retention
actions.  Everything is expressed as DataFrame operations and Spark ML stages so
that the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   -- reading the account tables, CSV/JSON reports, table writes
* ``functions`` -- reusable column expressions (parsing, flags, bands, scorer)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- one ``(spark, base_dir) -> DataFrame`` function per query
* ``streaming`` -- continuous scoring of arriving requests
"""

__version__ = "0.1.0"

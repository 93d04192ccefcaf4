"""churnlake: customer-churn data engineering on Apache Spark.

The package turns telecom customer snapshots into model-ready features,
trains and applies a random-forest churn model, and decodes predictions into
reporting tables.  Every job is a Spark DataFrame plan:

* ``sources``   -- reading tables and the event topic, writing tables.
* ``functions`` -- column expressions (encoding, decoding, JSON, text).
* ``operators`` -- reusable DataFrame operators (fitted feature state,
  profiling, dense numbering, resampling, evaluation, duplicates).
* ``plans``     -- the batch jobs built from them.
* ``streaming`` -- the Structured Streaming jobs.
* ``plans.jobs`` -- one callable per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

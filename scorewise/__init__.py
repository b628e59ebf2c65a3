"""scorewise: customer credit-risk scoring on Apache Spark.

The package turns a raw mobile-money transaction export into customer-level
lending decisions.  Everything is a DataFrame transformation or a
``pyspark.ml`` estimator, so the same code runs on a laptop and on a cluster:

* ``sources``     - explicit-schema readers for transactions and scoring requests
* ``functions``   - column expressions (time parsing, scores, safe ratios)
* ``operators``   - DataFrame -> DataFrame building blocks (features, profiling,
                    preprocessing, clustering, evaluation, explanations)
* ``plans``       - end-to-end jobs that read a data folder and return a result
* ``streaming``   - Structured Streaming forms of the scoring and validation jobs
"""

__version__ = "0.1.0"

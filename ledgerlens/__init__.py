"""ledgerlens: payment-monitoring analytics on Spark DataFrames.

The library turns a raw payment feed into the tables an anti-money-laundering
team works with: a deduplicated current-payments table, per-payment behavioural
and graph features, seven-day account graphs, encoded and rebalanced training
inputs, model scores, and evaluation reports. Every job is a Spark plan over
DataFrames; only small fitted state and scalar parameters reach the driver.

Subpackages:

* ``sources``   reading, ingesting, upserting and writing tables
* ``functions`` Column-level helpers (ratios, calendar parts, text cleaning)
* ``operators`` DataFrame -> DataFrame building blocks
* ``models``    boosted trees, MLlib models, scoring and tree explanations
* ``plans``     end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming`` Structured Streaming versions of the ingest and alert jobs
"""

__version__ = "0.1.0"

"""Marketplace analytics on Spark.

The package turns the raw export tables of an online marketplace (orders, order
items, customers, products and five more) into staged views, intermediate joins
and four reporting marts, checks the marts, and loads the raw tables from their
zipped CSV exports.  Every step is a DataFrame-in, DataFrame-out function, so
Catalyst sees one plan per job and Spark does all the data movement.

Layout:

* ``functions`` - column expressions shared by the models (casts, time zones).
* ``sources``   - raw schemas, CSV / ZIP / text readers and the versioned table store.
* ``operators`` - staging, intermediate and mart models, checks, audits, reports,
  incremental merges and the predictive jobs.
* ``plans``     - whole jobs: build every model, refresh everything, and one
  ``(spark, root)`` job per published result.
* ``streaming`` - Structured Streaming versions of the marts and the file loader.
"""

__version__ = "0.1.0"

"""tabreg: profiling, cleaning and regression modelling of tabular data on Spark.

The package is organised as:

* ``sources``   - readers for the landed listing table, CSV uploads and valuations.
* ``functions`` - column expressions shared by the operators (missing-value rules,
  year parsing, percent error, seeded hash buckets).
* ``operators`` - reusable DataFrame -> DataFrame operators (cleaning, profiling,
  exploration, ordering, splitting, feature encoding, PCA, models, evaluation).
* ``plans``     - the named jobs of the car price study, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of ingestion and running aggregates.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

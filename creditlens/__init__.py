"""creditlens: credit-portfolio risk analytics on Apache Spark.

The package cleans a raw loan book, derives repayment and risk features,
builds portfolio reports, fits and applies a logistic default model and
maintains loan status tables from a change feed. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles; ``plans`` chains them into the batch stages and ``streaming``
holds the Structured Streaming jobs.
"""

__version__ = "0.3.0"

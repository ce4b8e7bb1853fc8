"""tempora: keyed time-series analytics on Spark.

Every job takes and returns a Spark DataFrame. Series are identified by key
columns and ordered by a time column; work is partitioned by series key so
that many series of modest length are processed in parallel.

Subpackages:

- ``sources``: table readers with declared schemas, the sales panel ingest,
  page-view reshaping, and the result/model/backtest stores.
- ``functions``: column expressions (calendar fields, page-name parsing,
  logs, NaN handling).
- ``operators``: DataFrame -> DataFrame building blocks (windows, imputation,
  scaling, profiling, diagnostics, spectra, models, metrics).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` that
  reads the input tables and returns its result.
- ``streaming``: the incremental upsert of sales deliveries.
"""

__version__ = "0.1.0"

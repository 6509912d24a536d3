"""regioncast: history reports and forecasts of daily counts reported by region, on Spark.

The package is organised by role:

* ``regioncast.sources``   -- reading tables, CSV exports and zipped CSV deliveries; SQL views.
* ``regioncast.functions`` -- column expressions (strict date parsing, calendar features).
* ``regioncast.operators`` -- DataFrame -> DataFrame building blocks (cleaning, grouped sums,
  report shapes, region resolution, dedupe and merge, quality checks).
* ``regioncast.ml``        -- the forecasting pipelines (features, split, estimators, model store).
* ``regioncast.plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``regioncast.streaming`` -- Structured Streaming jobs over landed files.

Every operator returns a lazy DataFrame; only model fitting, model I/O and explicit writes run
eagerly.
"""

__version__ = "0.1.0"

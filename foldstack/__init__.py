"""foldstack: feature engineering, validation and ensembling on Spark DataFrames.

The library turns related tables (cars, their rides, repairs and drivers) into one
feature row per entity, assigns reproducible folds, trains ``pyspark.ml`` models,
combines stored predictions by voting, blending and stacking, scores them, and
prepares tagged text for sequence models.  Every job is a DataFrame plan: Spark
partitions, shuffles and aggregates the rows; only small fitted statistics ever
reach the Python driver.

Layout:

* ``foldstack.sources``   -- table readers, prediction folders, run logs, image index
* ``foldstack.functions`` -- Column -> Column expression builders (dates, buckets, text)
* ``foldstack.operators`` -- reusable DataFrame operators (aggregates, ranks, encoders,
  splits, metrics, blends, vocabularies)
* ``foldstack.plans``     -- end-to-end jobs composed from the operators
* ``foldstack.streaming`` -- Structured Streaming jobs
"""

__version__ = "0.1.0"

"""clicklens: Spark-native click-log analytics and download prediction.

The package turns raw mobile-ad click logs into deduplicated, time- and
activity-featured tables, encodes categories with one shared vocabulary,
trains class-weighted models with ``pyspark.ml``, evaluates them with exact
distributed ROC metrics, and exports one score per click.  Every operator is
a function from DataFrames to DataFrames, so plans stay lazy and Catalyst
decides the physical strategy.

Layout:

* ``sources``    -- Parquet and CSV readers and writers.
* ``functions``  -- column expressions (UTC time parts, score-line parsing,
  score formatting, vector element access).
* ``operators``  -- reusable table operators (deduplication, skew-safe count
  attachment, profiling, sampling, encoding, metrics, sketches, models).
* ``plans``      -- the composed jobs over the click tables.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

import logging

__version__ = "0.1.0"

# Jobs report row counts, nulls, time ranges and score summaries.  They are
# shown unless the application sets up logging itself.
_reports = logging.StreamHandler()
_reports.addFilter(lambda record: not logging.getLogger().handlers)
logging.getLogger(__name__).addHandler(_reports)
logging.getLogger(__name__).setLevel(logging.INFO)

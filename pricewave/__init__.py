"""pricewave: a Spark-native price history, forecasting and market report engine.

Ingest daily price histories and live market snapshots, clean and profile
them, cut sliding training windows, fit and evaluate a linear multi-horizon
forecaster, and join 1, 3, 7 and 30-day forecasts to the newest snapshot for
ranked reports, in batch or with Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (the forecaster's statistics
# and the feed fetcher) travel with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

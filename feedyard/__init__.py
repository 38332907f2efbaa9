"""feedyard: Spark-native ingestion, archiving and analysis of JSON feeds.

The library lands code-hosting profiles, repository listings and social
posts, moves them through topics, archives and deduplicates them, loads a
warehouse table and a wide-column store, and keeps running word counts of
cleaned post text for a search index.  Every job is a DataFrame or
Structured Streaming plan; see ``feedyard.plans`` for the ready-made jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside tasks (pandas UDFs, per-partition maps) are
# shipped with the task itself, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

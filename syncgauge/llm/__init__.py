"""Training corpus preparation: filtering, deduplication, scoring, encoding and layout.

Operators take a DataFrame with the columns `doc_id` (an integer) and `text`. Each module ends with
a `run_<name>(spark, folder)` entry point that applies its operator to the table in that folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: extraction, filtering, deduplication, scoring and packing.

Documents have an integer `doc_id` and a `text` column. Unless documented otherwise, an operator preserves all
input rows and columns, and its output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

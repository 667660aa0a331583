"""Operators that turn a raw text corpus into training data for language models.

Operators read `doc_id` (bigint) and `text` unless documented otherwise. Those that add columns
overwrite input columns of the same name and pass all others through; the rest ignore unused
columns. Empty input yields an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

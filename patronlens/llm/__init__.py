"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, an operator
ignores other columns, so they can have any name; treats null text as an empty string; returns one
row per input row, including duplicates and rows with null IDs; and returns no rows for empty
input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

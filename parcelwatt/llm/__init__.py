"""Operators that turn web pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Both are nullable, duplicate rows are
allowed, and additional columns may have any name. README.md in this directory describes each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

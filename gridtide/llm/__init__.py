"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Temporary columns never
collide with its other columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

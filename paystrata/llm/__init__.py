"""Operators that turn a corpus of documents into training data for language models.

Each operator reads only the columns it specifies, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with the tasks so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw document table into training data.

Each module holds one operator with its general interface; ``queries`` holds
the reports that apply them to a folder's ``documents`` table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare web text for training language models.

Each module holds one operator with a general DataFrame interface; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for language-model training, independent of the delay jobs.

Worker functions are shipped to executors by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

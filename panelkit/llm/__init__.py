"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of one folder. Functions that run inside tasks are pickled by value, so
workers need NumPy, PyArrow and the named text libraries, but no copy of this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

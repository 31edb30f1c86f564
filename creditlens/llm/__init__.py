"""Operators that prepare text corpora for training language models.

The package travels by value to Python workers, so they need numpy,
pyarrow and (for fingerprints) xxhash, but no installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

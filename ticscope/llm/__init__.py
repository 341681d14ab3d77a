"""Text corpus preparation for language-model training: filtering, deduplication, scoring and tokenization.

This package is pickled by value and shipped with each task, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

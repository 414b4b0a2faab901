"""Prepare text corpora for training language models: filter, deduplicate, mask and tokenize.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

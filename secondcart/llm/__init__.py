"""Corpus preparation for language model training: filter, deduplicate, mix and tokenise.

Nothing else in the library depends on this package. Its task code is pickled by value with each
job, so executors need the third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

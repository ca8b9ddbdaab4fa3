"""Operators for preparing text corpora: language, quality and toxicity scores,
near-duplicates, secret scans, URL filters, source mixing and packing.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# no copy of this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

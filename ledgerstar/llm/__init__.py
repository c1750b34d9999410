"""Text corpus preparation for language model training: filtering, deduplication, formatting, archiving and packing."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship task code with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

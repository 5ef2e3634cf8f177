"""Preparation of text for language-model training: deduplication, filtering, mixing,
packing, formatting and archiving.  Every operator takes and returns DataFrames."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so the library need only
# be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

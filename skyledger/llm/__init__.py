"""Prepare text for language model training: archive, extract, score, filter, mix and shard.

Nothing else in the library depends on this package. Operators that annotate rows preserve every
input row and column, and overwrite a column only if its name matches an output column.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

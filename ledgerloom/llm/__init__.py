"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding."""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Training-data preparation: filtering, de-duplication, formatting, mixing and packing of text."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so the
# executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

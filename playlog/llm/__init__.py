"""Text corpus preparation for language model training. Nothing else in playlog depends on this."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

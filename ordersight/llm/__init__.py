"""Operators that prepare text corpora for training language models.

Their Python functions are sent to the executors with the tasks, so only the driver needs
this package on its path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

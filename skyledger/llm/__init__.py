"""Operators for preparing text for language-model training.

Nothing outside this package imports it.  Functions that run in Python workers
travel with the job, so the workers need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

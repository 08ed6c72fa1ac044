"""Preparing text corpora for language-model training.

Each module holds one operation and the job that applies it to the tables of a data
folder. Functions that run inside tasks are shipped with the job, so the executors need
numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package reach Python workers by value, so that clusters need
# not have the package installed on every machine.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

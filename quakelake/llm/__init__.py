"""Preparation of training text: de-duplication, extraction, filtering, mixing and token output."""

import sys

from pyspark import cloudpickle

# Task functions travel to the executors with their code, so a cluster needs no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

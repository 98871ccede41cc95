"""Training and hyperparameter tuning for the four classifier families."""

import sys

from pyspark import cloudpickle

# Pickle this package by value in task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

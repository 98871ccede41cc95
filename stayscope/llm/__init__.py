"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value with
each task, so executors need only the third-party libraries installed, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

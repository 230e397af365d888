"""Text corpus preprocessing for language model training.

A *documents* table has an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. All of these are nullable. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

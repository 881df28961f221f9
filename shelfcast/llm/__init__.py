"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They select only the columns they
need, so other columns can have any name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text for training language models.

One module per operator; each works on a DataFrame of documents and states in
its docstrings what it does with nulls, empty texts and repeated rows.
``queries`` applies the operators to a table folder.
"""

import sys

from pyspark import cloudpickle

# Functions go to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

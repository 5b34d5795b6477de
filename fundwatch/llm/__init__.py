"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless an operator states otherwise,
null text is treated as empty, other columns are never read, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

The input is a DataFrame with an integer ``doc_id`` and a ``text`` column. Extra columns may have
any name without causing conflicts: reports omit them, and filters pass them through unchanged.
"""

from pyspark import cloudpickle

import tillstream

# Pickle task code by value, so executors need numpy, pandas and pyarrow but not this package.
# The shared helpers are included because pickling a method also pickles its entire class.
cloudpickle.register_pickle_by_value(tillstream)

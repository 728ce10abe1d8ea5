"""Operators that turn a table of documents into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library imports this
package. Task code is pickled by value, so executors need only its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

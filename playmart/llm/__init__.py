"""Operators that turn a table of documents into training data for a language model.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null
text is treated as empty, other columns pass through, output columns replace input columns of the
same name, and empty input produces empty output. Words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

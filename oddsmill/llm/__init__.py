"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, null text is treated as empty, texts are never truncated, empty input gives
an empty result, and an output column overwrites any input column of the same name.
`oddsmill.llm.queries` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: filter, deduplicate, mix, encode and shard.

Operators take a DataFrame of documents, with at least ``doc_id`` (an integer) and ``text``. Other
columns pass through regardless of name, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

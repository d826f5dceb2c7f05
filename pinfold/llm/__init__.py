"""Prepare text corpora for language-model training: scoring, filtering, deduplication, formatting and mixing.

Operators take and return DataFrames. Documents are rows with a ``doc_id`` and a ``text``. The jobs in
:mod:`pinfold.llm.jobs` apply the operators to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

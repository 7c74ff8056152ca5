"""Preparation of text corpora for language-model training: cleaning, deduplication, screening and mixing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions along, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

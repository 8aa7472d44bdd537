"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, mix and tokenise."""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

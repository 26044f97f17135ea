"""Preparing text corpora and embeddings for language-model training.

Each module holds one operation on whole tables (de-duplication, scoring,
mixing, tokenising, search). The functions that run inside Spark tasks are
shipped with each task, so executors need only the third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

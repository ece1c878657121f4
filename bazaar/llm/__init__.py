"""Preparing a training corpus: filtering, deduplication, mixing, scoring and sharding of documents."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so only the
# third-party packages they use need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

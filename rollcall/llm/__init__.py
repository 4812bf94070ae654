"""Prepare text for language-model training: filtering, deduplication, mixing and packing.

This package depends on the rest of Rollcall, which never imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

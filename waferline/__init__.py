"""Wafer test analytics on Apache Spark: maps, images, pass/fail and yield from die readings."""

import sys

from pyspark import cloudpickle

from waferline.settings import Bounds, Scoring, Selection

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Bounds", "Scoring", "Selection"]

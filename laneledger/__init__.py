"""Toll-road reporting, auditing and outage detection on Apache Spark."""

import sys

from pyspark import cloudpickle

from laneledger.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Spark jobs that turn landed market data into a daily panel and an investment universe."""

import sys

from pyspark import cloudpickle

from marketpanel.config import STUDY_PERIOD, Period, Screen
from marketpanel.errors import InputError, StoreError
from marketpanel.sources.inputs import Inputs, Locations
from marketpanel.sources.store import Store

__all__ = [
    "STUDY_PERIOD",
    "InputError",
    "Inputs",
    "Locations",
    "Period",
    "Screen",
    "Store",
    "StoreError",
]

# Pickle the few Python functions that run inside tasks by value, so that executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

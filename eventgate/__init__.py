"""Event ingestion, schema-drift rescue, quarantine and routing on Apache Spark."""

import sys

from pyspark import cloudpickle

from eventgate.operators.conform import conform
from eventgate.operators.expectations import Enforced
from eventgate.operators.validation import Rules, quarantine, split
from eventgate.plans.deployment import Deployment
from eventgate.retail import CONTRACT
from eventgate.session import build_session
from eventgate.sources.catalog import Namespace
from eventgate.sources.warehouse import Warehouse
from eventgate.streaming.bronze import Evolution, NewFieldsError

__all__ = [
    "CONTRACT",
    "Deployment",
    "Enforced",
    "Evolution",
    "Namespace",
    "NewFieldsError",
    "Rules",
    "Warehouse",
    "build_session",
    "conform",
    "quarantine",
    "split",
]

# Pickle the Python helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Serialization support for the Python helpers that run on executors."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

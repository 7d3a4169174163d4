"""Column functions: dates, parts of the day, codes, text and distances."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Send a module's Python functions to executors by value.

    Pandas UDFs defined in this package then run on executors where the
    package itself is not installed; only NumPy and pandas are needed there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

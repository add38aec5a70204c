"""Ship worker-side Python with the task instead of requiring the package on executors.

Functions run by ``mapInPandas`` are pickled by reference by default, which needs
this package importable on every executor. Registering their module with
cloudpickle pickles them by value, so a plain ``pip install`` on the driver (or
a source checkout) is enough.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to executors."""
    module = sys.modules.get(module_name)
    if module is None or module_name == "__main__":
        return
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def ship_function(fn) -> None:
    """Make a caller's function usable on executors that cannot import its module."""
    name = getattr(fn, "__module__", None)
    if name and not name.startswith(("builtins", "pyspark")):
        ship_by_value(name)

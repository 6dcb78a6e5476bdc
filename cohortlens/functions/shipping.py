"""Ship worker-side Python code with the tasks that run it.

Functions that execute inside Python workers (the similarity scorer, the ZIP
expander) are pickled by value, so executors need no installed copy of this
package.  A deployment that installs the package on every node works the
same way.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when tasks are sent."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Objects that a Python worker process keeps between tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable


def kept(key: str, build: Callable):
    """What ``build`` made in this process for ``key``, built at the first call.

    Functions travel to executors by value, globals included, so a module's own
    globals start anew in each task.  A module registered by name does not.
    """
    store = vars(sys.modules.setdefault("buyerlens_worker_store", types.ModuleType("buyerlens_worker_store")))
    if key not in store:
        store[key] = build()
    return store[key]

"""Job discovery for this package."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from assetlife import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return this package's functions that take ``spark`` and ``sf_dir`` first, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_local = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_local and list(inspect.signature(member).parameters)[:2] == [
                "spark",
                "sf_dir",
            ]:
                jobs[name] = member
    return jobs

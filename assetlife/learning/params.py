"""Shared parameter and persistence helpers for the library's ``pyspark.ml`` stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def declare_param(name: str, doc: str, converter: Callable | None = None) -> Param:
    """Declare a class-level ``Param`` on a pipeline stage."""
    return Param(Params._dummy(), name, doc, converter)


class Persistable(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for saving and loading a stage whose entire state is stored in its parameters."""

"""Prepare text for language-model training: filter, deduplicate, scrub, pack and shard.

Operators take tables with ``doc_id`` and ``text`` columns and ignore or pass through all others.
The jobs in ``assetlife.llm.jobs`` apply them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

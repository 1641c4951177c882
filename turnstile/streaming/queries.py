"""Stream jobs run over the message table to completion.

Each job treats the message table's files as the stream source, runs until
all available data is processed (``availableNow``), and returns what its
sink holds afterwards.  Output and checkpoints go to a fresh folder under the
cluster's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.plans import core
from turnstile.session import cut_lineage, scratch_dir
from turnstile.sources import files, tables


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()

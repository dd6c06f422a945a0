"""Session-level tuning settings. They affect results only through tree sampling and splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Minimum row count at which a skewed key is worth splitting across tasks.
MIN_SHARE_ROWS = Setting("spark.assetlife.minShareRows", 50_000)

# Maximum measured size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = Setting("spark.assetlife.maxBroadcastBytes", 64 * 1024 * 1024)

# Number of bins per value range in each pass of the exact quantile search.
QUANTILE_BINS = Setting("spark.assetlife.quantileBins", 16_384)

# Number of independent actions to run concurrently, such as model fits in a hyperparameter search.
PARALLEL_ACTIONS = Setting("spark.assetlife.parallelActions", 6)

# Maximum files per micro-batch, so that a large backlog is processed in resumable steps.
FILES_PER_BATCH = Setting("spark.assetlife.filesPerBatch", 10_000)

# Corpus size above which passage seeds are shuffled in batches to limit disk usage.
TEXT_BYTES_PER_BATCH = Setting("spark.assetlife.turnTextBytes", 256 * 1024 * 1024)

# Number of training data partitions; 0 means one per cluster core. Random forests bootstrap per
# partition, so results are reproducible across clusters only if this is set to a fixed value.
TRAINING_PARTITIONS = Setting("spark.assetlife.learningPartitions", 0)

# Maximum samples in a subtree built by a single task. Larger nodes are split using all tasks.
SUBTREE_SAMPLES = Setting("spark.assetlife.subtreeSamples", 400_000)

# Use block-based boosting above this sample count. MLlib starts faster but costs more per sample.
BOOSTED_SAMPLES = Setting("spark.assetlife.boostedSamples", 100_000)

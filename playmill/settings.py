"""Size thresholds at which operators switch between small- and large-data execution strategies.

Each is a Spark config key. They affect how a result is computed but not its value, apart from
rounding. The defaults suit executors with about 4 GB of memory per core.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.playmill.broadcastBytes", 64 * 2**20)
# Maximum number of vectors searched per task, subject to the broadcast limit.
# Larger catalogs are split into blocks.
SEARCH_BLOCK_ROWS = IntSetting("spark.playmill.searchBlockRows", 250_000)
# Maximum plays per user or song in one training task. Larger groups are split into slices.
SLICE_ROWS = IntSetting("spark.playmill.sliceRows", 500_000)

"""Join helpers with an explicit size check for broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, by Spark's own estimate in bytes, that we ship to every executor.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if Spark's statistics put it within
    ``max_bytes``. They come from file sizes, so nothing runs. Beyond the
    bound the frame is returned unmarked and Spark plans a shuffle join
    (adaptive execution may still broadcast it from its measured size).
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= max_bytes else df


def known_player_facts(facts: DataFrame, players: DataFrame,
                       player_columns=("name", "position")) -> DataFrame:
    """Fact rows whose player exists in the player dimension, with the
    player's ``player_columns`` (an inner join on ``player_id``)."""
    dim = players.select("player_id", *player_columns)
    return facts.join(bounded_broadcast(dim), "player_id", "inner")

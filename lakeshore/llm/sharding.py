"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number for a record from the record's key alone, scaled by
the shard's weight; the largest draw wins. A shard that joins can only win
records for itself, and the records of one that leaves spread over the rest,
so nothing else moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DRAWS = 1 << 52


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record: an int, one of ``weights``' names, chosen in proportion to the weights.

    Equal keys always meet; a null key counts as a value of its own. Shards of
    weight 0 get nothing.
    """
    shards = [(shard, float(weight)) for shard, weight in sorted(weights.items()) if weight > 0]
    if not shards:
        raise ValueError("at least one shard must have a weight above 0")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(_DRAWS)) + 0.5) / float(_DRAWS)
        return F.struct((F.log(uniform) / weight).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(*s) for s in shards]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"].cast("int")

"""First-claim resolution: in a given order, an item is accepted when none of its keys is
held by an earlier accepted item.

This is what sequential appends under a UNIQUE rule decide: a later file (or message) that
repeats a key written by an earlier accepted one is rejected, while one that repeats a key of
a rejected item may still go in. Rather than walking the items one at a time, each round
finds, for every key, the earliest item still in play (one aggregation, no pairs), accepts
the items that come first on all their keys and rejects those beaten by an accepted item.
The earliest undecided item is always decided, so rounds go on until none is left; in practice
one or two settle all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.session import materialize


def resolve_first_claims(claims: DataFrame, item: str, order: str, key: str) -> DataFrame:
    """``(item, accepted)`` for every item of ``claims`` (columns ``item, order, key``).

    ``order`` must be unique per item. Items without keys should be left out: they are always
    accepted by the caller.
    """
    claims = materialize(claims.select(item, order, key).where(F.col(key).isNotNull()).distinct(), "claims")
    state = claims.select(item, order).distinct().withColumn("_bf_state", F.lit(None).cast("boolean"))
    while True:
        live = claims.join(state.where(F.col("_bf_state").isNull() | F.col("_bf_state")).select(item, "_bf_state"),
                           item, "inner")
        first = live.groupBy(key).agg(F.min(F.struct(order, item, F.col("_bf_state").alias("s"))).alias("_bf_first"))
        judged = live.join(first, key, "inner").select(
            item, F.col("_bf_first").getField(item).alias("_bf_winner"),
            F.col("_bf_first").getField("s").alias("_bf_winner_state"))
        verdict = judged.groupBy(item).agg(
            F.bool_and(F.col("_bf_winner") == F.col(item)).alias("_bf_first_on_all"),
            F.bool_or((F.col("_bf_winner") != F.col(item)) & F.col("_bf_winner_state").eqNullSafe(True))
            .alias("_bf_beaten"))
        new_state = state.join(verdict, item, "left").select(
            item, order,
            F.when(F.col("_bf_state").isNotNull(), F.col("_bf_state"))
            .when(F.col("_bf_beaten"), F.lit(False))
            .when(F.col("_bf_first_on_all"), F.lit(True)).alias("_bf_state"))
        new_state = materialize(new_state, "claims-state")
        undecided = new_state.where(F.col("_bf_state").isNull()).count()
        state = new_state
        if undecided == 0:
            return state.select(item, F.col("_bf_state").alias("accepted"))

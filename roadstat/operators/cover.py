"""Few members that serve all others, chosen in parallel rounds.

A round keeps every member that would newly serve more others than any member it shares
one with, so members far apart are kept at once.  This is as good as keeping the best one
at a time: at most ``1 + ln(m)`` times the least possible number, ``m`` being the most
that one member serves.  Afterwards kept members that are no longer needed go, again many
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstat.sources.store import written


def _winners(serves: DataFrame, worth: DataFrame) -> DataFrame:
    """Members of ``worth`` (``server``, ``gain``) that come first, by gain and then the
    lowest id, for everyone they serve among ``serves``."""
    offers = serves.join(worth, "server")
    first = offers.groupBy("served").agg(F.max(F.struct("gain", (-F.col("server")).alias("low"))).alias("best"))
    won = first.groupBy((-F.col("best.low")).alias("server")).agg(F.count(F.lit(1)).alias("won"))
    served = offers.groupBy("server").agg(F.count(F.lit(1)).alias("all"))
    return won.join(served, "server").where("won = all").select("server")


def few_servers(serves: DataFrame) -> DataFrame:
    """``(server)``: few members that together serve everyone.

    ``serves`` has one row for each ``server`` and ``served`` it can serve; everyone is
    served by someone.  No member of the result can be left out."""
    left, kept = serves, serves.select("server").limit(0)
    while not left.isEmpty():
        worth = left.groupBy("server").agg(F.count(F.lit(1)).alias("gain"))
        chosen = _winners(left, worth).transform(written)
        kept = kept.unionByName(chosen).transform(written)
        reached = left.join(chosen, "server", "left_semi").select("served").distinct()
        left = left.join(reached, "served", "left_anti").transform(written)
    own = serves.join(kept, "server", "left_semi").transform(written)
    while True:
        # Those that others serve too, everywhere; of any two that share one, only one goes.
        alone = own.groupBy("served").agg(F.count(F.lit(1)).alias("n"), F.min("server").alias("server")).where("n = 1")
        spare = own.join(alone.select("server").distinct(), "server", "left_anti")
        gone = _winners(spare, spare.select("server", F.lit(0).alias("gain")).distinct()).transform(written)
        if gone.isEmpty():
            return own.select("server").distinct()
        own = own.join(gone, "server", "left_anti").transform(written)

"""A training mix that draws on sources by weight.

Every source gets a quota of words.  Documents may belong to several sources,
so they are added up by the set of sources that hold them, and a min-cost flow
sends each set's words to the quotas.  Repeating words costs more each time, so
nothing is repeated while fresh words are left.  The flow says how many words
to take of each set; documents are then picked by a seeded hash, so that reruns
pick the same ones.

Only sums by set of sources and by hash range leave the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.common import read_table, stored
from roadstat.operators.joins import bounded_broadcast

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
# Hash ranges in which a set's words are added up before its cut is placed.
RANGE_BITS = 12
# Each pass fills what the last one left open, with smaller documents.
PASSES = 4


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[Hashable, int], words: float, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> dict[Hashable, float]:
    """Share ``words`` among sources by weight.

    Sources are taken by code point, null last, and weights repeat in order.
    No target passes ``max_repeats`` times its source; what is cut off is
    shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[Hashable, float] = {}
    while len(targets) < len(order):
        open_sources = [s for s in order if s not in targets]
        left, total = words - sum(targets.values()), sum(weight[s] for s in open_sources)
        share = {s: max(left, 0.0) * weight[s] / total for s in open_sources}
        full = {s: float(max_repeats * sizes[s]) for s in open_sources if share[s] > max_repeats * sizes[s]}
        targets |= full or share
    return targets


def route_words(sizes: dict[tuple, int], quotas: dict[Hashable, int], max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take of each set of sources: a flow of greatest volume and least cost.

    A set offers its words ``max_repeats`` times, the n-th time at cost n - 1,
    to each source that it names.  Cost arises only where words are offered, so the
    greatest flow at each price, added to that of the prices below, costs least.
    Sources that share no documents need no search.
    """
    shared = {source for members in sizes if len(members) > 1 for source in members}
    sent: dict[tuple, int] = {}
    overlapping: dict[tuple, int] = {}
    for members, size in sizes.items():
        if len(members) == 1 and members[0] not in shared:
            sent[members] = min(quotas.get(members[0], 0), max_repeats * size)
        elif members:
            overlapping[members] = size
    room = {("source", source): quotas.get(source, 0) for source in shared}
    holders: dict[Hashable, list[tuple]] = defaultdict(list)
    flow: dict[tuple, dict[Hashable, int]] = {members: dict.fromkeys(members, 0) for members in overlapping}
    for members in overlapping:
        for source in members:
            holders[source].append(members)
    for turn in range(1, max_repeats + 1):
        offered = {m: turn * size - sum(flow[m].values()) for m, size in overlapping.items()}
        while _widen_flow(offered, room, flow, holders):
            pass
    return {m: sent[m] if m in sent else sum(flow[m].values()) if m in flow else 0 for m in sizes}


def _widen_flow(offered: dict[tuple, int], room: dict, flow: dict[tuple, dict], holders: dict[Hashable, list[tuple]]) -> bool:
    """Send words along shortest ways from sets that have some to sources with room.

    A way may hand on words that another set sends to a source.  All sets and sources get
    their distance first; then every way that comes nearer with each step is used up.
    Returns whether there was any."""
    distance: dict = {m: 0 for m, words in offered.items() if words > 0}
    layer, reached = list(distance), False
    while layer and not reached:
        following = []
        for members in layer:
            for source in members:
                if ("source", source) not in distance:
                    distance["source", source] = distance[members] + 1
                    reached = reached or room["source", source] > 0
                    following.append(source)
        layer = []
        for source in following if not reached else ():
            for members in holders[source]:
                if members not in distance and flow[members][source] > 0:
                    distance[members] = distance["source", source] + 1
                    layer.append(members)
    if not reached:
        return False
    # What is still to be tried at each set and source.
    tries = {m: iter(m) for m in offered} | {("source", s): iter(own) for s, own in holders.items()}
    for start in [m for m, words in offered.items() if words > 0]:
        path = [start]
        while path and offered[start] > 0:
            at = path[-1]
            if at in room and room[at] > 0:
                steps = list(zip(path[::2], path[1::2]))
                handed = [flow[m][source[1]] for (_, source), m in zip(steps, path[2::2])]
                words = min(offered[start], room[at], *handed)
                for (members, source), other in zip(steps, [*path[2::2], None]):
                    flow[members][source[1]] += words
                    if other is not None:
                        flow[other][source[1]] -= words
                offered[start] -= words
                room[at] -= words
                path = [start]
                continue
            if at in room:
                onward = next((m for m in tries[at] if distance.get(m) == distance[at] + 1 and flow[m][at[1]] > 0), None)
            else:
                onward = next((("source", s) for s in tries[at] if distance.get(("source", s)) == distance[at] + 1), None)
            if onward is None:
                path.pop()
            else:
                path.append(onward)
    return True


@dataclass
class Mix:
    """What to take of each set of sources: every document ``turns`` times, and
    once more where one of the ``cuts`` holds: at most so many words and a hash
    up to so much.  ``left`` words are still open, or taken too many if negative."""

    source_words: dict[Hashable, int]
    targets: dict[Hashable, float]
    members: list[tuple]
    turns: list[int]
    left: list[int]
    cuts: list[list[tuple[int, int]]]

    def table(self, spark: SparkSession) -> DataFrame:
        """One row for each set of sources, with its number and rule."""
        rows = [(list(m), k, self.turns[k], self.left[k], self.cuts[k]) for k, m in enumerate(self.members)]
        return spark.createDataFrame(
            rows, "members array<string>, set_id int, turns int, left long, cuts array<struct<most:long,last:long>>"
        )

    def sources_table(self, spark: SparkSession) -> DataFrame:
        rows = [(s, self.source_words[s], float(t)) for s, t in self.targets.items()]
        return spark.createDataFrame(rows, "source string, source_size long, target double")


def _members(sources: Column) -> Column:
    return F.array_sort(F.array_distinct(sources))


def _pick(key: Column, seed: int) -> Column:
    """A seeded hash from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def _with_rule(rows: DataFrame, mix: Mix) -> DataFrame:
    """``rows`` (``members``, ``pick``, ``size``) with their set's row and ``more``:
    whether a document is taken once more than its whole set."""
    table = mix.table(rows.sparkSession).withColumnRenamed("members", "_set")
    more = F.exists("cuts", lambda c: (F.col("size") <= c["most"]) & (F.col("pick") <= c["last"]))
    return rows.join(bounded_broadcast(table), rows["members"].eqNullSafe(table["_set"])).drop("_set").withColumn("more", more)


def _next_cuts(rows: DataFrame) -> list[tuple[int, int, int]]:
    """For each set with open words, how far its documents fit that are not
    taken yet and are no larger: set, last hash, and their words."""
    fits = rows.where("not more and size > 0 and size <= left").withColumn("range", F.shiftright("pick", 63 - RANGE_BITS))
    ordered = Window.partitionBy("set_id").orderBy("range")
    ranges = fits.groupBy("set_id", "left", "range").agg(F.sum("size").alias("words")).select(
        "set_id", "left", "range", (F.sum("words").over(ordered) - F.col("words")).alias("before"),
        F.sum("words").over(ordered).alias("upto"), F.lead("range").over(ordered).isNull().alias("is_last"),
    )
    # The range in which the open words run out, or the last one where all fits.
    edge = ranges.where("before <= left and (upto > left or is_last)").select("set_id", "range", "before")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("set_id").orderBy("pick"))
    inside = fits.join(F.broadcast(edge), ["set_id", "range"]).withColumn("upto", upto)
    cuts = inside.groupBy("set_id", "range", "before").agg(
        F.max(F.when(F.col("upto") <= F.col("left"), F.struct("pick", "upto"))).alias("cut")
    )
    before_range = F.struct((F.shiftleft("range", 63 - RANGE_BITS) - 1).alias("pick"), F.col("before").alias("upto"))
    return [(r[0], r[1][0], r[1][1]) for r in cuts.select("set_id", F.coalesce("cut", before_range)).collect()]


def plan_mix(docs: DataFrame, sources: Column, size: Column, key: Column, weights: Sequence[float] = WEIGHTS,
             share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> Mix:
    """Decide how often each document is taken.

    ``sources`` is an array with the sources of a document (null is a source
    like any other), ``size`` its words and ``key`` what tells it from others.
    The mix holds ``share`` times the words of all documents.  Documents that
    agree in key and sources are taken equally often.
    """
    rows = stored(docs.select(_members(sources).alias("members"), _pick(key, seed).alias("pick"), size.alias("size")))
    sums = rows.groupBy("members").agg(F.sum("size").alias("size")).orderBy("members").collect()
    sizes = {tuple(r["members"]): r["size"] for r in sums}
    by_source: dict[Hashable, int] = defaultdict(int)
    for members, words in sizes.items():
        for source in members:
            by_source[source] += words
    targets = source_targets(dict(by_source), share * sum(sizes.values()), weights, max_repeats)
    routed = route_words(sizes, {s: round(t) for s, t in targets.items()}, max_repeats)
    turns = [routed[m] // words if words else 0 for m, words in sizes.items()]
    left = [routed[m] - t * words for t, (m, words) in zip(turns, sizes.items())]
    mix = Mix(dict(by_source), targets, list(sizes), turns, left, [[] for _ in sizes])
    for _ in range(PASSES):
        for set_id, last, words in _next_cuts(_with_rule(rows, mix)):
            mix.cuts[set_id].append((mix.left[set_id], last))
            mix.left[set_id] -= words
    # Now no document fits; one more may still come closer than none.
    for set_id, least in _with_rule(rows, mix).where("not more and size > 0 and size < 2 * left").groupBy("set_id").agg(
        F.min(F.struct("size", "pick"))
    ).collect():
        mix.cuts[set_id].append((least["size"], least["pick"]))
        mix.left[set_id] -= least["size"]
    return mix


def with_repeats(docs: DataFrame, mix: Mix, sources: Column, size: Column, key: Column, seed: int = SEED) -> DataFrame:
    """``docs`` with ``repeats``: how often the mix takes each, from 0."""
    kept = [c for c in docs.columns if c != "repeats"]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), _members(sources).alias("members"),
                       _pick(key, seed).alias("pick"), size.alias("size"))
    repeats = F.col("turns") + F.col("more").cast("int")
    return _with_rule(rows, mix).select(*[F.col(f"row.`{c}`") for c in kept], repeats.alias("repeats"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix of their sources takes them.

    Null texts and texts without words have no size, and follow their source's
    whole turns.  An empty table gives an empty mix.
    """
    how = {"sources": F.array(docs["source"]), "size": word_count(docs["text"]), "key": docs["doc_id"]}
    taken = with_repeats(docs, plan_mix(docs, **how), **how)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    return taken.select("*", copies.alias("_copy")).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a training mix takes of every document."""
    docs = read_table(spark, source_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")))
    how = {"sources": F.array(sized["source"]), "size": sized["size"], "key": sized["doc_id"]}
    mix = plan_mix(sized, **how)
    targets = mix.sources_table(spark).withColumnRenamed("source", "_source")
    taken = with_repeats(sized, mix, **how)
    return taken.join(F.broadcast(targets), taken["source"].eqNullSafe(targets["_source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )

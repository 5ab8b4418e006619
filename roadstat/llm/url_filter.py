"""Allow or block pages by their URL: rules first, then a learned classifier.

A rule names a host and the beginning of a path, and holds for subdomains too.
URLs that a rule decides are the labelled examples for the rest: gradient-boosted
trees learn from lexical features such as length, depth, digits, entropy,
parameters, and how often other URLs with the same suffix of the host or the same
first part of the path are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.common import read_table, stored
from roadstat.operators.joins import bounded_broadcast

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
# Rule-labelled URLs that the trees learn from, at most.
SAMPLE_URLS = 20_000
TREES, DEPTH, SEED = 15, 4, 17
# While the trees learn, a URL's suffix and path part are judged by the URLs of other
# folds only: by itself, a URL with a part of its own would just tell its own label.
FOLDS = 5
FEATURES = (
    "length", "host_length", "host_labels", "depth", "path_length", "longest_part", "digit_share", "hyphens",
    "parameters", "has_fragment", "is_secure", "entropy", "suffix_urls", "suffix_blocked",
    "part_urls", "part_blocked",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return (
        F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
        F.coalesce(path, F.lit("")),
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _lexical(url: str, host: str, path: str) -> dict[str, Column]:
    text, characters = F.coalesce(F.col(url), F.lit("")), F.split(F.coalesce(F.col(url), F.lit("")), "")
    length = F.greatest(F.length(text), F.lit(1))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    shares = F.transform(
        F.array_distinct(characters), lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / length
    )
    entropy = F.aggregate(shares, F.lit(0.0), lambda sum_, p: F.when(p > 0, sum_ - p * F.log2(p)).otherwise(sum_))
    return {
        "length": F.length(text), "host_length": F.length(host), "host_labels": F.size(F.split(F.col(host), r"\.")),
        "depth": F.size(F.split(F.col(path), "/")), "path_length": F.length(path),
        "longest_part": F.array_max(F.transform(F.split(F.col(path), "/"), F.length)),
        "digit_share": count("[0-9]") / length, "hyphens": count("-"), "parameters": count("[?&][^=&#]+="),
        "has_fragment": text.contains("#"), "is_secure": F.lower(text).startswith("https:"), "entropy": entropy,
    }


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_column: str = "url",
               sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``verdict`` is the rule's, else the trees'; ``block_score`` is the trees'
    chance of a block for every URL.  Null URLs count as empty.  Where all
    labelled URLs agree, the trees' verdict is theirs, and without any it is
    allow.  Repeated rows stay repeated; columns named like the new ones are
    replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    host, path = split_url(F.col("_url"))
    parsed = pages.select(
        F.struct(*[pages[c] for c in kept]).alias("page"), pages[url_column].alias("_url")
    ).withColumns({"host": host, "path": path})
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({
        "rule": rule, "ruled": ruled, "suffix": F.regexp_extract("host", r"[^.]*$", 0),
        "part": F.regexp_extract("path", "^/([^/]*)", 1),
    })
    urls = parsed.select("_url", "host", "path", "ruled", "suffix", "part").where("ruled is not null").distinct().withColumns({
        "label": (F.col("ruled") == BLOCK).cast("double"), "fold": F.pmod(F.xxhash64("_url"), F.lit(FOLDS)),
    })
    sample = stored(urls.orderBy(F.xxhash64("_url"), "_url").limit(sample_urls))
    known = sample.agg(F.count_distinct("label")).first()[0]
    # Every labelled URL counts here, once; only the trees learn from a sample.
    counts = [F.sum("urls").alias("urls"), F.sum("blocks").alias("blocks")]
    folds = {
        name: stored(urls.groupBy(name, "fold").agg(F.count(F.lit(1)).alias("urls"), F.sum("label").alias("blocks")))
        for name in ("suffix", "part")
    }
    blocked = folds["suffix"].agg(F.sum("blocks") / F.sum("urls")).first()[0]
    seen = {name: bounded_broadcast(own.groupBy(name).agg(*counts)) for name, own in folds.items()}

    def others(name: str) -> DataFrame:
        """What the other folds say about each value, by fold."""
        every = seen[name].select(name, F.col("urls").alias("all_urls"), F.col("blocks").alias("all_blocks"))
        left = folds[name].join(every, name)
        return bounded_broadcast(left.select(
            name, "fold", (F.col("all_urls") - F.col("urls")).alias("urls"), (F.col("all_blocks") - F.col("blocks")).alias("blocks")
        ))

    def described(frame: DataFrame, known_by: dict[str, DataFrame]) -> DataFrame:
        for name, counts in known_by.items():
            frame = frame.join(counts, [c for c in (name, "fold") if c in counts.columns], "left").withColumns({
                f"{name}_urls": F.coalesce("urls", F.lit(0)),
                f"{name}_blocked": F.when(F.col("urls") > 0, F.col("blocks") / F.col("urls")).otherwise(blocked or 0.0),
            }).drop("urls", "blocks")
        return frame.withColumns(_lexical("_url", "host", "path")).withColumns({f: F.col(f).cast("double") for f in FEATURES})

    if known == 2:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED, labelCol="label", featuresCol="features")
        model = trees.fit(stored(assembler.transform(described(sample, {n: others(n) for n in folds})).select("features", "label")))
        judged = model.transform(assembler.transform(described(parsed, seen)))
        judged = judged.withColumn("block_score", vector_to_array("probability")[1])
    else:
        judged = parsed.withColumn("block_score", F.lit(blocked or 0.0))
    learned = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(
        *[F.col(f"page.`{c}`") for c in kept], "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_score"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL may enter the corpus, and the rule that says so."""
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url")).drop("url")

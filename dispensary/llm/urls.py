"""URL filtering by rules and, where none fits, by boosted trees on the URL's look.

Rules say which hosts and paths to allow or block.  The URLs they decide are
labels for the others: gradient-boosted trees learn from their length, depth,
digits, entropy, parameters and host suffix what a blocked URL looks like.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.session import checkpoint_root, scratch_folder

ALLOW, BLOCK = "allow", "block"
TRAINING_URLS = 20_000
FOLDS = 4
FEATURES = ["n_chars", "depth", "digits", "entropy", "parameters", "hyphens", "host_labels", "suffix_blocked"]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule, written as host and path, that fits a URL; null if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of a text, from how often each of its characters occurs."""
    size = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (size - F.length(F.replace(text, c))) / size)
    return F.when(size > 0, F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda s, p: s - p * F.log2(p))).otherwise(0.0)


def fold(url: Column) -> Column:
    """Which of ``FOLDS`` parts of the labelled URLs one is in."""
    return F.pmod(F.xxhash64(url, F.lit(1)), F.lit(FOLDS)).cast("int")


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls``, which has ``url``, ``host``, ``path`` and ``label``, with the lexical features and the suffix statistics.

    How often a suffix is blocked is counted for a labelled row over the other
    folds, as its own label would give the answer away; with few labels it is
    close to how often URLs are blocked in all.
    """
    def others(count: str) -> Column:
        """The sum over all folds, or for a labelled row over those that it isn't in."""
        own = F.when(F.col("label").isNotNull(), F.get(count, fold(F.col("url")))).otherwise(0.0)
        return F.aggregate(count, F.lit(0.0), lambda total, n: total + n) - own

    url = F.coalesce("url", F.lit(""))
    suffix = F.substring_index("host", ".", -1)
    return (urls.join(suffixes, suffix == F.col("suffix"), "left").drop("suffix")
            .withColumns({
                "suffix_blocked": (others("blocked") + 2 * F.col("usual")) / (others("labels") + 2),
                "n_chars": F.length(url).cast("double"),
                "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
                "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
                "entropy": _entropy(url),
                "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
                "hyphens": F.regexp_count("host", F.lit("[-_]")).cast("double"),
                "host_labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
            }))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id: str = "page_id", url: str = "url",
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """``id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` for every row of ``pages``.

    ``rules`` pairs a host with path, such as ``net/`` or ``example.org/es/``,
    with ``allow`` or ``block``.  A null URL or one without ``://`` has an empty
    host and path.  Where no rule fits, trees decide that were trained on at
    most ``training_urls`` URLs with a rule, chosen by a hash.  Where they tell
    held-out ones no better than the more frequent verdict does, that is taken;
    if all are of one kind, so is the verdict, and without any it is ``allow``.  How
    often a host suffix is blocked is counted over all rows.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    parts = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"))
    marked = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = F.col("rule").isin([rule for rule, verdict in rules if verdict == BLOCK])
    by_rule = F.when(blocking, BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    labelled = marked.withColumn("label", blocking.cast("double"))  # null without a rule
    sample = (labelled.where(F.col("label").isNotNull())
              .orderBy(F.xxhash64("id", "url"), "id").limit(training_urls).checkpoint())
    blocked = sample.agg(F.avg("label")).first()[0]
    if blocked in (None, 0.0, 1.0):
        other = F.lit(BLOCK if blocked else ALLOW)
        return marked.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce(by_rule, other).alias("verdict"))
    def by_fold(total: Callable[[Column], Column], name: str) -> Column:
        own = [total(F.when(fold(F.col("url")) == n, F.col("label"))).cast("double") for n in range(FOLDS)]
        return F.array(*[F.coalesce(n, F.lit(0.0)) for n in own]).alias(name)

    # Read back from files, whose size tells the planner how to join them.
    counted = scratch_folder(spark, "suffixes")
    (labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
     .agg(by_fold(F.sum, "blocked"), by_fold(F.count, "labels"))
     .write.parquet(counted))
    suffixes = spark.read.parquet(counted).withColumn("usual", F.lit(blocked))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = assembler.transform(with_features(sample, suffixes)).select(
        "label", "features", (fold(F.col("url")) == 0).alias("held_out")).checkpoint()
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=0)
    by_look = F.lit(BLOCK if blocked > 0.5 else ALLOW)
    judged = labelled
    if _beat_usual_verdict(trees, examples, float(blocked > 0.5)):
        judged = trees.fit(examples).transform(assembler.transform(with_features(labelled, suffixes)))
        by_look = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return judged.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce(by_rule, by_look).alias("verdict"))


def _beat_usual_verdict(trees: GBTClassifier, examples: DataFrame, usual: float) -> bool:
    """Whether trees fitted to the other examples tell the held-out ones better than always saying ``usual``."""
    learned, held_out = examples.where("not held_out"), examples.where("held_out")
    if learned.select("label").distinct().count() < 2 or held_out.isEmpty():
        return True
    by_trees, by_usual = trees.fit(learned).transform(held_out).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg((F.col("label") == usual).cast("double"))).first()
    return by_trees > by_usual

"""Allows or blocks web addresses by rules, and by gradient-boosted trees where no rule fits.

A rule such as ``example.org/news/`` fits its host and all subdomains if the path of the address starts
with ``/news/``; the longest rule that fits wins.  The trees learn from the addresses that rules fit.
They see length, depth, the share of digits, the entropy of the characters, the number of parameters, and
statistics of the last two parts of the host and of the first folder: how common they are, and how
often rules block them.

Each kind of statistic has ``SLOTS`` slots, chosen by hash, so its table is small enough to broadcast
whatever the table holds.  Frequencies cover all addresses.  The trees learn from at most ``sample`` addresses
of each verdict, taken from one half of those that rules fit; the shares of blocked addresses come from the
other half, so that no address tells the trees its own verdict.

A null address has an empty host and path, like one without ``://``.  Repeated rows are judged alike.  If all
labelled addresses have one verdict, that is the verdict of the others too; without any it is ``allow``.
An empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

SLOTS = 4096
SAMPLE = 10_000
#: A slot's share of blocked addresses counts as if so many more, half of them blocked, had been seen.
DOUBT = 10
LEXICAL = ("length", "depth", "digits", "entropy", "parameters")
STATISTICS = ("host_end", "folder")
_ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for an address without ``://``; only A-Z are put in lower case, and only in the host."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(url, _ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host/path) that fits, or null."""

    def fits(rule: str) -> Column:
        site, slash, folder = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + folder)

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with figures of each address and the slots of its host and folder."""
    n = F.greatest(F.char_length("url"), F.lit(1)).cast("double")
    counts = F.transform(F.array_distinct(F.split("url", "")), lambda c: (F.char_length("url") - F.char_length(F.replace(F.col("url"), c, F.lit("")))).cast("double"))
    spread = F.aggregate(counts, F.lit(0.0), lambda total, k: total + F.when(k > 0, k * F.log2(k)).otherwise(0.0))
    values = {"host_end": F.substring_index("host", ".", -2), "folder": F.get(F.split("path", "/", 3), F.lit(1))}
    return urls.withColumns(
        {
            "length": n,
            "depth": F.size(F.split("path", "/")).cast("double"),
            "digits": F.char_length(F.regexp_replace("url", "[^0-9]+", "")) / n,
            "entropy": F.log2(n) - spread / n,
            "parameters": F.char_length(F.regexp_replace("url", "[^=]+", "")).cast("double"),
            **{f"{name}_slot": F.pmod(F.xxhash64(F.coalesce(value, F.lit(""))), F.lit(SLOTS)) for name, value in values.items()},
        }
    )


def _slot_statistics(urls: DataFrame) -> dict[str, DataFrame]:
    """For each kind of statistic: slot, how common it is, and its share of blocked addresses.  At most ``SLOTS`` rows."""
    found = {}
    for name in STATISTICS:
        counts = urls.groupBy(f"{name}_slot").agg(F.count("*").alias("n"), F.count(F.when(F.col("teaches"), 1)).alias("judged"), F.count(F.when(F.col("teaches") & F.col("blocked"), 1)).alias("bad"))
        common, share = F.log("n").alias(f"{name}_common"), ((F.col("bad") + DOUBT / 2) / (F.col("judged") + DOUBT)).alias(f"{name}_blocked")
        found[name] = stored(counts.select(f"{name}_slot", common, share), f"{name}-statistics")
    return found


def url_classifier(urls: DataFrame, sample: int = SAMPLE, seed: int = 1) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``urls`` (url, host, path, blocked), where ``blocked`` is null for unlabelled addresses.

    The function returned adds the boolean column ``likely_blocked`` to a table with url, host and path.
    """
    half = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(2)) == 0
    known = _lexical(urls).withColumn("teaches", F.col("blocked").isNotNull() & half)
    statistics = _slot_statistics(known)
    names = [*LEXICAL, *(f"{name}_{figure}" for name in STATISTICS for figure in ("common", "blocked"))]

    def described(frame: DataFrame) -> DataFrame:
        for name, table in statistics.items():
            frame = frame.join(F.broadcast(table), f"{name}_slot", "left")
        return frame.na.fill(0.0, [f"{name}_common" for name in STATISTICS]).na.fill(0.5, [f"{name}_blocked" for name in STATISTICS])

    pupils = known.where(~F.col("teaches") & F.col("blocked").isNotNull()).withColumn("order", F.xxhash64("url", F.lit(seed + 1)))
    chosen = [pupils.where(F.col("blocked") == verdict).orderBy("order", "url").limit(sample) for verdict in (True, False)]
    lessons = stored(described(chosen[0].unionByName(chosen[1])).select(*names, F.col("blocked").cast("double").alias("label")).coalesce(1), "url-lessons")
    least, most = lessons.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return lambda frame: frame.withColumn("likely_blocked", F.lit(bool(most)))
    trees = GBTClassifier(labelCol="label", featuresCol="figures", predictionCol="guess", maxIter=20, maxDepth=5, stepSize=0.3, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="figures"), trees]).fit(lessons)

    def classify(frame: DataFrame) -> DataFrame:
        return model.transform(described(_lexical(frame))).select(*frame.columns, (F.col("guess") == 1).alias("likely_blocked"))

    return classify


def judge_urls(pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str], id_col: str = "page_id", url_col: str = "url", sample: int = SAMPLE) -> DataFrame:
    """One row for each row of ``pages``.  Output: id, host, path, rule (null where none fits) and verdict (allow or block).

    ``allowed`` and ``blocked`` are lists written by people; each rule is compared with each address.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    urls = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allowed, *blocked]))
    urls = urls.withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(*blocked)))
    judged = url_classifier(urls.select("url", "host", "path", "blocked"), sample)(urls)
    return judged.select("id", "host", "path", "rule", F.when(F.coalesce("blocked", "likely_blocked"), "block").otherwise("allow").alias("verdict"))

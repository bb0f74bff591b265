"""URL filtering: host and path rules first, then a model of their characters.

The model is a logistic regression over hashed character trigrams and 4-grams of host
and path, fitted on a small table of labelled URLs.  Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of sites to block and of sites to keep; each stands for two labelled URLs.
BLOCKED_WORDS = """casino poker bets betting slots jackpot lottery gamble pills pharmacy viagra cheap-meds adult porn
xxx escort sex-cams nude spam spam-links link-farm seo-farm ads adserver ad-track tracker clickbait popup warez torrent
cracked keygen replica-watches payday-loans quick-cash crypto-doubler miracle-diet free-prizes win-big""".split()
KEPT_WORDS = """news journal daily times library museum university school research science history physics biology
medicine health garden recipes kitchen travel weather city council government parliament court police forum community
wiki encyclopedia books poetry music theatre cinema football cycling chess photo software docs python linux maps
archive letters nature ocean mountain forest railway aviation energy farming economy law language translation""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z in lower case) and path; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    path = F.substr(rest, F.length(host) + 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host suffix with path prefix) that fits, else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def grams(host: Column, path: Column) -> Column:
    """Character trigrams and 4-grams of host and path, marked by where they stand.

    Numbers in paths count as one sign.  Of the host only the top-level label is left out: which of the
    others carry no information is for the regression to learn.
    """
    def cut(text: Column, mark: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))

    names = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]+$", ""), F.lit("."))
    folders = F.regexp_replace(F.lower(path), r"\d+", "0")
    return F.concat(cut(names, "h", 3), cut(names, "h", 4), cut(folders, "p", 3), cut(folders, "p", 4))


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = []
    for words, label in ((BLOCKED_WORDS, 1.0), (KEPT_WORDS, 0.0)):
        for i, word in enumerate(words):
            rows += [(f"https://{word}.example.{('com', 'net', 'org')[i % 3]}/en/{i}", label),
                     (f"http://www.{word}-{('site', 'online', 'hub')[i % 3]}.example.org/{('de', 'fr', 'es')[i % 3]}/{i}.html", label)]
    return spark.createDataFrame(rows, "url string, label double")


class UrlFilter:
    """``blocked_score`` of a URL, fitted on ``url, label`` (1: block)."""

    def __init__(self, labelled: DataFrame, features: int = 1 << 14, regularisation: float = 0.002):
        self.hashing = HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features")
        rows = self.hashing.transform(labelled.select("label", grams(*url_parts(F.col("url"))).alias("_grams")))
        self.model = LogisticRegression(featuresCol="_features", regParam=regularisation, maxIter=50,
                                        rawPredictionCol="_raw", probabilityCol="_probability",
                                        predictionCol="_prediction").fit(rows)

    def score(self, urls: DataFrame) -> DataFrame:
        """Adds ``blocked_score`` (0 to 1) to rows with ``host`` and ``path``."""
        rows = self.hashing.transform(urls.withColumn("_grams", grams(F.col("host"), F.col("path"))))
        scored = self.model.transform(rows)
        return scored.select(*urls.columns, vector_to_array("_probability")[1].alias("blocked_score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None,
               block_above: float = 0.8) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_score`` for every row of ``pages``.

    ``verdict`` is that of the longest fitting rule; without one, the model blocks URLs whose
    score exceeds ``block_above``.  A null URL has empty parts and is judged by the model like any
    other.  Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = UrlFilter(labelled if labelled is not None else labelled_urls(pages.sparkSession)).score(parts)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    by_model = F.when(F.col("blocked_score") > block_above, "block").otherwise("allow")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    ruled = scored.withColumn("rule", rule)
    verdict = F.coalesce(F.try_element_at(verdicts, F.col("rule")), by_model) if rules else by_model
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_score")

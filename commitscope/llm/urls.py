"""Page addresses allowed or blocked by rules, and by a classifier where no rule fits.

A rule names a host and a path.  It fits addresses on that host and its subdomains whose
path starts with the rule's path; of the rules that fit, the longest decides.  For all
other addresses a logistic regression on hashed character n-grams of host and path
decides, trained from a small table of labelled addresses, such as those that rules decide.

An address without ``://`` and a null address have an empty host and path; no rule fits
them, and the classifier sees no n-grams.  Without labelled addresses of both kinds there is
no classifier, and what no rule blocks is allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from commitscope.llm.samples import even_sample
from commitscope.llm.storage import stored

GRAM = 4
FEATURES = 2**16
ITERATIONS = 40
PENALTY = 1e-3
#: Addresses of each kind that a classifier is trained from.
LABELLED = 4000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``verdict`` and ``rule``; null where none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))
        found = F.when(fits, named).otherwise(found)
    return found


def _grams(text: Column, mark: str) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(framed) - GRAM + 1))
    return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(framed, at, F.lit(GRAM))))


def _with_features(rows: DataFrame, url: Column) -> DataFrame:
    grams = F.concat(_grams(host_of(url), "h"), _grams(path_of(url), "p"))
    hashed = HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=FEATURES, binary=True)
    return hashed.transform(rows.withColumn("url_grams", grams)).drop("url_grams")


def decided_addresses(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``url, block``: different addresses that a rule decides, about ``LABELLED`` of each kind at most."""
    url = F.col("url")
    verdict = deciding_rule(host_of(url), path_of(url), rules)["verdict"]
    rows = pages.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    rows = stored(rows.select("url", (verdict == "block").cast("int").alias("block")).where("block is not null"), "decided-addresses")
    return even_sample(rows, "block", LABELLED, "url").select("url", "block")


def train_classifier(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit on a small ``labelled(url, block)`` table; ``block`` is 0 or 1, and each class weighs the same.

    None unless both classes are there.
    """
    share = labelled.agg(F.avg(F.col("block").cast("double"))).first()[0]
    if share is None or share in (0, 1):
        return None
    weight = F.when(F.col("block") == 1, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1 - share)))
    rows = _with_features(labelled.select("url", F.col("block").cast("double").alias("block"), weight.alias("weight")), F.col("url"))
    return LogisticRegression(
        featuresCol="url_features", labelCol="block", weightCol="weight", maxIter=ITERATIONS, regParam=PENALTY,
        predictionCol="url_block", probabilityCol="url_probability", rawPredictionCol="url_raw",
    ).fit(rows)


def judged(pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel | None, url_col: str = "url") -> DataFrame:
    """``pages`` as column ``page``, with ``host``, ``path``, ``rule`` and ``verdict``."""
    rows = pages.select(F.struct("*").alias("page"))
    url = F.col(f"page.`{url_col}`")
    rows = rows.withColumn("host", host_of(url)).withColumn("path", path_of(url))
    rows = rows.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules))
    rows = model.transform(_with_features(rows, url)) if model else rows.withColumn("url_block", F.lit(0.0))
    guess = F.when(F.col("url_block") == 1, "block").otherwise("allow")
    return rows.select("page", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", guess).alias("verdict"))


#: Rules of the page report: language sections of some sites.
PAGE_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on each address of ``pages``, by rules and by a classifier that learns from them."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    model = train_classifier(decided_addresses(pages, PAGE_RULES))
    return judged(pages, PAGE_RULES, model).select("page.page_id", "host", "path", "rule", "verdict")

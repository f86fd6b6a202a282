"""Allow or block web pages by url.

Rules for hosts and paths decide first. For all other urls a logistic regression on hashed character
n-grams of host and path decides; it learns from a small table of labelled urls, by default a sample of
those that the rules decide.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import bounded_sample, read

#: Verdict and rule; a rule is a host, which covers its subdomains, and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Labelled urls to learn from, at most about so many.
TRAINING_URLS = 20_000
SIZES = (3, 4)
BUCKETS = 1 << 15
SEED = 42


def host_and_path(df: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path`` of ``url``, in place of columns of these names.

    The host follows the first ``://``; the path lasts up to a query or fragment. Both are empty for a
    missing url and one without ``://``.
    """
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    lower = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return df.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def first_rule(rules=RULES) -> Column:
    """Verdict and rule of the longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(column: str) -> Column:
    """Character n-grams of a column, marked with its name; ends of the text count as characters."""
    chars = F.concat(F.array(F.lit("^")), F.split(column, ""), F.array(F.lit("$")))

    def of(size: int) -> Column:
        starts = F.when(F.size(chars) >= size, F.sequence(F.lit(0), F.size(chars) - size))
        gram = lambda i: F.concat(F.lit(f"{column} "), *(F.get(chars, i + k) for k in range(size)))
        return F.coalesce(F.transform(starts, gram), F.array().cast("array<string>"))

    return F.concat(*map(of, SIZES))


class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path."""

    def __init__(self, labelled: DataFrame, most_rows: int = TRAINING_URLS) -> None:
        """``labelled``: ``host``, ``path`` and ``blocked`` (0 or 1); at most about ``most_rows`` are used."""
        self.hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
        known = labelled.where("blocked is not null").withColumn("_key", F.concat("host", "path"))
        sample = bounded_sample(known, "_key", most_rows, SEED)
        sample = self._features(sample).select("_features", F.col("blocked").cast("double").alias("label")).cache()
        classes = {row.label for row in sample.select("label").distinct().collect()}
        self.only = classes.pop() if len(classes) == 1 else None if classes else 0.0
        if self.only is None:
            learner = LogisticRegression(featuresCol="_features", regParam=1e-3, maxIter=30, probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_blocked")
            self.model = learner.fit(sample)
        sample.unpersist()

    def _features(self, df: DataFrame) -> DataFrame:
        return self.hashing.transform(df.withColumn("_grams", F.concat(_grams("host"), _grams("path")))).drop("_grams")

    def blocked(self, df: DataFrame) -> DataFrame:
        """Adds ``_blocked``, 1.0 for urls to block. With one class of labels, or none, that class or 0.0."""
        if self.only is not None:
            return df.withColumn("_blocked", F.lit(self.only))
        return self.model.transform(self._features(df)).drop("_features", "_raw", "_p")


def judge_urls(df: DataFrame, rules=RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` for every row's ``url``.

    Returns the columns of ``df`` without those of the same names, then these. ``labelled`` has ``url``
    and ``blocked``; without it the classifier learns from urls that the rules decide. Rows that repeat
    stay, and an empty table gives an empty result.
    """
    pages = host_and_path(df.drop("rule", "verdict")).withColumn("_rule", first_rule(rules))
    decided = pages.where("_rule is not null").select("host", "path", (F.col("_rule.verdict") == "block").cast("int").alias("blocked"))
    classifier = UrlClassifier(decided if labelled is None else host_and_path(labelled))
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return classifier.blocked(pages).withColumns(
        {"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", learned)}
    ).drop("_rule", "_blocked")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``judge_urls`` of the pages table."""
    return judge_urls(read(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")

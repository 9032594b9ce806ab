"""URL filtering with pattern rules, indexed by their rarest literal token.

A rule such as ``example.org/es/`` fits its host, all subdomains of it, and
paths that start with its path; ``*`` in the path stands for anything.  The
longest rule that fits decides.  Every URL that fits a rule contains the rule's
whole words, so each rule is filed under the one that is rarest among the URLs.
A URL looks up its own words and runs the regular expressions of only the rules
found there.  Rules without a whole word are filed under the empty one, which
every URL looks up.

Results for odd input: a null URL, or one without ``://``, has an empty host
and path, and fits no rule.  Equal URLs get equal verdicts, and repeated rows
stay.  Rules with a null pattern are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import materialize

# (pattern, verdict); a longer pattern overrides a shorter one.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
DEFAULT_VERDICT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows ``://``, up to the path, query or fragment, in lower case; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(host: Column, path: Column) -> Column:
    """Host labels, and path segments between slashes, marked by where they come from."""
    return F.concat(F.transform(F.split(host, r"\."), lambda w: F.concat(F.lit("."), w)),
                    F.transform(F.split(path, "/"), lambda w: F.concat(F.lit("/"), w)))


def indexed_rules(rules: DataFrame, word_counts: DataFrame) -> DataFrame:
    """(word, rule, verdict, regex) with each rule under its rarest whole word.

    ``rules`` has pattern and verdict, ``word_counts`` word and count.
    """
    rules = rules.where(F.col("pattern").isNotNull()).groupBy("pattern").agg(F.min("verdict").alias("verdict"))
    rule_host = F.translate(F.substring_index("pattern", "/", 1), _UPPER, _LOWER)
    rule_path = F.expr("substring(pattern, length(substring_index(pattern, '/', 1)) + 1)")
    # The last segment may go on in the URL, and one with a star may be anything.
    segments = F.split(rule_path, "/")
    whole = F.concat(F.transform(F.split(rule_host, r"\."), lambda w: F.concat(F.lit("."), w)),
                     F.transform(F.filter(F.slice(segments, 2, F.greatest(F.size(segments) - 2, F.lit(0))),
                                          lambda w: ~w.contains("*")), lambda w: F.concat(F.lit("/"), w)))
    quoted = F.regexp_replace(F.regexp_replace(rule_path, r"([^A-Za-z0-9/*])", r"\\$1"), r"\*", ".*")
    regex = F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), F.regexp_replace(rule_host, r"([^A-Za-z0-9])", r"\\$1"), quoted)
    filed = (rules.select("pattern", "verdict", regex.alias("regex"),
                          F.explode(F.concat(F.filter(whole, lambda w: F.length(w) > 1), F.array(F.lit("")))).alias("word"))
             .join(word_counts, "word", "left"))
    # The empty word counts as the most frequent, since every URL has it.
    rarity = F.struct(F.when(F.col("word") == "", 1 << 62).otherwise(F.coalesce("count", F.lit(0))), "word")
    return (filed.groupBy("pattern", "verdict", "regex").agg(F.min_by("word", rarity).alias("word"))
            .withColumnRenamed("pattern", "rule"))


def judged(pages: DataFrame, rules: DataFrame, *, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict.

    Each address is judged once, however many rows share it.  Word counts cover
    all addresses.  Spark broadcasts the rules only if their written size is
    below its broadcast threshold.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    addresses = pages.select("host", "path").distinct()
    words = addresses.withColumn("word", F.explode(F.array_distinct(F.concat(
        _words(F.col("host"), F.col("path")), F.array(F.lit(""))))))
    known = materialize(indexed_rules(rules, words.groupBy("word").count()))
    fits = words.join(known, "word").where(F.rlike(F.concat("host", "path"), F.col("regex")))
    order = F.struct(F.length("rule"), "rule")
    best = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    return (pages.join(best, ["host", "path"], "left")
            .withColumn("rule", F.col("best.rule"))
            .withColumn("verdict", F.coalesce("best.verdict", F.lit(default))).drop("best"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL, with the rule that decided."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "pattern string, verdict string")
    return judged(pages, rules).select("page_id", "host", "path", "rule", "verdict")

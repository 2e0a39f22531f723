"""URL filtering: rules for hosts and paths, and a character language model for all other URLs.

Two variable-order Markov models, one of accepted and one of rejected URLs, predict each character
from up to four before it; a longer context that is rare leans on the shorter one. The mean over the
characters of the difference of their log-likelihoods tells which kind a URL resembles. The limit is
set so that nearly all accepted URLs would stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwave.sources.tables import read_table
from callwave.workspace import saved

ORDER = 5
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in small letters) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The text of the longest rule that fits, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _with_grams(urls: DataFrame) -> DataFrame:
    """A row for each character of ``url``, with the characters before it."""
    padded = f"concat('{' ' * (ORDER - 1)}', url)"
    return urls.where("length(url) > 0").withColumn("gram", F.expr(f"explode(transform(sequence(1, length(url)), i -> substr({padded}, i, {ORDER})))"))


def character_models(urls: DataFrame, weight: float = 2.0) -> DataFrame:
    """``gram`` and ``ratio``: the log-likelihood ratio of its last character after the others.

    ``urls`` has the columns url, n and verdict; a null verdict teaches nothing, but its characters
    get a ratio too. The estimate for each context length counts ``weight`` times in the next one.
    """
    counts = saved(_with_grams(urls).groupBy("gram").agg(
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in (ALLOW, BLOCK)]
    ))
    sums = [F.sum(v).alias(v) for v in (ALLOW, BLOCK)]
    model = None
    for k in range(1, ORDER + 1):
        seen = counts.groupBy(F.expr(f"right(gram, {k})").alias("gram")).agg(*sums).withColumn("context", F.expr(f"left(gram, {k - 1})"))
        totals = seen.groupBy("context").agg(*[F.sum(v).alias(f"{v}_all") for v in (ALLOW, BLOCK)])
        seen = seen.join(totals, "context").withColumn("shorter", F.expr(f"right(gram, {k - 1})"))
        if model is not None:
            seen = seen.join(model, "shorter")
        before = {v: F.col(f"{v}_p") if model is not None else F.lit(1 / 256) for v in (ALLOW, BLOCK)}
        chance = {v: (F.col(v) + weight * before[v]) / (F.col(f"{v}_all") + weight) for v in (ALLOW, BLOCK)}
        model = seen.select(F.col("gram").alias("shorter"), *[p.alias(f"{v}_p") for v, p in chance.items()])
    return model.select(F.col("shorter").alias("gram"), F.log(F.col(f"{ALLOW}_p") / F.col(f"{BLOCK}_p")).alias("ratio"))


def judge_urls(
    pages: DataFrame, keep: Sequence[str] = ("page_id",), url_col: str = "url", rules: Sequence[Rule] = RULES, may_lose: float = 0.01
) -> DataFrame:
    """Allow or block every URL; one row for each input row.

    Returns the columns named in ``keep``, ``host``, ``path``, ``rule`` (the longest that fits, else
    null), ``score`` (mean log-likelihood ratio for each character; 0 without host and path) and
    ``verdict``: the rule's, else whether the score reaches the limit. That is 0, where both models find
    the URL as likely, or lower if more than ``may_lose`` of the URLs accepted by rule lie below it.
    The models learn from all URLs that a rule decides. A null URL, or one without ``://``, has an empty host and path. Repeated rows
    get the same verdict; other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.struct(*keep).alias("row"), host.alias("host"), path.alias("path"))
    name, ruled = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", name.alias("rule"), ruled.alias("ruled"), F.concat("host", "path").alias("url"))
    urls = rows.groupBy("url", F.col("ruled").alias("verdict")).agg(F.count("*").alias("n"))
    ratios = _with_grams(urls).join(character_models(urls), "gram")
    scores = saved(ratios.groupBy("url", "verdict").agg(F.avg("ratio").alias("score")))
    accepted = scores.where(F.col("verdict") == ALLOW).agg(F.percentile_approx("score", may_lose).alias("score")).first()["score"]
    limit = min(accepted or 0.0, 0.0)
    judged = rows.join(scores.select("url", "score"), "url", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return judged.select("row.*", "host", "path", "rule", "score", F.coalesce("ruled", F.when(F.col("score") >= limit, ALLOW).otherwise(BLOCK)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is allowed."""
    return judge_urls(read_table(spark, root, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")

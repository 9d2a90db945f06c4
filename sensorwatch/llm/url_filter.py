"""Accepting and rejecting page urls by rules and a character model.

Rules decide the urls they fit.  All others are judged by two smoothed
variable-order Markov models over characters, one learned from the urls that
rules allow and one from those that they block.  A url's score is the mean over
its characters of the difference in log-probability, and the limit between
allow and block is the score that best separates the decided urls.

The models read host and path in lower case, with digits as 0 and characters outside
``LETTERS`` as ``?``.  Equal spellings are scored once.  A url that is null or has
no ``://`` has an empty host and path.  Where rules decided no url, or all alike,
the score is 0 and the rest is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.staging import staged, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "a-z0-9./_%~=+:@-"
# Characters of context at most.
ORDER = 5


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def by_rule(rules: Sequence[Rule], pick: str) -> Column:
    """``pick`` (rule or verdict) of the longest rule that fits columns host and path."""
    longest_first = sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True)
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
            for r in longest_first]
    value = {"rule": lambda r: r.host + r.path, "verdict": lambda r: r.verdict}[pick]
    return F.coalesce(*(F.when(fit, F.lit(value(r))) for fit, r in zip(fits, longest_first)),
                      F.lit(None).cast("string"))


def spelling(host: Column, path: Column) -> Column:
    """What the models read, between a start and an end mark."""
    text = F.translate(F.concat(host, path), UPPER, LOWER)
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(F.regexp_replace(text, f"[^{LETTERS}]", "?"), "[0-9]", "0"),
                    F.lit("$"))


def grams(spellings: DataFrame) -> DataFrame:
    """Each spelling's characters with the ``ORDER`` characters before them."""
    places = F.sequence(F.lit(1), F.length("spelling") - ORDER)
    return spellings.withColumn("gram", F.explode(F.transform(
        places, lambda i: F.substring("spelling", i, F.lit(ORDER + 1)))))


def gram_scores(counts: DataFrame) -> DataFrame:
    """Difference in log-probability of each gram's last character (gram, allow, block counts).

    Witten-Bell smoothing: a context with n characters seen, t of them different,
    trusts its own counts by n / (n + t) and the next shorter context for the rest.
    """
    scores = None
    for order in range(ORDER + 1):
        size = order + 1
        seen = counts.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(
            *(F.sum(c).alias(c) for c in ("allow", "block")))
        context = F.expr(f"left(gram, {order})").alias("context")
        totals = seen.groupBy(context).agg(*(x for c in ("allow", "block") for x in (
            F.sum(c).alias(f"{c}_n"), F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds"))))
        rows = seen.withColumn("context", context).join(totals, "context")
        if scores is None:
            rows = rows.withColumns({"allow_p": F.lit(1 / 64), "block_p": F.lit(1 / 64)})
        else:
            shorter = scores.withColumnRenamed("gram", "shorter")
            rows = rows.withColumn("shorter", F.expr(f"right(gram, {order})")).join(shorter, "shorter")
        scores = rows.select("gram", *(
            F.when(F.col(f"{c}_n") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_p"))
                   / (F.col(f"{c}_n") + F.col(f"{c}_kinds"))).otherwise(F.col(f"{c}_p")).alias(f"{c}_p")
            for c in ("allow", "block")))
    return scores.select("gram", (F.ln("allow_p") - F.ln("block_p")).alias("score"))


def limit(scored: DataFrame) -> DataFrame:
    """The score from which on urls are allowed, as one row (limit).

    Decided urls are counted per hundredth of score, within -50 to 50, and the cut
    with the best sum of correct shares is taken.
    """
    step = F.greatest(F.lit(-5000), F.least(F.lit(5000), F.floor(F.col("score") * 100)))
    steps = scored.where("allow + block > 0").groupBy(step.alias("step")).agg(
        F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    right = (F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(whole)
             - F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(whole))
    # The limit lies half-way to the next lower score seen, so that it leaves both sides room.
    cut = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.col("step"))) / 200
    return (steps.withColumn("right", right).withColumn("cut", cut)
            .agg(F.max_by("cut", F.struct("right", -F.abs("step"))).alias("cut"), F.max("right").alias("right"))
            .select(F.when(F.col("right").isNotNull(), F.col("cut")).otherwise(F.lit(float("-inf"))).alias("limit")))


def judge(urls: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and score to ``urls`` (url and other columns)."""
    decided = (urls.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
               .withColumn("rule", by_rule(rules, "rule")).withColumn("verdict", by_rule(rules, "verdict"))
               .withColumn("spelling", spelling(F.col("host"), F.col("path"))))
    spellings = staged(decided.groupBy("spelling").agg(
        *(F.count(F.when(F.col("verdict") == c, 1)).alias(c) for c in ("allow", "block"))), "spellings")
    parts = grams(spellings)
    counts = parts.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    model = staged(gram_scores(staged(counts, "grams")), "gram-scores")
    scored = staged(parts.join(model, "gram").groupBy("spelling", "allow", "block")
                    .agg(F.avg("score").alias("score")), "scores")
    by_score = F.when(F.col("score") >= F.col("limit"), "allow").otherwise("block")
    return (decided.join(scored.select("spelling", "score"), "spelling").crossJoin(F.broadcast(limit(scored)))
            .withColumn("verdict", F.coalesce("verdict", by_score)).drop("spelling", "limit"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url with its rule, if one fits, and its verdict."""
    return judge(table(spark, folder, "pages").select("page_id", "url")).drop("url")

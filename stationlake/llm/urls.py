"""URL filtering with rules and, where no rule speaks, a character language model.

Each character is counted after contexts of several lengths, over the URLs that
the rules accept and over those that they reject. A URL without a rule is
judged by the difference of its log-likelihoods per character, each taken from
the longest context known. The table of contexts grows with the URLs.
Everything runs in built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP = 2  # characters by which a context is shortened when it is unknown
LENGTHS = (1, 3, 5)  # of a character with its context
SMOOTHING = 4.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits; null without one. A rule fits subdomains too."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row for each character of ``url`` (without its scheme, between two blanks) and each length of context."""
    text = F.translate(F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)^.*?://", ""), _UPPER, _LOWER)

    def of_length(n):
        starts = F.sequence(F.lit(1), F.length("text") - (n - 1))
        return F.when(F.length("text") >= n, F.transform(starts, lambda i: F.substring(F.col("text"), i, F.lit(n)))).otherwise(
            F.array().cast("array<string>"))

    return urls.select(*keep, F.concat(F.lit(" "), text, F.lit(" ")).alias("text")).select(
        *keep, F.explode(F.concat(*map(of_length, LENGTHS))).alias("gram"))


def _context_gains(training: DataFrame) -> DataFrame | None:
    """For each ``gram`` seen, what it adds to ln P(accepted) - ln P(rejected) of its last character; null without both kinds.

    ``training`` has ``accepted`` and ``url``. The probability after a context
    is smoothed with that after the next shorter one. A gram's ``gain`` is the
    difference between the two, so the gains of all known grams that end at a
    character add up to the ratio after the longest known context.
    """
    counts = _grams(training, "accepted").groupBy("gram").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).checkpoint()
    single = counts.where(F.length("gram") == 1)
    total = single.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.count("*").alias("symbols")).first()
    if not total["good"] or not total["bad"]:
        return None

    def ratio(good, bad):
        return F.log(F.col(good)) - F.log(F.col(bad))

    level = single.select("gram", *(((F.col(k) + 1) / (total[k] + total["symbols"])).alias(f"p_{k}") for k in ("good", "bad")))
    gains = level.select("gram", ratio("p_good", "p_bad").alias("gain"))
    for n in LENGTHS[1:]:
        context = Window.partitionBy(F.substring("gram", 1, n - 1))
        shorter = level.select(F.col("gram").alias("end"), F.col("p_good").alias("q_good"), F.col("p_bad").alias("q_bad"))
        level = (counts.where(F.length("gram") == n)
                 .withColumns({f"all_{k}": F.sum(k).over(context) for k in ("good", "bad")})
                 .withColumn("end", F.substring("gram", STEP + 1, n)).join(shorter, "end")
                 .withColumns({f"p_{k}": (F.col(k) + SMOOTHING * F.col(f"q_{k}")) / (F.col(f"all_{k}") + SMOOTHING)
                               for k in ("good", "bad")}))
        gains = gains.unionByName(level.select("gram", (ratio("p_good", "p_bad") - ratio("q_good", "q_bad")).alias("gain")))
    return gains.checkpoint()


def _scores(urls: DataFrame, gains: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the mean ``score`` of a character, for distinct URLs told apart by ``keep``."""
    return _grams(urls, *keep).join(gains, "gram", "left").groupBy(*keep).agg(
        (F.coalesce(F.sum("gain"), F.lit(0.0)) / F.count_if(F.length("gram") == 1)).alias("score"))


def _least_accepted(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs, both kinds weighing the same.

    It lies halfway between the scores on either side.
    """
    steps = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    up = Window.partitionBy(F.lit(0)).orderBy("score")
    every = Window.partitionBy(F.lit(0))
    right = (F.sum("good").over(every) - F.sum("good").over(up) + F.col("good")) / F.sum("good").over(every) + (
        F.sum("bad").over(up) - F.col("bad")) / F.greatest(F.sum("bad").over(every), F.lit(1))
    middle = (F.col("score") + F.coalesce(F.lag("score").over(up), F.col("score"))) / 2
    best = steps.select(middle.alias("middle"), right.alias("right")).orderBy(F.desc("right"), "middle").first()
    return best["middle"] if best and best["right"] is not None else 0.0


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides. The model learns from four fifths of the
    distinct URLs that have a rule, and its threshold comes from the rest. A
    null URL has an empty host and path. If the rules accept only or reject
    only, or there is nothing to learn from, URLs without a rule are allowed.
    Input columns with the names of new ones are replaced.
    """
    kinds = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    url, rule, new = F.col(url_column), F.col("rule"), ["host", "path", "rule", "verdict"]
    # One step for each column, so that what a later one uses several times is computed once.
    parsed = (pages.drop(*new).withColumns({"host": host_of(url), "path": path_of(url)})
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), kinds)))
    decided = F.when(rule.isin(allow), "allow").when(rule.isin(block), "block")
    ruled = (parsed.where("rule is not null").select(url.alias("url"), rule.isin(allow).alias("accepted")).distinct()
             .withColumn("key", F.xxhash64("url")).withColumn("held", F.pmod("key", F.lit(5)) == 0))
    gains = _context_gains(ruled.where(~F.col("held")))
    if gains is None:
        return parsed.withColumn("verdict", F.coalesce(decided, F.lit("allow")))
    least = _least_accepted(_scores(ruled.where("held"), gains, "key", "accepted"))
    open_urls = parsed.where("rule is null").select(url.alias("url")).distinct().withColumn("key", F.xxhash64("url"))
    rows = parsed.select(F.struct(*parsed.columns).alias("row"), F.xxhash64(url).alias("key"), decided.alias("decided"))
    judged = F.when(F.col("score") >= least, "allow").otherwise("block")
    return rows.join(_scores(open_urls, gains, "key"), "key", "left").select(
        "row.*", F.coalesce("decided", judged).alias("verdict"))

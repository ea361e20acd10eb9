"""URL filter by rules, and by character language models where no rule decides.

Two smoothed variable-order Markov models are counted from the URLs that the
rules allow and block. Every other URL gets the difference of its two
log-likelihoods, divided by its length; a cut calibrated on held-out labelled
URLs turns it into a verdict. Everything runs as DataFrame operations; only a
histogram of scores reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.sources.tables import read_table

ORDER = 4
ALPHABET = 256
HELD_OUT_ONE_IN = 10
SCORE_STEPS = 100
MAX_SCORE = 10
START, END = "\x02", "\x03"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and a path prefix, such as ``example.org/es/``."""

    site: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        """Whether a URL is on this host or a subdomain, under this path."""
        own_host, slash, own_path = self.site.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)


RULES = [
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of site and verdict; null if none."""
    by_length = sorted(rules, key=lambda r: (-len(r.site), r.site))
    found = [F.when(r.fits(host, path), F.struct(F.lit(r.site).alias("site"), F.lit(r.verdict).alias("verdict"))) for r in by_length]
    return F.coalesce(*found, F.lit(None))


def _grams(site: Column) -> Column:
    """For each character and the end mark: it with the ORDER - 1 characters before."""
    characters = F.split(F.concat(F.lit(START * (ORDER - 1)), site, F.lit(END)), "")
    characters = F.filter(characters, lambda c: c != "")
    starts = F.sequence(F.lit(0), F.size(characters) - ORDER)
    return F.explode(F.transform(starts, lambda i: F.array_join(F.slice(characters, i + 1, ORDER), "")))


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log-probability difference of each gram's last character given those before.

    ``counts`` has one row per gram with how often it occurs in ``allowed`` and
    ``blocked`` URLs (0 for those met only elsewhere). From the shortest context
    to the longest, each estimate is blended with the one before it, weighted by
    how many different characters have followed the context (Witten-Bell); a
    context never seen leaves the shorter one's estimate as it is.
    """
    rated = counts.select("gram", *[F.lit(1.0 / ALPHABET).alias(f"p_{c}") for c in ("allowed", "blocked")])
    for order in range(1, ORDER + 1):
        tail = F.substring("gram", -order, order)
        level = counts.groupBy(tail.alias("tail")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        context = Window.partitionBy(F.substring("tail", 1, order - 1))
        level = level.select(
            "tail",
            *[F.col(c).alias(f"n_{c}") for c in ("allowed", "blocked")],
            *[F.sum(c).over(context).alias(f"all_{c}") for c in ("allowed", "blocked")],
            *[F.count_if(F.col(c) > 0).over(context).alias(f"kinds_{c}") for c in ("allowed", "blocked")],
        )
        rated = rated.join(level, tail == F.col("tail")).select("gram", *[_blend(c).alias(f"p_{c}") for c in ("allowed", "blocked")])
    return rated.select("gram", (F.log("p_allowed") - F.log("p_blocked")).alias("ratio"))


def _blend(of: str) -> Column:
    n, total, kinds, shorter = (F.col(f"{x}_{of}") for x in ("n", "all", "kinds", "p"))
    return F.when(total > 0, (n + kinds * shorter) / (total + kinds)).otherwise(shorter)


def calibrated_cut(scored: DataFrame) -> float:
    """The score that tells held-out allowed from blocked URLs best; 0 without both.

    Errors are weighed by class. Between equally good cuts the middle is taken.
    """
    limit = SCORE_STEPS * MAX_SCORE
    step = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(F.col("score") * SCORE_STEPS))).alias("step")
    rows = scored.groupBy(step).agg(F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")).orderBy("step").collect()
    good, bad = sum(r["good"] for r in rows), sum(r["bad"] for r in rows)
    if not good or not bad:
        return 0.0
    lost, passed, errors = 0, bad, []
    for row, following in zip(rows, rows[1:]):
        lost, passed = lost + row["good"], passed - row["bad"]
        errors.append((lost / good + passed / bad, (row["step"] + 1 + following["step"]) / 2 / SCORE_STEPS))
    least = min(errors, default=(0, 0.0))[0]
    best = [cut for error, cut in errors if error == least] or [0.0]
    return best[len(best) // 2]


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """A verdict for every URL: the longest fitting rule's, else the models'.

    Returns the id, host, path, rule (null if none fits), verdict and score (null
    where a rule decided). The models learn from distinct host and path pairs.
    URLs without ``://`` and null ones have an empty host and path and are judged
    like any other text; without examples of both verdicts every score is 0 or
    more and the models allow. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    split = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    split = split.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    sites = split.select(F.concat("host", "path").alias("site"), (F.col("match.verdict") == "allow").alias("allowed")).distinct()
    held_out = F.pmod(F.xxhash64("site"), F.lit(HELD_OUT_ONE_IN)) == 0
    taught = F.when(~held_out, F.col("allowed"))
    grams = sites.select("site", taught.alias("taught"), _grams(F.col("site")).alias("gram"))
    counts = reliable_checkpoint(
        grams.groupBy("gram").agg(F.count_if("taught").alias("allowed"), F.count_if(~F.col("taught")).alias("blocked"))
    )
    needed = sites.where(F.col("allowed").isNull() | held_out)
    scored = (
        needed.select("site", "allowed", _grams(F.col("site")).alias("gram"))
        .join(log_ratios(counts), "gram")
        .groupBy("site", "allowed")
        .agg(F.round(F.avg("ratio"), 6).alias("score"))
    )
    scored = reliable_checkpoint(scored)
    cut = calibrated_cut(scored.where("allowed is not null"))
    unruled = scored.where("allowed is null").select("site", "score")
    own = F.when(F.col("match").isNull(), F.concat("host", "path"))
    judged = split.withColumn("key", own).join(unruled, F.col("key") == F.col("site"), "left")
    by_model = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return judged.select(
        F.col("id").alias(id_column), "host", "path", F.col("match.site").alias("rule"),
        F.coalesce(F.col("match.verdict"), by_model).alias("verdict"), "score",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages by the standing rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)

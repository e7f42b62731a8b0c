"""Rule-based URL classification with a character-level model as the fallback.

Character models trained on allowed and blocked URLs generalize the rule list to URLs that match
no rule. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.llm.markov import LikelihoodRatioModel, fit_likelihood_ratio_model
from regmill.llm.spans import lower_ascii

ALLOW, BLOCK = "allow", "block"

CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for `host` and its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Character models with a linear calibration from their score to the log-odds of blocking."""

    characters: LikelihoodRatioModel
    slope: float
    intercept: float

    def block_probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the longest matching `rule` and its `verdict`.

    The host follows the first "://" and is ASCII-lowercased; the path excludes any query or
    fragment. Both are empty if the URL is null or has no "://". Rule and verdict are null if no
    rule matches, and block rules take precedence on length ties. Other columns are dropped.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", lower_ascii(host).alias("host"), path.alias("path")
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([str(rule), rule.verdict])
        )
        for rule in sorted_rules
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_model(
    examples: DataFrame, order: int = 4, min_share: float = 2e-4
) -> UrlModel:
    """Train and calibrate a URL model on all `examples` that have a `url` and a `verdict`.

    One in CALIBRATION_FOLDS URLs is held out from training to calibrate the block probability,
    assuming normally distributed scores with a pooled variance. If the holdout set lacks either
    verdict, the model blocks nothing. `order` and `min_share` are passed through to `markov`.
    """
    labelled = examples.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.isnotnull("url")
    ).select(
        F.col("url").alias("text"), (F.col("verdict") == BLOCK).alias("is_positive")
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    char_model = fit_likelihood_ratio_model(
        labelled.filter(~is_holdout), order, min_share
    )
    holdout = labelled.filter(is_holdout).withColumn("url_hash", F.xxhash64("text"))
    class_stats = (
        char_model.mean_log_ratios(holdout, ["url_hash", "is_positive"])
        .groupBy("is_positive")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("var"),
        )
        .collect()
    )
    if len(class_stats) < 2:
        return UrlModel(char_model, 0.0, -math.inf)
    allowed, blocked = sorted(class_stats)
    variance = (allowed.n * allowed.var + blocked.n * blocked.var) / (
        allowed.n + blocked.n
    )
    slope = max(blocked.mean - allowed.mean, 0.0) / max(variance, _MIN_VARIANCE)
    intercept = (
        math.log(blocked.n / allowed.n) - slope * (blocked.mean + allowed.mean) / 2
    )
    return UrlModel(char_model, slope, intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the `apply_rules` columns plus model scores, with a `verdict` for every row.

    `score` is the per-character log-likelihood ratio of the blocked model to the allowed model.
    A URL matching no rule is blocked if its `block_probability` is at least `min_probability`.
    Null or empty URLs get null for both values and are allowed. URLs are never truncated,
    duplicate rows are preserved, and empty input produces an empty result.
    """
    join_key = F.struct("page_id", F.xxhash64("url").alias("url_hash"))
    rule_results = apply_rules(pages, rules).withColumn("key", join_key)
    urls = pages.filter(F.col("url") != "").select(
        join_key.alias("key"), F.col("url").alias("text")
    )
    scored = rule_results.join(
        model.characters.mean_log_ratios(urls, ["key"]), "key", "left"
    ).drop("key")
    probability = model.block_probability(F.col("score"))
    prediction = F.when(probability >= min_probability, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"verdict": F.coalesce("verdict", prediction), "block_probability": probability}
    )

"""Allowing or blocking URLs: explicit rules first, then a logistic regression on hashed character n-grams.

Judging is a single projection of built-in expressions. It needs no shuffle and no Python worker, so a host
with a third of all pages costs no more than any other.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.sources.scratch import materialize

NGRAM_LENGTHS = (3, 4, 5)

# Words that mark gambling, pill, adult, advertising and link-farm sites when they stand in a host name.
SUSPECT_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "tracker",
    "viagra",
    "warez",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains, wherever the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        def margin(weights: Column) -> Column:
            # `hash` puts a long in the bucket that HashingTF gave it during training.
            return F.aggregate(
                _ngram_hashes(host, path),
                F.lit(self.intercept),
                lambda total, gram: total
                + F.get(weights, F.pmod(F.hash(gram), len(self.weights))),
            )

        # One string is far cheaper to plan than a literal per weight. It is parsed outside the loop over n-grams.
        parsed = F.split(F.lit(" ".join(map(str, self.weights))), " ").cast(
            "array<double>"
        )
        return 1 / (1 + F.exp(-F.transform(F.array(parsed), margin)[0]))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Split `url` after its first '://'. The host's A-Z are lower-cased, and query and fragment are dropped."""
    host, path = (
        F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", part), F.lit(""))
        for part in (1, 2)
    )
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {"host": F.translate(host, capitals, capitals.lower()), "path": path}
    )


def label_by_keywords(
    pages: DataFrame, words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """A first table of (url, blocked) for a crawl that nobody has reviewed: blocked if the host has a listed word."""
    pattern = "(?<![a-z])(" + "|".join(map(re.escape, words)) + ")(?![a-z])"
    return with_host_and_path(pages.select("url")).select(
        "url", F.col("host").rlike(pattern).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame,
    rows_per_class: int = 2_000,
    buckets: int = 2**15,
    regularization: float = 0.002,
) -> UrlModel:
    """Learn from a table of (url, blocked), using at most `rows_per_class` distinct URLs of each verdict.

    Rows with a null are ignored. If only one verdict occurs the model always gives it, and without rows it allows.
    """
    urls = (
        labelled.select("url", F.col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    allowed, blocked = (
        urls.where(F.col("label") == label)
        .orderBy(F.xxhash64("url"), "url")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    # Stored before anything is derived from it, the sample is planned as a top-k and not as a sort of all URLs.
    sample = materialize(allowed.union(blocked)).coalesce(1)
    labels = sample.agg(F.collect_set("label")).first()[0]
    if len(labels) < 2:
        return UrlModel((0.0,), math.inf if labels == [1] else -math.inf)
    grams = with_host_and_path(sample).select(
        "label", _ngram_hashes(F.col("host"), F.col("path")).alias("grams")
    )
    features = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=buckets
    ).transform(grams)
    fitted = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=40, tol=1e-4
    ).fit(features)
    return UrlModel(
        tuple(round(weight, 6) for weight in fitted.coefficients.toArray().tolist()),
        fitted.intercept,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_score` and `verdict` to rows with a `url`.

    The longest rule that fits decides, the first listed among equally long ones. Otherwise `rule` is null and a
    score of at least `threshold` blocks. A null URL, or one without '://', has an empty host and path and is scored
    as such. Every row is judged on its own, repeated or not, and a URL of any length is read whole.
    """
    host, path = F.col("host"), F.col("path")
    fitting = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    winner = F.coalesce(
        *fitting, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    scored = with_host_and_path(pages).withColumns(
        {"rule": winner["name"], "block_score": model.block_probability(host, path)}
    )
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(winner["verdict"], learned))


def _ngram_hashes(host: Column, path: Column) -> Column:
    """The n-grams of host and path, which are hashed apart and know where each begins and ends."""

    def grams(field: str, text: Column, length: int) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        overlapping = F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{length}}}))."))
        return F.transform(overlapping, lambda gram: F.xxhash64(F.lit(field), gram))

    fields = {"host": host, "path": path}
    return F.concat(
        *(
            grams(field, text, length)
            for field, text in fields.items()
            for length in NGRAM_LENGTHS
        )
    )

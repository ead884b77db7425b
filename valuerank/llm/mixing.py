"""Mixing domains to target weights when documents belong to them softly.

A naive Bayes classifier, trained on a labelled table, predicts how likely each
document belongs to each domain. A document's tokens then count for all domains
in these shares. Projected gradient descent finds rates between 0 and 1 at which
to take the documents, so that the expected tokens of the domains match the
targets in the least-squares sense. A document's rate depends on its shares only,
so the descent runs over the different shares and their tokens.

Everything here is a DataFrame expression; only tables of fixed size, such as
the weights of the classifier and one total per domain, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.session import ensure_checkpoint_dir

#: Hashed word features of the classifier.
FEATURES = 4096
#: Labelled documents that the classifier learns from, at most.
LABELLED_SAMPLE = 5_000
#: Shares are rounded to a 64th, which bounds how many different ones there are.
SHARE_STEPS = 64
#: Gradient steps at most, and the error relative to a domain's target that ends them sooner.
STEPS, TOLERANCE = 60, 0.0005
#: Aimed at in the corpus pipeline: somewhat more of the rarer languages.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}


def _features(docs: DataFrame, *columns: str) -> DataFrame:
    """A row for each word of a text with its ``feature``; one with a null for a text without words."""
    words = F.split(F.trim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), " +")
    rows = docs.select(*columns, F.explode_outer(words).alias("word"))
    return rows.select(*columns, F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(FEATURES)).cast("int")).alias("feature"))


def _classifier(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """Log likelihoods (feature, w0, w1, ...) and the log share of labelled documents, by domain."""
    sample = (labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE))
    sizes = dict(sample.groupBy("domain").count().collect())
    total = sum(sizes.values()) + len(domains)
    priors = [math.log((sizes.get(d, 0) + 1) / total) for d in domains]
    counts = (_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "domain").where("feature IS NOT NULL")
              .groupBy("feature").pivot("domain", domains).count().na.fill(0).checkpoint())
    sums = counts.agg(*[F.coalesce(F.sum(F.col(f"`{d}`")), F.lit(0)) for d in domains]).first()
    every = docs.sparkSession.range(FEATURES).select(F.col("id").cast("int").alias("feature"))
    weights = every.join(counts, "feature", "left").select("feature", *[
        F.log((F.coalesce(F.col(f"`{d}`"), F.lit(0)) + 1) / F.lit(float(sums[i] + FEATURES))).alias(f"w{i}") for i, d in enumerate(domains)])
    return weights, priors


def domain_shares(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(doc_id, n_tokens, shares) for every row of ``docs``.

    ``labelled`` has a ``doc_id`` and its ``domain``. ``shares`` has a value for
    each of ``domains``; they add up to 1 but for rounding. A text without words
    has the shares of the labelled documents.
    """
    weights, priors = _classifier(docs, labelled, domains)
    scored = (_features(docs, "doc_id").join(F.broadcast(weights), "feature", "left").groupBy("doc_id")
              .agg(F.count("feature").alias("n_tokens"),
                   *[(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) + F.lit(p)).alias(f"s{i}") for i, p in enumerate(priors)]))
    top = F.greatest(*[F.col(f"s{i}") for i in range(len(domains))], F.lit(-math.inf))
    raised = [F.exp(F.col(f"s{i}") - top) for i in range(len(domains))]
    return scored.select("doc_id", "n_tokens", F.array(
        *[F.round(x / sum(raised[1:], raised[0]) * SHARE_STEPS) / SHARE_STEPS for x in raised]).alias("shares"))


def _rate(moves: list[list[float]]) -> Column:
    """The rate after ``moves``, one number per domain each, with every step kept from 0 to 1."""
    rate = F.lit(1.0)
    if not moves:
        return rate
    path = F.array(*[F.array(*map(F.lit, m)) for m in moves])
    step = lambda move: F.aggregate(F.zip_with("shares", move, lambda s, m: s * m), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(path, rate, lambda r, move: F.least(F.lit(1.0), F.greatest(F.lit(0.0), r - step(move))))


def mixing_rates(shares: DataFrame, weights: list[float]) -> DataFrame:
    """``shares`` with the ``rate``, from 0 to 1, at which to take each document.

    The targets are the largest token totals in proportion to ``weights`` that
    the domains can give without repeating a document. A domain without tokens
    has no target.
    """
    cells = shares.groupBy("shares").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    totals = lambda rate: [x or 0.0 for x in cells.agg(
        *[F.sum(F.col("tokens") * rate * F.col("shares")[i]) for i in range(len(weights))]).first()]
    given = totals(F.lit(1.0))
    room = min((g / w for g, w in zip(given, weights) if g > 0 and w > 0), default=0.0)
    moves: list[list[float]] = []
    for _ in range(STEPS):
        errors = [(t - w * room) / g if g > 0 else 0.0 for t, w, g in zip(totals(_rate(moves)), weights, given)]
        if max(map(abs, errors), default=0.0) <= TOLERANCE:
            break
        moves.append(errors)
    return shares.withColumn("rate", _rate(moves))


def mix_domains(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """(doc_id, n_tokens, shares, rate, kept) for every row of ``docs``.

    ``docs`` has a unique ``doc_id`` and a ``text``; other columns are ignored.
    ``weights`` gives each domain's part of the mixture; they need not add up
    to 1. ``kept`` takes a document with the probability ``rate``, by a hash of
    its id, so that every run takes the same ones. Null and empty texts have no
    tokens and follow the same rule.
    """
    if not weights or min(weights.values()) < 0 or not sum(weights.values()):
        raise ValueError("weights must not be negative, and one must be positive")
    ensure_checkpoint_dir(docs.sparkSession)
    shares = domain_shares(docs, labelled, list(weights)).checkpoint()
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return mixing_rates(shares, [w / sum(weights.values()) for w in weights.values()]).withColumn("kept", chance < F.col("rate"))


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of every labelled document, as its domain."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")


def mix_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rates at which to take ``documents`` so that their languages reach the aimed-at weights."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return mix_domains(docs, language_labels(docs, labels), LANGUAGE_WEIGHTS)

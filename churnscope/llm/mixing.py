"""Mixing a corpus to target weights of domains, with soft membership.

A naive Bayes classifier over words, counted from labelled documents, gives
each document a probability for every domain. Projected gradient descent then
finds a rate for each document such that the expected tokens of each domain meet
their targets by least squares. No rate is below one: scarce domains are
repeated, and no document is left out. All steps are DataFrame operations; only
one total for each domain reaches the driver in each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.stage import stored

#: Words share so many counts of the classifier by their hashes, which bounds its size.
BUCKETS = 1 << 13
#: A document's words weigh as much as so many at most, so that long ones keep a soft membership.
EVIDENCE = 20
#: No document is taken more often, as further repeats teach a model little.
MOST_COPIES = 4


def _words(*keep: str) -> list[Column]:
    words = F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), "[\\t-\\r ]+")
    return [*map(F.col, keep), F.explode(F.filter(words, lambda w: w != "")).alias("word")]


def _bucket() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).alias("bucket")


def word_weights(labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[str]]:
    """For each bucket of words, the log probability in each domain (w0, w1, ...),
    from labelled texts (text, domain), with one added to each count. Second, the
    domains that these stand for: those with a labelled word."""
    counts = (labelled.where(F.col("domain").isin(domains)).select(*_words("domain")).groupBy("domain", _bucket())
              .agg(F.count("*").alias("n")).groupBy("bucket")
              .agg(*(F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("n"))), F.lit(0)).alias(f"n{k}")
                     for k, d in enumerate(domains))))
    counts = stored(counts, "word-counts")
    totals = counts.agg(*(F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(len(domains)))).first()
    known = [k for k in range(len(domains)) if totals[k]]
    every = counts.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket")).join(counts, "bucket", "left")
    weights = every.select("bucket", *(F.log((F.coalesce(f"n{k}", F.lit(0)) + 1) / F.lit(float(totals[k] + BUCKETS))).alias(f"w{i}")
                                       for i, k in enumerate(known)))
    return weights, [domains[k] for k in known]


def memberships(docs: DataFrame, weights: DataFrame, n: int) -> DataFrame:
    """Tokens (words) of each document and its probability for each of n domains:
    doc_id, n_tokens, p0, p1, ... A text without words belongs to all alike."""
    sums = (docs.select(*_words("doc_id")).select("doc_id", _bucket()).join(F.broadcast(weights), "bucket")
            .groupBy("doc_id").agg(F.count("*").alias("n_tokens"), *(F.sum(f"w{k}").alias(f"s{k}") for k in range(n))))
    if not n:
        return sums
    share = F.least(F.lit(1.0), F.lit(float(EVIDENCE)) / F.col("n_tokens"))
    best = F.greatest(*(f"s{k}" for k in range(n))) if n > 1 else F.col("s0")
    odds = sums.select("doc_id", "n_tokens", *(F.exp((F.col(f"s{k}") - best) * share).alias(f"e{k}") for k in range(n)))
    total = sum(F.col(f"e{k}") for k in range(n))
    return odds.select("doc_id", "n_tokens", *(F.greatest(F.col(f"e{k}") / total, F.lit(1e-9)).alias(f"p{k}") for k in range(n)))


def _rate(steps: list[list[float]], least: Column) -> Column:
    """A document's rate after the given steps: each subtracts the product of a
    value for each domain with its probabilities, and stays from `least` to MOST_COPIES."""
    rate = least
    for step in steps:
        moved = rate - sum(F.lit(g) * F.col(f"p{k}") for k, g in enumerate(step))
        rate = F.least(F.lit(float(MOST_COPIES)), F.greatest(least, moved))
    return rate


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-3, most_steps: int = 40) -> Column:
    """The rate of each document, as an expression over its memberships.

    Targets are shares of the tokens taken. Their sum is such that the domain
    with the most tokens for its share is taken once, and all others are repeated
    to keep up with it. A domain too scarce for that misses its target; one with a
    target of zero is left out. A step moves each rate against the gradient of the
    squared errors, each relative to the tokens that its domain should have.
    """
    kinds = range(len(targets))
    least = F.lit(1.0)
    for k in kinds:
        least = least if targets[k] else least - F.col(f"p{k}")
    if not any(targets):
        return least

    def expected(rate: Column) -> list[float]:
        return [x or 0.0 for x in members.agg(*(F.sum(rate * F.col("n_tokens") * F.col(f"p{k}")) for k in kinds)).first()]

    now = expected(least)
    share = [t / sum(targets) for t in targets]
    total = max(h / s for h, s in zip(now, share) if s)
    steps, moved = [], total
    while len(steps) < most_steps and moved > tolerance * total:
        steps.append([now[k] / (total * share[k]) - 1 if share[k] else 0.0 for k in kinds])
        before, now = now, expected(_rate(steps, least))
        moved = max(abs(a - b) for a, b in zip(before, now))
    return _rate(steps, least)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rates for documents (doc_id, text) that mix the domains to `targets`.

    labelled: texts with their domain (text, domain). Returns one row per
    doc_id: n_tokens, one probability for each domain (p_<domain>), rate, the
    expected number of times it is taken, and copies, the whole number drawn for
    it by a hash of its id. Rows that share a doc_id count as one document. A text without
    words has no tokens, equal probabilities and is taken once.

    Domains without labelled words cannot be told from others: their probability
    is 0, and the others share the whole. Without any labelled words, all
    probabilities are equal and each document is taken once.
    """
    weights, known = word_weights(labelled, list(targets))
    members = stored(memberships(docs, weights, len(known)), "memberships")
    rate = fit_rates(members, [targets[d] for d in known])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rated = members.select("doc_id", "n_tokens", *(F.col(f"p{k}").alias(f"p_{d}") for k, d in enumerate(known)),
                           rate.alias("rate")).withColumn("copies", F.floor(F.col("rate") + draw))
    even = F.lit(1.0 / len(known or targets))
    chance = {d: F.coalesce(f"p_{d}", even) if d in known else F.lit(0.0) if known else even for d in targets}
    return docs.select("doc_id").distinct().join(rated.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), *(p.alias(f"p_{d}") for d, p in chance.items()),
        F.coalesce("rate", F.lit(1.0)).alias("rate"), F.coalesce("copies", F.lit(1)).alias("copies"))


def labelled_sample(docs: DataFrame, column: str, most: int = 10_000) -> DataFrame:
    """At most `most` documents that have a label in `column`, chosen by a hash
    of their ids, as (text, domain)."""
    ids = docs.where(F.col(column).isNotNull()).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text", F.col(column).alias("domain"))

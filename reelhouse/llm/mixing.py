"""Sampling rates that bring a corpus to wanted domain weights.

Texts seldom belong wholly to one domain.  A classifier trained on labelled texts
gives each document its share in every domain, and the rates are chosen so that
the expected tokens per domain meet the targets.  The rates solve a least-squares
problem with bounds, by projected gradient steps from a rate of one.

A step only needs the domains' totals, a few numbers.  A document's rate follows
from its shares and the list of past steps, so no rates are stored between steps:
each job recomputes them from the shares and adds up the totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import written

FEATURES = 2048
MAX_LABELLED = 4_000
MAX_STEPS = 30
CLOSE = 1e-4
# Of the largest sample that the scarcest domain seems to allow, this much is taken.  Shares
# overlap, so the whole of it cannot be had without too much of the others.
ROOM = 0.98
STEPS_PER_SIZE = 6


def tokens(text: str = "text") -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")


def domain_shares(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[DataFrame, list[str]]:
    """(doc_id, n_tokens, shares) per document row, and the domains' names in the order of ``shares``.

    ``labelled`` has doc_id and domain for some of the documents.  The classifier is
    trained on up to ``max_labelled`` of them, chosen by a hash of the id; only the
    ids chosen are joined to the texts, so those are not shuffled.
    """
    chosen = (labelled.where("domain is not null").select(F.col("doc_id").alias("id"), "domain")
              .orderBy(F.xxhash64("id"), "id", "domain").limit(max_labelled))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
                     .select("domain", tokens().alias("tokens")), "labelled")
    names = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc")
    hashed = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=FEATURES)
    scaled = Normalizer(inputCol="counts", outputCol="features")
    model = Pipeline(stages=[names, hashed, scaled, LogisticRegression(maxIter=25, regParam=1e-3)]).fit(sample)
    texts = docs.select("doc_id", tokens().alias("tokens"))
    shares = model.stages[3].transform(model.stages[2].transform(model.stages[1].transform(texts)))
    return shares.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                         vector_to_array("probability").alias("shares")), model.stages[0].labels


def rate_after(steps: list[list[float]], most: float) -> Column:
    """A document's rate after the given steps, from its ``shares``."""
    rate = F.lit(1.0)
    if not steps:
        return F.least(rate, F.lit(most))
    taken = F.array(*(F.array(*map(F.lit, step)) for step in steps))

    def move(rate: Column, step: Column) -> Column:
        down = reduce(lambda x, y: x + y, (F.col("shares")[k] * step[k] for k in range(len(steps[0]))))
        return F.greatest(F.least(rate - down, F.lit(most)), F.lit(0.0))

    return F.aggregate(taken, F.least(rate, F.lit(most)), move)


def fit_rates(shares: DataFrame, domains: list[str], weights: dict[str, float], most: float = 1.0,
              total_tokens: float | None = None) -> DataFrame:
    """Adds ``rate``, how often to take each document, from 0 to ``most``, and ``on_target``.

    Without ``total_tokens`` the sample is about as large as the scarcest domain
    allows, and gets smaller while the weights cannot be met.  Domains without a
    weight get none.  Each domain's error counts in proportion to its size, which
    makes a step of one the right length.  ``on_target`` tells whether every
    domain's expected tokens are within ``CLOSE`` of the sample's size.
    """
    wanted = [float(weights.get(name, 0.0)) for name in domains]
    if min(wanted) < 0 or not sum(wanted):
        raise ValueError("weights must not be negative, and one of the found domains must have a weight")
    wanted = [weight / sum(wanted) for weight in wanted]

    def totals(rate: Column) -> list[float]:
        row = shares.agg(*(F.sum(F.col("n_tokens") * F.col("shares")[k] * rate) for k in range(len(domains)))).first()
        return [float(x or 0.0) for x in row]

    mass = totals(F.lit(1.0))
    if not sum(mass):
        return shares.withColumns({"rate": F.lit(min(1.0, most)), "on_target": F.lit(True)})
    size = total_tokens or ROOM * most * min(m / w for m, w in zip(mass, wanted) if w)
    steps: list[list[float]] = []
    while True:
        now = totals(rate_after(steps, most))
        if len(steps) % STEPS_PER_SIZE == STEPS_PER_SIZE - 1 and not total_tokens:
            size *= ROOM
        gaps = [have - size * weight for have, weight in zip(now, wanted)]
        on_target = max(map(abs, gaps)) <= CLOSE * size
        if on_target or len(steps) == MAX_STEPS:
            return shares.withColumns({"rate": rate_after(steps, most), "on_target": F.lit(on_target)})
        steps.append([gap / m if m else 0.0 for gap, m in zip(gaps, mass)])


def mixing_plan(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], most: float = 1.0) -> DataFrame:
    """One row per document row: doc_id, n_tokens, domain, share, rate, copies and on_target.

    ``domain`` is the one with the largest ``share``.  ``copies`` is the rate rounded
    up or down by a hash of the id, so that it is right on average and stays the
    same in a second run.  Null and empty texts have no tokens and take part by what
    the classifier says of an empty text.  Without labelled rows of two domains
    every document is taken as it is.
    """
    kinds = [row.domain for row in labelled.where("domain is not null").select("domain").distinct().limit(2).collect()]
    if len(kinds) < 2:
        return docs.select("doc_id", F.size(tokens()).cast("long").alias("n_tokens"), F.lit(kinds[0] if kinds else None).cast("string").alias("domain"),
                           F.lit(1.0).alias("share"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"), F.lit(False).alias("on_target"))
    shares, domains = domain_shares(docs, labelled)
    rated = fit_rates(written(shares, "shares"), domains, weights, most)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
    top = F.array_max("shares")
    return rated.select("doc_id", "n_tokens", F.array(*map(F.lit, domains))[(F.array_position("shares", top) - 1).cast("int")].alias("domain"),
                        top.alias("share"), "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"), "on_target")


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The documents that the plan takes, in the columns given; none is taken twice."""
    left = mixing_plan(docs, labelled, weights).where("copies = 0").select("doc_id").distinct()
    return docs.join(left, "doc_id", "left_anti").select(docs.columns)

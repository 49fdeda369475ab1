"""Mix documents to target shares of tokens by source, language and topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listlens.llm.components import written

#: Share of all tokens that the sample should have.
KEEP_SHARE = 0.5
#: A target share is the natural one to this power, so large groups give way to small ones.
TEMPERING = 0.7
#: Raking stops when no sum is further from its target than this share of all tokens, when two
#: rounds bring the sums hardly closer, as the documents can't fill the targets, or after so many rounds.
CLOSE = 0.001
ROUNDS = 20
SEED = 1

#: Topics by the form of a text, the first that fits: name and condition.
TOPICS = {
    "empty": "length(trim(text)) = 0",
    "table": "length(text) - length(replace(text, '|', '')) > length(text) / 50",
    "notice": "lower(text) rlike 'licen[cs]e|all rights reserved'",
    "short": "length(text) < 1000",
    "article": "length(text) < 5000",
}


def topic_of(topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose condition holds for the column text, else 'long'."""
    cases = " ".join(f"when {condition} then '{name}'" for name, condition in topics.items())
    return F.expr(f"case {cases} else 'long' end")


def rake(cells: DataFrame, dimensions: list[str], targets: dict[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Iterative proportional fitting of weights to target sums in each dimension.

    cells: a row for each combination of dimensions, with its tokens. targets: for each
    dimension a table of (value, target). Returns cells with weight, the factor for its
    tokens: after each step the weighted tokens of every value of one dimension have its
    target sum, and after some rounds those of all dimensions nearly do. No weight is
    above 1, as a document can't be taken twice: what a cell can't give, others with the
    same values do, as far as they have it.
    """
    for dimension in dimensions:
        cells = cells.join(targets[dimension].withColumnRenamed("target", f"target_{dimension}"), dimension)
    cells = cells.withColumn("weight", F.lit(1.0))
    last = float("inf")
    for n in range(rounds):
        for dimension in dimensions:
            now = F.sum(F.col("weight") * F.col("tokens")).over(Window.partitionBy(dimension))
            cells = cells.withColumn("now", now).withColumn("weight", F.expr(f"if(now > 0, least(1, weight * target_{dimension} / now), 0)"))
        if n % 2 == 1 or n == rounds - 1:
            cells = written(cells, "raked-cells")
            missed = reduce(DataFrame.unionAll, (
                cells.groupBy(d).agg(F.first(f"target_{d}").alias("target"), F.sum(F.col("weight") * F.col("tokens")).alias("now"))
                .select("target", F.abs(F.col("target") - F.col("now")).alias("gap")) for d in dimensions))
            gap, total = missed.agg(F.max("gap"), F.sum("target") / len(dimensions)).first()
            if not total or gap <= CLOSE * total or gap > 0.9 * last:
                break
            last = gap
    return cells.select(*dimensions, "tokens", "weight")


def target_sums(
    cells: DataFrame, dimension: str, total: float, power: float = TEMPERING, shares: dict[str | None, float] | None = None
) -> DataFrame:
    """(value, target): token sums that add up to total.

    shares: the share of each value that has a given one. The values it doesn't name get
    what is left of 1, in proportion to a power of their natural sums.
    """
    shares = shares or {}
    given = F.coalesce(F.lit(None).cast("double"), *(F.when(F.col(dimension).eqNullSafe(value), float(share)) for value, share in shares.items()))
    sums = (
        cells.groupBy(dimension).agg(F.sum("tokens").alias("own")).withColumn("given", given)
        .withColumn("tempered", F.when(F.col("given").isNull(), F.pow(F.col("own"), F.lit(power))))
    )
    named, free = (x or 0.0 for x in sums.agg(F.sum("given"), F.sum("tempered")).first())
    rest = max(0.0, 1 - sum(shares.values())) if free else 0.0
    scale = total / ((named + rest) or 1.0)
    return sums.select(dimension, (F.coalesce("given", F.col("tempered") * (rest / (free or 1.0))) * scale).alias("target"))


def _calibrated(cells: DataFrame, wanted: float, steps: int = 8) -> DataFrame:
    """Add probability: the weight times one factor, at most 1, so that the expected tokens are those wanted.

    What cells of probability 1 can't give, the others take over, step by step.
    """
    factor = 1.0
    for _ in range(steps):
        full, rest = cells.agg(
            F.sum(F.when(F.col("weight") * factor >= 1, F.col("tokens")).otherwise(0)),
            F.sum(F.when(F.col("weight") * factor < 1, F.col("weight") * F.col("tokens")).otherwise(0.0))).first()
        if not rest or abs(full + factor * rest - wanted) <= 1e-6 * wanted:
            break
        factor = max(factor, (wanted - full) / rest)
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * factor))


def mix_sources(
    documents: DataFrame, keep_share: float = KEEP_SHARE, power: float = TEMPERING, topics: dict[str, str] = TOPICS, seed: int = SEED,
    shares: dict[str, dict[str | None, float]] | None = None,
) -> DataFrame:
    """Give each document a probability that brings the sample's tokens to target shares.

    Tokens (runs of anything but white space) are summed by source, language and topic,
    and these sums are raked to target shares in each of the three. shares gives these by
    column (source, lang, topic) and value, such as {"lang": {"en": 0.6, "de": 0.2}};
    values without a given share divide what is left by their tempered natural shares.
    Then a document is kept if a number drawn from its id and text by hash is below its
    probability. Shares that the documents can't fill leave their tokens to others.

    Returns all columns of documents and topic, tokens, probability and kept; columns of
    these names are replaced. Null sources, languages and texts are values of their own.
    A document without tokens has the probability of its group. Copies of a row are drawn
    alike.
    """
    names = ["source", "lang", "topic"]
    text = F.coalesce("text", F.lit(""))
    added = documents.drop("probability", "kept").withColumns({
        "topic": F.coalesce(topic_of(topics), F.lit("empty")),
        "tokens": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")})
    # Values are marked, so that a null has a key of its own to join by.
    keys = [F.coalesce(F.concat(F.lit("="), F.col(n).cast("string")), F.lit("none")).alias(n) for n in names]
    marked = {n: {"none" if v is None else f"={v}": share for v, share in own.items()} for n, own in (shares or {}).items()}
    cells = written(added.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "token-cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    targets = {n: target_sums(cells, n, keep_share * total, power, marked.get(n)) for n in names}
    chances = _calibrated(rake(cells, names, targets), keep_share * total).select(*names, "probability")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 30)) / (1 << 30)
    return (
        added.select(F.struct("*").alias("document"), draw.alias("draw"), *keys).join(chances, names)
        .select("document.*", "probability", (F.col("draw") < F.col("probability")).alias("kept"))
    )

"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its
source's target rate, so the mix meets the weights in expectation without
any count being coordinated between tasks. The number is the inverse of the
Poisson distribution at a hash of the document's id: the same seed gives the
same mix after a lost executor or a rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions.sizing import broadcast_if_small
from workledger.llm.rows import unused
from workledger.session import materialize

PART_MEAN = 16.0
"""Larger means are drawn as sums of equal parts, which is again Poisson."""
TERMS = 80
"""Above this count a part's probability is below a hash's resolution."""


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                 exponent: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """``source, rate``: mean repetitions that meet the target weights.

    The mix aims at ``epochs`` times the number of rows. ``weights`` gives
    each source's relative share; sources it leaves out get none. Without it
    a source's share follows its size to the power ``exponent`` (1 keeps
    today's shares, 0 makes all equal). A null source is one more source.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).cast("double").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("share", F.pow("n", F.lit(exponent)))
    else:
        share = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights \
            else F.create_map(F.lit(""), F.lit(0.0))
        sizes = sizes.withColumn("share", F.coalesce(share[F.coalesce("source", F.lit(""))], F.lit(0.0))
                                 .cast("double"))
    totals = sizes.agg(F.sum("n").alias("all_n"), F.sum("share").alias("all_shares"))
    return sizes.join(F.broadcast(totals)).select(
        "source", F.coalesce(F.try_divide(F.col("share") * F.col("all_n") * epochs,
                                          F.col("all_shares") * F.col("n")), F.lit(0.0)).alias("rate"))


def poisson_steps(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, as an array."""
    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        total = state["total"] + term
        return F.struct(term.alias("term"), total.alias("total"),
                        F.array_append(state["steps"], total).alias("steps"))

    none = F.exp(-mean)
    start = F.struct(none.alias("term"), none.alias("total"), F.array(none).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, add, lambda state: state["steps"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, copy: str | None = "copy") -> DataFrame:
    """``docs`` repeated at their source's rate and shuffled globally.

    The column named by ``copy`` numbers a row's copies from 1, in place of
    one that has this name already; with None no column is added or changed.
    ``rates`` comes from ``source_rates``; a source it lacks gets no copies. A
    row without an id is drawn by its text. An empty table gives an empty
    result.
    """
    source, parts, steps, times, number, place = (
        unused(docs, n) for n in ("_source", "_parts", "_steps", "_copies", "_copy", "_place"))
    rates = materialize(
        rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int"))
        .select(F.col("source").alias(source), F.col("parts").alias(parts),
                poisson_steps(F.col("rate") / F.col("parts")).alias(steps)), "rates")
    name = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))

    def draw(total: Column, part: Column) -> Column:
        at = F.shiftrightunsigned(F.xxhash64(name, part, F.lit(seed)), 11) / float(1 << 53)
        return total + F.size(F.filter(steps, lambda step: step <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col(parts)), F.lit(0), draw)
    mixed = (docs.join(broadcast_if_small(rates, rates), F.col("source").eqNullSafe(F.col(source)))
             .withColumn(times, copies).filter(F.col(times) > 0)
             .withColumn(number, F.explode(F.sequence(F.lit(1), F.col(times))))
             .withColumn(place, F.xxhash64(name, number, F.lit(seed + 1)))
             .repartition(place).sortWithinPartitions(place))
    if copy is None:
        return mixed.select(docs.columns)
    return mixed.select(*[c for c in docs.columns if c.lower() != copy.lower()], F.col(number).alias(copy))

"""Mix documents of several sources to target weights.

Sources get shares of the whole by weight, up to a number of repeats.  Within
a source every document first gets the whole copies that its expected number
of copies promises for certain; Pareto order sampling then decides who gets
one more: documents are ranked by the odds of a random number over the odds of
their inclusion, and taken in that order until the source reaches its target.
Long documents hold more context and are taken more often: a document's expected
copies grow with the number of binary digits of its length.
The random number is a hash of the document's id, so reruns agree.

Everything is a DataFrame expression or aggregate.  No task sorts a source:
partial sums of words by rank interval find the interval in which a source
reaches its target, and only the documents of that interval are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.scratch import stored

#: Intervals of rank in which a source's words are summed.
INTERVALS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Words each source contributes, from ``(source, size)`` rows.

    Sources in code-point order, NULL last, have the weights in turn.  A
    source over ``max_repeats`` times its size keeps that limit, and the rest
    is shared again by weight.  Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(ordered) - 1) % len(weights)
    share = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int"))
    totals = totals.withColumn("share", share).withColumn("most", F.col("source_size") * float(max_repeats))
    # In the order in which sources reach their limit, the level (words per unit
    # of weight) that the others would share rises until no further one does.
    filling = Window.orderBy(F.col("most") / F.col("share"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0.0))))
    totals = totals.withColumn("level", level)
    return totals.select("source", "source_size", F.least(
        "most", F.max("level").over(everything) * F.col("share")).alias("target"))


def expected_copies(classes: DataFrame, max_repeats: float) -> DataFrame:
    """Copies to expect of documents by source and ``worth``, as ``expected``.

    ``classes`` has a row per source ``of`` and worth, with the words of its
    documents (``size``) and the source's ``target``.  Copies are in proportion to the
    worth, up to ``max_repeats``, and their words add up to the target.
    """
    source = Window.partitionBy("of")
    before = source.orderBy(F.desc("worth")).rowsBetween(Window.unboundedPreceding, -1)
    share = F.col("worth") * F.col("size")
    # As for sources, the level rises until no further class reaches its limit.
    reached = F.try_divide(
        F.col("target") - F.coalesce(F.sum("size").over(before), F.lit(0)) * float(max_repeats),
        F.sum(share).over(source) - F.coalesce(F.sum(share).over(before), F.lit(0)))
    level = F.coalesce(F.max("level").over(source), F.lit(0.0))
    return classes.withColumn("level", reached).withColumn(
        "expected", F.least(F.lit(float(max_repeats)), level * F.col("worth"))).drop("level")


def _rank(document: Column, inclusion: Column, seed: int) -> Column:
    """Pareto rank in [0, 1]: q / (1 + q) for q = odds of a random number over odds of inclusion."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), document), 11) + 0.5) / float(1 << 53)
    against = u * (1 - inclusion)
    return against / (against + (1 - u) * inclusion)


def with_copies(docs: DataFrame, *, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Every row of ``docs`` as ``document``, with the copies the mix takes of it.

    Columns: ``document`` (a struct of the row, so that no names clash),
    ``size`` (words of the text, NULL text 0), ``source_size``, ``target``
    (words wanted of the source) and ``copies`` (0 to ``max_repeats``).
    Repeated rows share a random number and so get equal copies.  A source
    without words has target 0.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(source_column).cast("string").alias("source"),
                               F.col(id_column).alias("id"), size.alias("size")), "sizes")
    worth = F.length(F.bin("size"))
    classes = stored(sizes.groupBy("source", worth.alias("worth")).agg(F.sum("size").alias("size")), "lengths")
    totals = source_targets(classes, weights, max_repeats).withColumnRenamed("source", "of")
    classes = classes.join(totals, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    whole = F.floor(F.col("expected") + 1e-9)
    certain = F.sum(F.col("whole") * F.col("size")).over(Window.partitionBy("of"))
    targets = stored(expected_copies(classes, max_repeats)
                     .withColumn("whole", whole.cast("int"))
                     .withColumn("inclusion", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole")))
                     .withColumn("rest", F.col("target") - certain).drop("size", "expected"), "targets")

    same = F.col("source").eqNullSafe(F.col("of")) & (worth == F.col("worth"))
    ranked = (sizes.join(targets.filter("inclusion > 1e-9"), same)
              .select("of", "rest", "size", _rank(F.col("id"), F.col("inclusion"), seed).alias("rank"))
              .withColumn("interval", F.floor(F.col("rank") * INTERVALS)))
    running = Window.partitionBy("of").orderBy("interval")
    reached = (ranked.groupBy("of", "rest", "interval").agg(F.sum("size").alias("words"))
               .withColumn("so_far", F.sum("words").over(running))
               .filter(F.col("so_far") >= F.col("rest"))
               .groupBy("of").agg(F.min_by(F.struct("interval", (F.col("so_far") - F.col("words")).alias("before")),
                                           "interval").alias("last"))
               .select(F.col("of").alias("at"), "last.*"))
    reached = stored(reached.withColumnRenamed("interval", "last_interval"), "intervals")
    # Documents of equal rank are taken together; the last ones count if they bring the source nearer.
    exact = Window.partitionBy("at").orderBy("rank")
    cutoffs = (ranked.join(reached, F.col("of").eqNullSafe(F.col("at"))
                           & (F.col("interval") == F.col("last_interval")))
               .groupBy("at", "rest", "before", "rank", "last_interval").agg(F.sum("size").alias("words"))
               .withColumn("so_far", F.col("before") + F.sum("words").over(exact))
               .groupBy("at").agg(F.coalesce(
                   F.max(F.when(F.col("so_far") - F.col("words") / 2 <= F.col("rest"), F.col("rank"))),
                   F.min(F.col("last_interval") / INTERVALS - 1e-12)).alias("cutoff")))
    plan = stored(targets.join(cutoffs, F.col("of").eqNullSafe(F.col("at")), "left").drop("at"), "mix")

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                       F.col(source_column).cast("string").alias("source"),
                       F.col(id_column).alias("id"), size.alias("size"))
    one_more = F.coalesce((F.col("inclusion") > 1e-9)
                          & (_rank(F.col("id"), F.col("inclusion"), seed) <= F.col("cutoff")), F.lit(False))
    return (rows.join(plan, same)
            .select("document", "size", "source_size", "target",
                    (F.col("whole") + one_more.cast("int")).alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, with its own columns.

    Options are those of ``with_copies``.
    """
    mixed = with_copies(docs, **options).filter("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")

"""Mixing document sources to target sizes by Pareto order sampling.

A source that should give more words than it has enters whole as often as its target allows; the
rest comes from a sample of its documents. Every document draws a random number u in (0, 1) from
its content and is ranked by the odds of u over the odds of its inclusion; from the lowest rank on,
every document enters that the source's remaining words have room for. So samples have a fixed size
in words, and documents with a higher weight enter more often. Once less than a usual document is
missing, the last place goes to the document whose size fits the gap best.

The draw depends on the documents and the seed alone: reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temblor.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the sources' total size by weight, none above ``most`` times its own size.

    Takes ``source, weight, source_size`` and adds ``target``. What a source can't use is shared
    again among the others by weight, until no target is above its limit. Sources without weight
    get nothing; if all are at their limit, the mix stays smaller.
    """
    sizes = staged(sizes, "mix-sources")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * F.lit(float(most))
    per_weight = 0.0
    while True:
        # Sources at their limit take it; the rest share what is left. The share only grows, so
        # each source reaches its limit at most once.
        full = F.col("weight") * per_weight >= limit
        taken, weight = sizes.agg(F.sum(F.when(full, limit)),
                                  F.sum(F.when(~full, F.col("weight")))).first()
        share = (total - (taken or 0.0)) / weight if weight else per_weight
        if share <= per_weight * (1 + 1e-12):
            break
        per_weight = share
    return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)))


def uniform(*columns: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the values and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def _entered() -> Column:
    """Whether a document is in one of its source's runs."""
    place = F.struct("_rank", "_tie")
    return F.exists("_runs", lambda run: (F.col("size") <= run["most"])
                    & (run["after"].isNull() | (place > run["after"]))
                    & (run["cut"].isNull() | (place < run["cut"])))


def _fill(light: DataFrame, filled: DataFrame) -> DataFrame:
    """Go on down each open source's ranking to the next document that has no room.

    A run is what enters on the way: all documents between two places that are no larger than the
    gap at its start. A source stays open while a usual document is missing and others follow.
    """
    place = F.struct("_rank", "_tie")
    fits = light.join(filled.where("_open"), F.col("_t").eqNullSafe(F.col("_c"))).where(
        (F.col("size") <= F.col("_gap")) & (F.col("_after").isNull() | (place > F.col("_after")))
    ).select("_t", "_bin", "_rank", "_tie", "size", "_gap")
    # Sizes are summed bin by bin, and document by document only in the bin that fills the gap.
    bins = fits.groupBy("_t", "_bin").agg(F.sum("size").alias("_words"),
                                          F.first("_gap").alias("_gap"))
    before = F.sum("_words").over(Window.partitionBy("_t").orderBy("_bin")) - F.col("_words")
    edge = F.when((F.col("_before") <= F.col("_gap"))
                  & (F.col("_before") + F.col("_words") > F.col("_gap")),
                  F.struct("_bin", "_before"))
    edges = bins.withColumn("_before", before).groupBy(F.col("_t").alias("_e")).agg(
        F.sum("_words").alias("_all"), F.min(edge).alias("_edge"))
    near = fits.join(edges, F.col("_t").eqNullSafe(F.col("_e"))
                     & (F.col("_bin") == F.col("_edge._bin")))
    reached = F.col("_edge._before") + F.sum("size").over(
        Window.partitionBy("_t").orderBy("_rank", "_tie"))
    cuts = near.withColumn("_reached", reached).groupBy(F.col("_t").alias("_n")).agg(
        F.min(F.when(F.col("_reached") > F.col("_gap"), place)).alias("_cut"),
        F.max(F.when(F.col("_reached") <= F.col("_gap"), F.col("_reached"))).alias("_got"))
    found = filled.join(edges, F.col("_c").eqNullSafe(F.col("_e")), "left").join(
        cuts, F.col("_c").eqNullSafe(F.col("_n")), "left")
    taken = F.when(F.col("_edge").isNull(), F.coalesce("_all", F.lit(0))).otherwise(
        F.coalesce("_got", "_edge._before"))
    gap = F.col("_gap") - taken
    run = F.struct(F.col("_after").alias("after"), F.col("_cut").alias("cut"),
                   F.col("_gap").alias("most"))
    return found.select(
        "_c", gap.alias("_gap"), "_usual", F.col("_cut").alias("_after"),
        (F.col("_open") & F.col("_cut").isNotNull() & (gap >= F.col("_usual"))).alias("_open"),
        F.when(F.col("_open"), F.array_append("_runs", run)).otherwise(F.col("_runs"))
        .alias("_runs"))


def mix(docs: DataFrame, targets: DataFrame, size: Column, key: list[Column],
        source: Column | None = None, weight: Column | None = None, seed: int = 1) -> DataFrame:
    """Add ``copies``, the times that each document enters the mix, and its source's figures.

    ``targets`` has ``source, source_size, target`` with one row per source, null included.
    ``key`` identifies a document; rows with equal keys draw the same number. ``weight`` raises
    the odds that a document is sampled (1 if not given). The result has the columns of ``docs``
    plus ``size, source_size, target, copies``; columns of ``docs`` with these names are replaced.
    Documents without words never enter a sample.
    """
    added = ["size", "source_size", "target", "copies"]
    source = F.col("source") if source is None else source
    ranked = docs.select(
        F.struct(*[c for c in docs.columns if c not in added]).alias("doc"), source.alias("_s"),
        size.cast("long").alias("size"), uniform(*key, seed=seed).alias("_u"),
        (F.lit(1.0) if weight is None else weight.cast("double")).alias("_w"),
        F.xxhash64(F.lit(seed + 1), *key).alias("_tie"))
    plan = targets.select(
        F.col("source").alias("_t"), "source_size", "target",
        F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                .otherwise(0) + 1e-9).alias("_whole"))
    plan = plan.withColumn("_rest", F.greatest(
        F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0)))
    # Sources that enter whole, or have no words, have nothing to sample and so no odds.
    share = F.when((F.col("_rest") > 0) & (F.col("source_size") > 0),
                   F.col("_rest") / F.col("source_size"))
    plan = plan.withColumn("_odds", share / (1 - F.least(share, F.lit(1 - 1e-12))))
    ranked = ranked.join(plan, F.col("_s").eqNullSafe(F.col("_t")))
    # The rank as a number in [0, 1), so that ranks can be summed bin by bin first.
    odds = F.col("_u") / (1 - F.col("_u")) / (F.col("_odds") * F.greatest("_w", F.lit(1e-12)))
    ranked = ranked.withColumn("_rank", odds / (1 + odds))
    chosen = ranked.where("_rest > 0 and size > 0")
    light = staged(chosen.select("_t", "_rank", "_tie", "size", "_rest"), "mix-ranks")

    at_bin = F.least(F.floor(F.col("_rank") * RANK_BINS), F.lit(RANK_BINS - 1))
    light = light.withColumn("_bin", at_bin)
    place = F.struct("_rank", "_tie")
    none = F.lit(None).cast("struct<_rank:double,_tie:bigint>")
    filled = light.groupBy(F.col("_t").alias("_c")).agg(
        F.first("_rest").alias("_gap"), F.percentile_approx("size", 0.5).alias("_usual")).select(
        "*", none.alias("_after"), F.lit(True).alias("_open"),
        F.array().cast("array<struct<after:struct<_rank:double,_tie:bigint>,"
                       "cut:struct<_rank:double,_tie:bigint>,most:double>>").alias("_runs"))
    while True:
        filled = staged(_fill(light, filled), "mix-runs")
        if filled.where("_open").isEmpty():
            break
    # One of the others closes the gap, or none if all are over twice as large.
    last = (light.join(filled, F.col("_t").eqNullSafe(F.col("_c"))).where(~_entered())
            .groupBy("_t").agg(F.min(F.struct(F.abs(F.col("size") - F.col("_gap")).alias("off"),
                                              place.alias("place"))).alias("_best"))
            .withColumnRenamed("_t", "_b"))
    fits = F.when(F.col("_best.off") < F.col("_gap"), F.col("_best.place"))
    last = filled.join(last, F.col("_c").eqNullSafe(F.col("_b")), "left").select(
        "_c", "_runs", fits.alias("_last"))
    last = staged(last, "mix-cuts")
    out = ranked.join(last, F.col("_t").eqNullSafe(F.col("_c")), "left")
    sampled = (F.col("_rest") > 0) & (F.col("size") > 0) & F.coalesce(
        _entered() | F.coalesce(place == F.col("_last"), F.lit(False)), F.lit(False))
    return out.select("doc.*", "size", "source_size", "target",
                      (F.col("_whole") + sampled.cast("int")).cast("long").alias("copies"))

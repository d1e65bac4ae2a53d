"""Mixing of sources to target weights, with DataFrame functions only.

Temperature mixing: a source with the share p of all words gets a weight in proportion to ``p ** exponent``. At 1 the
mix is that of the corpus, at 0 all sources weigh the same. The exponent is found by narrowing an interval until the
mix has a target entropy, or until no source is repeated more often than allowed.

The weights become budgets of words. By default the budget is the least at which every source is used as a whole, so
no document is lost. A source's documents are dealt to blocks in random order. Whole passes take all blocks; the last
pass takes blocks in order until the budget is spent, and cuts the last block. ``position`` orders the mix: sources are
spread evenly over it, and each pass begins at another block.

Defined cases: a null source is a source of its own; documents without words are kept as often as their source's whole
passes; equal rows have one place in the order, so a cut never parts them; an empty table gives an empty mix. The
columns ``epoch`` and ``position`` replace columns with these names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.repeats import kept_table

#: Words in a block, on average.
BLOCK_WORDS = 1_000_000
#: Parts into which each pass over the sources cuts the interval of the exponent, and passes.
PARTS, PASSES = 32, 5

_PLACES = 1 << 36


def _figures(sources: DataFrame, low: float, high: float) -> list:
    """Entropy of the mix and repeats of the rarest source for exponents from ``low`` to ``high``."""
    total, most, least = sources.agg(F.sum("words"), F.max("words"), F.min("words")).first()
    exponents = F.explode(F.array([F.lit(low + (high - low) * i / PARTS) for i in range(PARTS + 1)])).alias("a")
    grid = sources.select((F.col("words") / F.lit(total)).alias("p"), exponents)
    entropy = F.expr("ln(sum(power(p, a))) - a * sum(power(p, a) * ln(p)) / sum(power(p, a))")
    repeats = F.pow(F.lit(most / least), 1 - F.col("a"))
    return grid.groupBy("a").agg(entropy.alias("entropy")).withColumn("repeats", repeats).orderBy("a").collect()


def find_exponent(sources: DataFrame, repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent for ``sources`` (``words`` of each): the flattest mix within ``repeats``, or that with ``entropy``."""
    low, high = 0.0, 1.0
    if sources.isEmpty():
        return high
    for _ in range(PASSES):
        figures = _figures(sources, low, high)
        flat = [x["a"] for x in figures if (x["entropy"] >= entropy if entropy is not None else x["repeats"] > repeats)]
        low = max(flat, default=low)
        high = min((x["a"] for x in figures if x["a"] > low), default=high)
        if not flat:
            return low
    return high if entropy is None else low


def mix_sources(
    docs: DataFrame,
    repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    source: str = "source",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """``docs`` mixed to the target, with ``epoch`` (which pass over its source) and ``position`` (place in the mix).

    Give ``repeats`` (most passes over any source) or ``entropy`` (in nats), and optionally a ``budget`` in words.
    """
    docs = docs.drop("epoch", "position")
    hashed = ", ".join(f"`{x.name}`" for x in docs.schema if "map<" not in x.dataType.simpleString())  # maps have no hash
    place = F.expr(f"pmod(xxhash64({seed}, {hashed}), {_PLACES})")
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    narrow = kept_table(docs.select(F.col(source).alias("from"), words.alias("words"), place.alias("place")), "places")
    sources = kept_table(narrow.groupBy("from").agg(F.sum("words").alias("words")), "sources")
    exponent = find_exponent(sources.where("words > 0"), repeats if entropy is None else None, entropy)

    weight = F.pow("words", F.lit(exponent))
    total, most = sources.agg(F.sum(weight), F.max("words")).first()
    scale = (most or 1) ** (1 - exponent) if budget is None else budget / (total or 1)
    passes = F.when(F.col("words") > 0, F.lit(scale) * weight / F.col("words")).otherwise(1.0)
    plan = sources.select("from", "words", passes.alias("passes"))
    plan = plan.select(
        "*",
        F.expr("cast(floor(passes + 1e-9) as int)").alias("whole"),
        F.expr("cast(greatest(0, passes - floor(passes + 1e-9)) * words as long)").alias("quota"),
        F.greatest(F.lit(1), F.ceil(F.col("words") / BLOCK_WORDS)).alias("blocks"),
    )
    plan = kept_table(plan, "plan")
    same = F.col("d.from").eqNullSafe(F.col("p.from"))
    block = F.expr(f"d.place * blocks div {_PLACES}").alias("block")
    dealt = narrow.alias("d").join(plan.alias("p"), same).select("p.from", "d.words", "place", "quota", block)
    blocks = dealt.groupBy("from", "block", "quota").agg(F.sum("words").alias("words"))
    earlier = Window.partitionBy("from").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    cut = blocks.where("before < quota AND quota <= before + words").select("from", "block", F.expr("quota - before").alias("rest"))
    inside = dealt.alias("d").join(cut.alias("p"), same & (F.col("d.block") == F.col("p.block"))).select("d.*", "rest")
    running = F.sum("words").over(Window.partitionBy("from").orderBy("place"))  # one block of each source
    ends = inside.withColumn("sum", running).groupBy("from").agg(
        F.coalesce(F.max(F.expr("CASE WHEN sum <= rest THEN place END")), F.min("place") - 1).alias("end")
    )
    plan = plan.alias("d").join(ends.alias("p"), same, "left")
    plan = plan.select("d.from", "passes", "whole", F.coalesce("end", F.lit(-1)).alias("end"))
    plan = kept_table(plan.withColumnsRenamed({x: f"_{x}" for x in ("from", "passes", "whole", "end")}), "plan")

    mixed = docs.withColumn("_place", place).join(plan, F.col(source).eqNullSafe(F.col("_from")))
    copies = F.expr("_whole + if(_place <= _end, 1, 0)")
    mixed = mixed.withColumn("_copies", copies).where("_copies > 0")
    mixed = mixed.withColumn("epoch", F.explode(F.expr("sequence(1, _copies)")))
    turn = F.expr(f"if(epoch > _whole, 0, pmod(xxhash64(_from, epoch), {_PLACES}))")
    within = F.pmod(F.col("_place") + turn, F.lit(_PLACES)) / _PLACES
    position = F.least((F.col("epoch") - 1 + within) / F.col("_passes"), F.lit(1.0))
    return mixed.withColumn("position", position).select(*docs.columns, "epoch", "position")


def entropy_of(weights: list[float]) -> float:
    """The entropy of a mix with these weights, to be used as a target."""
    total = sum(weights)
    return -sum(w / total * math.log(w / total) for w in weights if w)

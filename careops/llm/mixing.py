"""Mix sources to target weights, with a limit on how often a source repeats.

Each source has a weight and gives words in proportion to it, but at most
``max_epochs`` times its own size. What a clamped source cannot give is shared
out again by weight among the others until none is above its limit, like water
filling vessels of different heights. A source then takes whole repetitions of
all its documents, and of one more repetition just the part that is missing:
documents in a seeded random order until the target is reached, the last one in
part. Targets are so met to the word, however long single documents are.

Null and empty texts have size 0 and take nothing. Documents without a source
form a source of their own, the last one. Repeated rows count each; equal rows
are interchangeable. An empty table gives an empty mix. Reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.llm.tables import WORD, store
from careops.operators.ids import positions

# Documents of a source fall into this many groups by their random order; only the group where
# the target is reached is put in order.
ORDER_GROUPS = 1024


def water_level(sources: DataFrame) -> float:
    """Words per unit of weight at which all sources together give the total size.

    ``sources`` has source_size, weight and most (the limit). Only sums reach the driver.
    """
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / (weights or 1)
    while True:
        clamped = F.col("most") <= F.col("weight") * level
        given, free = sources.agg(F.sum(F.when(clamped, F.col("most")).otherwise(0)),
                                  F.sum(F.when(clamped, 0).otherwise(F.col("weight")))).first()
        raised = (total - given) / free if free else level
        if raised <= level:
            return level
        level = raised


def source_targets(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source: its size and target; weights repeat over the sources in order of code points, null last."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = positions(sizes, [F.asc_nulls_last("source")], "place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = store(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * max_epochs).cast("double").alias("most")), "mix-sources")
    level = water_level(sources)
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repetitions, and the group in which the remaining words run out."""
    groups = sized.groupBy("source", "group").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("group"))
    targets = targets.withColumn("goal", F.round("target").cast("long"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("goal") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "part", F.col("goal") - F.col("epochs") * F.col("source_size")).withColumnRenamed("source", "of_source")
    reached = groups.withColumn("upto", upto).join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    cut = F.min(F.when(F.col("upto") > F.col("part"), F.struct("group", (F.col("upto") - F.col("words")).alias("before"))))
    return store(reached.groupBy("of_source", "source_size", "target", "epochs", "part").agg(cut.alias("cut")), "mix-cuts")


def _order(seed: int, doc_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def _take(rows: DataFrame, cuts: DataFrame, ties: Sequence[str]) -> DataFrame:
    """``rows`` (source, size, order, group and others) with source_size, target and taken."""
    joined = rows.join(cuts, rows["source"].eqNullSafe(cuts["of_source"]))
    at_cut = F.col("group") == F.col("cut.group")
    whole = F.when(F.col("cut").isNull() | (F.col("group") < F.col("cut.group")), F.col("size")).otherwise(0)
    within = Window.partitionBy("source").orderBy("order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("cut.before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("part") - before))
    clear = joined.where(F.coalesce(~at_cut, F.lit(True))).withColumn("extra", whole)
    parted = joined.where(at_cut).withColumn("extra", extra)
    return clear.unionByName(parted).withColumn("taken", (F.col("epochs") * F.col("size") + F.col("extra")).cast("long"))


def _sized(docs: DataFrame, doc_id: str, source: str, text: str, seed: int) -> DataFrame:
    order = _order(seed, F.col(doc_id))
    return docs.withColumns({
        "source": F.col(source), "size": F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"),
        "order": order, "group": F.pmod(F.shiftrightunsigned(order, 40), F.lit(ORDER_GROUPS)).cast("int")})


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """Of every document its size, its source's size and target, and the words that the mix takes from it."""
    sized = _sized(docs.select("doc_id", "source", "text"), "doc_id", "source", "text", seed)
    sized = store(sized.withColumn("tie", F.xxhash64("text")).drop("text"), "mix-sizes")
    cuts = _cuts(sized, source_targets(sized, weights, max_epochs))
    return _take(sized, cuts, ["doc_id", "size", "tie"]).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed documents themselves, one row per repetition, with the columns of ``docs``.

    A document taken in part keeps its text up to the end of its last word taken.
    """
    # Columns travel under names of their own, so none can clash with the mix's.
    own = {f"own_{i}": name for i, name in enumerate(docs.columns)}
    by_name = {name: alias for alias, name in own.items()}
    carried = _sized(docs.toDF(*own), by_name["doc_id"], by_name["source"], by_name["text"], seed)
    sized = store(carried.select("source", "size", "group"), "mix-sizes")
    cuts = _cuts(sized, source_targets(sized, weights, max_epochs))
    taken = _take(carried, cuts, [by_name["doc_id"], "size", by_name["text"]])
    copies = taken.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), ((F.col("taken") - 1) / F.col("size")).cast("int"))))
    left = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    text = F.col(by_name["text"])
    # Each word with the white space before it.
    words = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    part = F.when(left < F.col("size"), F.array_join(F.slice(words, 1, left), "")).otherwise(text)
    changed = {by_name["text"]: part}
    if "n_chars" in by_name:
        n_chars = F.col(by_name["n_chars"])
        changed[by_name["n_chars"]] = F.when(left < F.col("size"), F.length(part)).otherwise(n_chars).cast(docs.schema["n_chars"].dataType)
    return copies.select(*(changed.get(alias, F.col(alias)).alias(name) for alias, name in own.items()))

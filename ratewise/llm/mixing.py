"""Mixing sources of documents to target weights by systematic sampling.

A source's target is its share of all words by weight, at most three times what the
source has; what a full source can't take goes to the others by weight.  A document of
the source is then expected ``target / source size`` times.  Documents stand in line by
rising size, their expected copies are summed along the line from one random offset, and
a document is emitted once for every whole number that its own part of the sum crosses.
A line in order of size spreads the choice over short and long documents alike, so the
words taken differ from the target by no more than a longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import checkpointed
from ratewise.llm.words import word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# A line is cut into size classes, and those by a hash of the id, so that no window holds a whole source.
SIZE_STEPS_PER_DOUBLING = 8
CUTS = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_no, source_size, target`` for the sources of ``sizes(source, size)``.

    Sources take the weights in turn, by code point order with null last.
    """
    cycle = F.array(*map(F.lit, weights))
    line = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(line))
              .withColumn("weight", F.element_at(cycle, ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * most_repeats))
    # From the source that fills first: with all before it full, what is the level of words per weight for the rest?
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("source_size").over(Window.partitionBy())
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = totals.withColumn("level", (total - before) / left).withColumn("order", F.row_number().over(filling))
    open_order = F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("order"))
    level = F.coalesce(F.min_by("level", open_order).over(Window.partitionBy()), F.lit(0.0))
    return levels.select("source", "source_no", "source_size",
                         F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def _copies(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """The plan of the mix, with the source and a hash of the text of every row."""
    sizes = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                     word_count(F.col(text_col)).alias("size"),
                                     F.xxhash64(text_col).alias("text_hash")))
    targets = checkpointed(source_targets(sizes))
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("step", F.floor(SIZE_STEPS_PER_DOUBLING * F.log2(F.col("size") + 1)))
              .withColumn("cut", F.pmod(F.xxhash64("doc_id"), F.lit(CUTS))))
    part = ["source_no", "step", "cut"]
    ahead = Window.partitionBy("source_no").orderBy("step", "cut").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*part).count()
              .select(*part, F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start")))
    place = F.col("start") + F.row_number().over(Window.partitionBy(*part).orderBy("size", "doc_id", "text_hash"))
    expected = F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Whole copies go to every document; the rest of the expectation, below one, decides about one more.
    rest = expected - F.floor(expected)
    crossed = F.floor(offset + rest * F.col("place")) - F.floor(offset + rest * (F.col("place") - 1))
    return (placed.join(starts, part).withColumn("place", place)
            .select("doc_id", "source", "text_hash", "size", "source_size", "target", (F.floor(expected) + crossed).alias("copies")))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 11) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every document: how often the mix repeats it.

    Null and empty texts have size 0.  A source without words has target 0.  Repeated rows are
    placed one by one.  The same documents and seed give the same copies on every run.
    """
    return _copies(docs, id_col, text_col, source_col, seed).drop("source", "text_hash")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 11) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan_mix`` says; rows without an id are left out.

    Different rows may share an id: they are told apart by their source and text.
    """
    line = Window.partitionBy("doc_id").orderBy("source", "text_hash")
    planned = checkpointed(
        _copies(docs, id_col, text_col, source_col, seed).where("doc_id is not null")
        .select("doc_id", "copies", F.row_number().over(line).alias("nth"),
                F.count(F.lit(1)).over(Window.partitionBy("doc_id")).alias("rows")))
    # A row travels in one column, so that no name of the table can clash.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"))
    mixed = rows.join(planned.where("rows = 1 and copies > 0"), "doc_id").select("row", "copies")
    shared = planned.where("rows > 1")
    if not shared.isEmpty():
        numbered = rows.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("nth", F.row_number().over(line))
        mixed = mixed.unionByName(numbered.join(shared.where("copies > 0"), ["doc_id", "nth"]).select("row", "copies"))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")

"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

Every row is a leaf, and every source has a tree of its own over its leaves in order of
their id.  A node carries the interval of leaf ranks that it covers, so intervals of
a tree are nested.  An ancestor of a node is found among the nodes of one level by the bucket
of ranks that both lie in, and a node's siblings are what its parent's interval covers
besides its own.  The roots of all sources are the leaves of one more tree, whose root
stands for the dataset.

Digests are SHA-256 in lowercase hex; a node's digest is that of its children's digests in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import checkpointed

FAN_OUT = 3
ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

STEP = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str] = ROW_COLUMNS) -> Column:
    """The digest of a row: of every column ``-`` for a null, else its length in bytes, ``:`` and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)), 256)


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with the interval of the one rank each covers in its ``tree``, and the tree's ``size``.

    Rows are cut into ranges in order, so that no window holds a whole tree.
    """
    cut = checkpointed(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    counts = cut.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    ahead = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("tree").alias("start_tree"), F.col("part").alias("start_part"),
                           F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("start"),
                           F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (cut.select("*", place.alias("place"))
            .join(starts, F.expr("part = start_part and tree <=> start_tree"))
            .selectExpr(*leaves.columns, "size", "start + place - 1 as low", "start + place as high"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The level above ``nodes``; its nodes cover up to ``width`` ranks and list their children."""
    return (nodes.where("size > 1").groupBy("tree", F.expr(f"low div {width}").alias("bucket"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                 F.ceil(F.first("size") / FAN_OUT).alias("size"),
                 F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)).drop("bucket"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves``, from the leaves up."""
    levels = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(checkpointed(_parents(levels[-1], FAN_OUT ** len(levels))))
        size = -(-size // FAN_OUT)
    return levels


def _with_steps(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes``, all of the lowest of ``levels``, with ``steps`` (siblings on the way up) and the ``top`` of their tree."""
    above = None
    for height in range(len(levels) - 1, -1, -1):
        here = levels[height] if height else nodes
        if above is None:
            above = here.selectExpr("*", f"cast(array() as {STEP}) as steps", "digest as top")
            continue
        parents = above.selectExpr("tree as parent_tree", "low as parent_low", "high as parent_high",
                                   "children as family", "steps as more", "top as parent_top")
        width = FAN_OUT ** (height + 1)
        joined = here.join(parents, F.expr(f"tree <=> parent_tree and low div {width} = parent_low div {width} "
                                           "and parent_low <= low and high <= parent_high"), "left")
        # A node without a parent is the root of its tree.
        above = joined.selectExpr(
            *here.columns, "coalesce(parent_top, digest) as top",
            f"""if(parent_low is null, cast(array() as {STEP}), concat(array(struct(
                array_join(filter(family, child -> child.high <= low).digest, '') as before,
                array_join(filter(family, child -> child.low >= high).digest, '') as after)), more)) as steps""")
    return above


@dataclass(frozen=True)
class Manifest:
    """The stored trees of a dataset.

    ``levels[0]`` has one row for each row of the dataset: ``id, copy, tree`` (its source), the interval
    ``low, high``, the ``size`` of its tree and its ``digest``.  Higher levels hold ``tree, low, high,
    size, digest`` and their ``children``.  ``source_levels`` is the tree over the roots of all sources.
    """

    columns: tuple[str, ...]
    id_col: str
    levels: list[DataFrame]
    source_levels: list[DataFrame]


def _numbered(digests: DataFrame) -> DataFrame:
    """``digests`` with a number, ``copy``, for rows that share an ``id``, in order of their digests."""
    return digests.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("digest")))


def build_manifest(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                   columns: Sequence[str] = ROW_COLUMNS) -> Manifest:
    """The manifest of all rows of ``docs`` over ``columns``.

    Any column may be null; a null source is a source of its own, before all others, and null ids come first.
    Rows that share an id are leaves of their own, in order of their digests.  Other columns don't count.
    An empty table has a manifest without leaves.
    """
    leaves = checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("tree"),
                                      row_digest(columns).alias("digest")))
    levels = _levels(checkpointed(_ranked(_numbered(leaves), "id", "digest")))
    roots = [level.where("size = 1").select("tree", "digest") for level in levels]
    sources = roots[0]
    for more in roots[1:]:
        sources = sources.union(more)
    sources = sources.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    return Manifest(tuple(columns), id_col, levels, _levels(checkpointed(_ranked(sources, "source"))))


def proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Every leaf with its ``subroot`` (of its source), the ``root`` of all, and its ``proof``.

    A proof lists, from the leaf up to the root, the digests of the siblings before and after.
    ``leaves`` may be rows of ``manifest.levels[0]`` with more columns, which stay.
    """
    rows = _with_steps(manifest.levels[0] if leaves is None else leaves, manifest.levels).withColumnRenamed("top", "subroot")
    sources = (_with_steps(manifest.source_levels[0], manifest.source_levels)
               .select(F.col("source").alias("of_source"), F.col("steps").alias("last_steps"), F.col("top").alias("root")))
    return (rows.join(sources, F.col("tree").eqNullSafe(F.col("of_source")))
            .withColumn("proof", F.concat("steps", "last_steps")).drop("of_source", "last_steps", "steps"))


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from the digest in column ``leaf`` and a proof."""
    return F.aggregate(proof, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """One digest for all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def check_rows(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Whether ``rows``, a later copy of the dataset, still hold what the manifest says.

    Returns for every leaf ``id, copy, leaf, subroot, root, proof, folded_root, verified``.  ``folded_root`` follows from
    the row with the leaf's id as it is now, and differs from ``root`` if any of its columns changed.
    It is null, and ``verified`` false, for a row that is gone; rows that the manifest doesn't know are left out.
    """
    digests = rows.select(F.col(manifest.id_col).alias("id"), row_digest(manifest.columns).alias("digest"))
    now = _numbered(digests).toDF("now_id", "now", "now_copy")
    leaves = manifest.levels[0].join(
        now, F.col("id").eqNullSafe(F.col("now_id")) & (F.col("copy") == F.col("now_copy")), "left").drop("now_id", "now_copy")
    return (proofs(manifest, leaves).withColumn("folded_root", folded("now"))
            .select("id", "copy", F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))

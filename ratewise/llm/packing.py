"""Packing documents into training sequences of fixed length by conflict-constrained best fit.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces are placed
from long to short, each into the bin with the least room that still holds it, unless the
piece conflicts with what is in there.  A bin keeps two bitmaps: the duplicate clusters
it holds, each once only, and the sources that already have their part of the bin.  On a
conflict the search moves on to the next tighter bin, and only if none is compatible does a
new one open.

Shards of some ten thousand pieces, dealt by a hash of the id, are packed side by side.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import checkpointed
from ratewise.llm.words import word_count

SEQUENCE_WORDS = 2048
SHARD_PIECES = 10_000
PACKED = "doc_id long, piece int, start long, size int, sequence long"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of every piece, numbered from 0.

    A source may fill half of a bin, or a quarter more than its share of all words if that is
    larger.  Pieces without a cluster (None) never count as duplicates.
    """
    words: Counter = Counter()
    for size, source in zip(sizes, sources):
        words[source] += size
    total = max(1, sum(words.values()))
    part = {s: capacity * max(0.5, min(1.0, 1.25 * n / total)) for s, n in words.items()}
    source_bit = {s: 1 << i for i, s in enumerate(words)}
    repeated = [c for c, n in Counter(c for c in clusters if c is not None).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}

    rooms: dict[int, dict[int, list[int]]] = defaultdict(dict)  # room left -> full sources -> bins
    open_rooms = 0  # bit r is set while some bin has r left
    held_clusters: list[int] = []
    held_sources: list[Counter] = []
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source = sizes[item], sources[item]
        mine, copy = source_bit[source], cluster_bit.get(clusters[item], 0)
        chosen, room, full = -1, capacity, 0
        candidates = open_rooms >> size
        level = size
        while candidates and chosen < 0:
            step = (candidates & -candidates).bit_length() - 1
            level, candidates = level + step, candidates >> step
            for taken, bins in rooms[level].items():
                if not taken & mine:
                    at = next((k for k in range(len(bins) - 1, -1, -1) if not held_clusters[bins[k]] & copy), -1)
                    if at >= 0:
                        chosen, room, full = bins.pop(at), level, taken
                        break
            else:
                level, candidates = level + 1, candidates >> 1
        if chosen < 0:
            chosen = len(held_clusters)
            held_clusters.append(0)
            held_sources.append(Counter())
        elif not rooms[room][full]:
            del rooms[room][full]
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        placed[item] = chosen
        held_clusters[chosen] |= copy
        held_sources[chosen][source] += size
        if held_sources[chosen][source] >= part[source]:
            full |= mine
        left = room - size
        if left > 0:
            rooms[left].setdefault(full, []).append(chosen)
            open_rooms |= 1 << left
    return placed


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   capacity: int = SEQUENCE_WORDS, groups: DataFrame | None = None) -> DataFrame:
    """``doc_id, piece, start, size, sequence``: which words of which document fill which sequence.

    Sizes count words; ``start`` is the first word of the piece.  Documents with the same ``cluster`` in
    ``groups(doc_id, cluster)``, one row an id, are duplicates.  For documents that it doesn't list, texts are
    that are equal but for case and white space at their ends.  Null and empty texts have nothing to place.
    Repeated rows are placed one by one, in different sequences.
    """
    text = F.col(text_col)
    sized = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        word_count(text).alias("words"), F.xxhash64(F.lower(F.trim(text))).alias("cluster")).where("words > 0")
    if groups is not None:
        groups = groups.select("doc_id", F.col("cluster").alias("group"))
        sized = sized.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("group", "cluster")).drop("group")
    sized = checkpointed(sized)
    pieces = F.ceil(F.col("words") / capacity)
    shards = (sized.agg(F.coalesce(F.sum(pieces), F.lit(0))).first()[0] // SHARD_PIECES) + 1
    cut = (sized.select("*", F.explode(F.sequence(F.lit(0), (pieces - 1).cast("int"))).alias("piece"))
           .select("doc_id", "source", "cluster", "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
                   F.least(F.lit(capacity), F.col("words") - F.col("piece") * capacity).cast("int").alias("size"),
                   F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(shards))).alias("shard")))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "source", "size"]).reset_index(drop=True)
        # Any piece may repeat words of a near copy's other pieces.  Pieces of one text never meet: all but the last fill a bin.
        bins = best_fit(rows["size"].tolist(), rows["source"].tolist(), rows["cluster"].tolist(), capacity)
        rows["sequence"] = pd.Series(bins, dtype="int64") + (int(rows["shard"].iloc[0]) << 32)
        return rows[["doc_id", "piece", "start", "size", "sequence"]]

    return cut.groupBy("shard").applyInPandas(pack, PACKED)

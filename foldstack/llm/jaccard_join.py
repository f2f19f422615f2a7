"""Exact similarity join on n-gram sets with a prefix tree.

Two stages find the groups of texts that are connected by pairs whose shingle sets have
at least the asked Jaccard similarity.  Groups are exact; pairs inside a group that is
already connected need not all be compared, and neither pairs nor their number are returned.

* Candidates.  Shingles are ordered by hash and the hash range is cut into more
  segments than two similar sets can have differences, so such sets agree on at
  least one segment.  Texts that share a segment's fingerprint form clusters.  Counts
  of shingles in ranges of the order then part texts that only share a passage.
* Verification.  Inside a cluster the ordered sets are stored in a prefix tree whose
  levels are segments of the order.  Pairs of nodes are followed downwards, once for
  all sets that share a beginning; partial overlaps add up, and a pair is left as soon
  as the lengths that remain cannot reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.llm.components import connected_components, forest, join_groups
from foldstack.llm.texts import (WordHashes, byte_words, map_batches, mix, shingle_hashes,
                                 stored_for_join)
from foldstack.session import work_path

# Texts and shingles that one prefix tree holds; larger clusters are cut into blocks.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000
# One in so many texts of a large cluster's block is seen by all blocks, to meet there.
ANCHOR_EVERY = 64
# Texts whose counts are compared at once, and ranges that shingles are counted in.
BLOCK_COUNTS = 8192
MAX_RANGES = 4096
# For so many segments of a set there is one to spare, which need not be compared.
SPARE_PART = 3
# One in so many fingerprints forms the first groups of texts.
FIRST_PRINTS = 8
# Sizes of one class differ by this factor at most.
_CLASS = 1.4


def _segment(shingles: np.ndarray, segments: int) -> np.ndarray:
    """Which of equal segments of the hash range each shingle lies in, ascending."""
    return ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def segment_fingerprints(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Fingerprints of which any two sets similar enough share at least one.

    A set of n shingles and a similar one of at most n * 100 / percent belong to the
    same size class or to later ones, so a set is cut up for its own class and for all
    that a larger similar set can belong to.  For a class of sets below
    ``top``, similar sets differ in at most ``2 * top * (100 - p) / (100 + p)``
    shingles; there is one segment more, and some to spare.  As many as are to spare
    are left out of each set, those with the fewest shingles first, because texts that
    are not similar often agree on them.  The fullest segment that similar sets agree on
    is never left out of either.  A set with more empty segments than are to spare
    also gives its first shingles one by one.
    """
    size, out = len(shingles), []
    own = level = int(np.log(size) / np.log(_CLASS) + 1e-9)
    while level == own or size * 100 >= percent * _CLASS ** level * (1 - 1e-9):
        top = _CLASS ** (level + 1) * (1 + 1e-9)
        differences = int(2 * top * (100 - percent) / (100 + percent))
        spare = 1 + differences // SPARE_PART if differences else 0
        segments = differences + 1 + spare
        place = _segment(shingles, segments)
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sums = np.add.reduceat(mix(shingles + np.uint64(level)), starts)
        prints = mix(sums + place[starts] * np.uint64(0x9E3779B97F4A7C15))
        empty = segments - len(starts)
        fullest = np.lexsort((prints, np.diff(np.r_[starts, size])))
        out.append(prints[fullest[max(0, spare - empty):]])
        if empty > spare:
            first = size - -(-percent * size // 100) + 1
            out.append(mix(shingles[:first] ^ np.uint64(0xD6E8FEB86659FD93 + level)))
        level += 1
    return np.concatenate(out)


def range_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles lie in each of equal ranges of the order, two to four on average.

    The number of ranges is a power of two, so counts of a longer text can be added up
    to those of a shorter one.  Counts stop at 255, which only makes texts look closer.
    """
    ranges = min(MAX_RANGES, 1 << max(0, (len(shingles) // 2).bit_length() - 1))
    counts = np.bincount(_segment(shingles, ranges).astype(np.int64), minlength=ranges)
    return np.minimum(counts, 255).astype(np.uint8)


def may_be_similar(sizes: np.ndarray, counts: list[np.ndarray], asking: np.ndarray,
                   percent: int) -> np.ndarray:
    """Groups of sets that their counts allow to be similar; ``asking`` ones meet all.

    Two sets differ in at least as many shingles as their counts do.
    """
    ranges = min(map(len, counts))
    table = np.stack([np.minimum(c.reshape(ranges, -1).sum(1), 255) for c in counts]).astype(np.uint8)
    totals, columns = table.sum(1, dtype=np.int64), np.ascontiguousarray(table.T)
    group = np.arange(len(sizes))
    kind = np.uint16 if totals.max() < 1 << 16 else np.uint32
    for at in range(0, len(asking), 32):
        part = asking[at:at + 32]
        common = np.zeros((len(part), len(sizes)), kind)
        for column in columns:
            common += np.minimum(column[part, None], column)
        both = sizes[part, None] + sizes
        overlap = (both - (totals[part, None] + totals - 2 * common.astype(np.int64))) / 2
        left, right = np.nonzero(100 * overlap >= percent * (both - overlap))
        group = join_groups(group, part[left], right)
    return group


def _first_owners(prints: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text of a batch: fingerprints seen first there, and earlier owners of others."""
    if not prints:
        return []
    owner = np.repeat(np.arange(len(prints)), [len(p) for p in prints])
    values = np.concatenate(prints)
    _, first, back = np.unique(values, return_index=True, return_inverse=True)
    head = first[back]
    new = head == np.arange(len(values))
    ends = np.cumsum([len(p) for p in prints])
    return [(values[a:b][new[a:b]], np.unique(owner[head[a:b][~new[a:b]]]))
            for a, b in zip(np.r_[0, ends[:-1]], ends)]


def shingle_table(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: ``id, n_shingles, digest, counts, fingerprints, earlier``.

    ``earlier`` lists texts of the same batch that share a fingerprint; only the first
    of them keeps it, which thins out the fingerprints of large groups of copies.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        none = np.empty(0, np.uint64)
        for batch in batches:
            ids = batch.column(0)
            sets = [shingle_hashes(hashes.of(byte_words(x.as_py())), words)
                    for x in batch.column(1)]
            prints = [segment_fingerprints(s, percent) if len(s) and i.is_valid else none
                      for s, i in zip(sets, ids)]
            owners = _first_owners(prints)
            keys = ids.to_pylist()
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([range_counts(s).tobytes() for s in sets], pa.binary()),
                pa.array([new.view(np.int64) for new, _ in owners], pa.list_(pa.int64())),
                pa.array([[keys[x] for x in old if keys[x] != key]
                          for key, (_, old) in zip(keys, owners)], pa.list_(ids.type)),
            ], names=["id", "n_shingles", "digest", "counts", "fingerprints", "earlier"])

    id_type = docs.schema["id"].dataType.simpleString()
    path = work_path(docs.sparkSession, "shingles")
    map_batches(docs, scan, f"id {id_type}, n_shingles long, digest binary,"
                            f" counts binary, fingerprints array<long>, earlier array<{id_type}>"
                ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _same_fingerprint(rows: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the owners of each fingerprint.

    Every task gives at most one link for each owner, and none from an owner to itself.
    """
    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        values = table.column(0).to_numpy()
        order = np.argsort(values, kind="stable")
        values = values[order]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        sizes = np.diff(np.r_[starts, len(values)])
        shared = np.repeat(sizes > 1, sizes)
        first = np.repeat(order[starts], sizes)[shared]
        names = table.column(1)
        links = pa.table({"a": names.take(pa.array(order[shared])), "b": names.take(pa.array(first))})
        for batch in forest(links.to_batches()):
            yield batch.filter(pc.not_equal(batch["a"], batch["b"]))

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.repartition("fingerprint").mapInArrow(tie, f"a {id_type}, b {id_type}")


def _fingerprint_clusters(table: DataFrame) -> DataFrame:
    """``id, component`` of texts that fingerprints connect.

    Texts that share many fingerprints already meet in a small part of them.  Each such
    group then counts as one owner of all its fingerprints: few links are left, those
    between groups, and their number does not grow with the number of partitions.
    """
    table = table.filter("id IS NOT NULL")
    some = F.concat(F.filter("fingerprints", lambda p: p % FIRST_PRINTS == 0), F.array(F.array_min("fingerprints")))
    first = table.select(F.explode(some).alias("fingerprint"), "id").filter("fingerprint IS NOT NULL")
    near = _same_fingerprint(first).union(table.select("id", F.explode("earlier")))
    groups = connected_components(near.toDF("a", "b").repartition("a")).withColumnRenamed("node", "id")
    owners = (table.select("id", "fingerprints").join(stored_for_join(groups), "id", "left")
              .select(F.explode("fingerprints").alias("fingerprint"), F.coalesce("component", "id").alias("id")))
    # A text shares fingerprints in many partitions.  With its links side by side it is in one forest.
    links = _same_fingerprint(owners).union(groups).toDF("a", "b").repartition("a")
    return connected_components(links).withColumnRenamed("node", "id")


def _part_clusters(texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between texts of a cluster that their counts allow to be similar.

    ``texts`` has ``id, component, n_shingles, counts``.  Similar sizes belong to the
    same level or to the next, so a text is compared in its own level and the one above.
    Levels of many texts are cut into blocks, of which every two are compared.
    """
    def join(table: pa.Table) -> pa.Table:
        ids = table["id"]
        group = may_be_similar(table["n_shingles"].to_numpy(),
                               [np.frombuffer(c.as_py(), np.uint8) for c in table["counts"]],
                               np.flatnonzero(table["own"].to_numpy()), percent)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(group[linked]))})

    # A little wider than the ratio of similar sizes, so that rounding cannot part them.
    step = float(np.log(100 / percent) + 1e-6) if percent < 100 else 1.0
    own = F.floor(F.log("n_shingles") / step)
    levels = texts.select("*", F.posexplode(F.array(own, own + 1)).alias("above", "level"))
    place = ["component", "level"]
    blocks = (levels.groupBy(place).agg(F.count("*").alias("texts"), F.min("above").alias("least"))
              .filter("texts > 1 AND least = 0")
              .select(*place, (1 + F.floor(F.col("texts") / BLOCK_COUNTS)).alias("blocks")))
    block = F.pmod(F.xxhash64("id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    id_type = texts.schema["id"].dataType.simpleString()
    pair = [*place, "low", "high"]
    # Dealt by pairs of blocks: the join's own partitioning would keep a large level in one task.
    return (levels.join(stored_for_join(blocks), place).withColumn("block", block).withColumn("other", other)
            .select(*place, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "id", "n_shingles", "counts", (F.col("above") == 0).alias("own"))
            .repartition(*pair).groupBy(*pair).applyInArrow(join, f"a {id_type}, b {id_type}"))


class PrefixTree:
    """Ordered shingle sets of a block in a tree with one level per segment of the order.

    Shingles that only one set has are left out of the tree, but not of the lengths.
    Nodes of a level are numbered so that children of one node follow each other.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[place] > 1
        self.owner, self.shingle = owner[shared], (np.cumsum(count > 1) - 1)[place[shared]]
        self.width = int((count > 1).sum())
        self.levels = int(np.clip(np.median(self.sizes) // 16, 1, 32))

    def similar(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of similar sets.

        Pairs of nodes are followed level by level from the root.  The overlap of two
        segments is worked out once for all sets below the two nodes.  A pair is left
        when the shingles that remain below cannot make up for what is missing.
        """
        texts = len(self.sizes)
        node = np.zeros(texts, np.int64)
        left, right = np.zeros((2, 1), np.int64)
        overlap = np.zeros(1, np.int64)
        rest = np.bincount(self.owner, minlength=texts)
        for level in range(self.levels + 1):
            if level < self.levels:
                here = self.shingle * self.levels // max(self.width, 1) == level
                content, common = self._segments(self.owner[here], self.shingle[here])
                rest = rest - np.bincount(self.owner[here], minlength=texts)
                key = node * texts + content
            else:  # the leaves are the sets themselves
                content, common = np.zeros(texts, np.int64), np.zeros((1, 1), np.int64)
                key = node * texts + np.arange(texts)
            _, first, child = np.unique(key, return_index=True, return_inverse=True)
            starts = np.searchsorted(node[first], np.arange(node.max() + 2))
            left, right, overlap = self._children(starts, left, right, overlap)
            overlap = overlap + common[content[first][left], content[first][right]]
            least, most = np.full(len(first), self.sizes.max()), np.zeros(len(first), np.int64)
            np.minimum.at(least, child, self.sizes)
            np.maximum.at(most, child, rest)
            best = overlap + np.minimum(most[left], most[right])
            alive = 100 * best >= self.percent * (least[left] + least[right] - best)
            left, right, overlap, node = left[alive], right[alive], overlap[alive], child
        apart = left != right
        return first[left[apart]], first[right[apart]]

    def _segments(self, owner: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each set's distinct content in one segment, and how much any two contents share."""
        texts = len(self.sizes)
        prints = np.zeros(texts, np.uint64)
        np.add.at(prints, owner, mix(shingle.astype(np.uint64) + np.uint64(1)))
        _, first, content = np.unique(prints, return_index=True, return_inverse=True)
        chosen = np.isin(owner, first)
        row, column = content[owner[chosen]], shingle[chosen]
        common = np.zeros((len(first), len(first)), np.float32)
        for at in range(int(column.min()), int(column.max()) + 1, 4096) if len(column) else ():
            part = (column >= at) & (column < at + 4096)
            held = np.zeros((len(first), 4096), np.float32)
            held[row[part], column[part] - at] = 1
            common += held @ held.T
        return content, common.astype(np.int64)

    @staticmethod
    def _children(starts: np.ndarray, left: np.ndarray, right: np.ndarray,
                  overlap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of children of each pair of nodes, once."""
        wide = starts[right + 1] - starts[right]
        number = (starts[left + 1] - starts[left]) * wide
        pair = np.repeat(np.arange(len(left)), number)
        place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        a = starts[left[pair]] + place // wide[pair]
        b = starts[right[pair]] + place % wide[pair]
        once = (left[pair] != right[pair]) | (a <= b)
        return a[once], b[once], overlap[pair[once]]


def _tree_links(words: int, percent: int):
    """Links that connect the similar texts of one block (``id, text``)."""
    def join(table: pa.Table) -> pa.Table:
        hashes = WordHashes(100_000)
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        sets = [shingle_hashes(hashes.of(byte_words(table["text"][int(i)].as_py())), words)
                for i in first]
        group = join_groups(np.arange(len(ids)), *PrefixTree(sets, percent).similar())
        linked = np.flatnonzero(group != np.arange(len(ids)))
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array(ids[linked], kind), "b": pa.array(ids[group[linked]], kind)})
    return join


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row: identifier, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    identifier that links reach.  A text with fewer words is one shingle.  Null and
    empty texts have none and are linked with nothing, like rows without identifier.
    Rows that repeat an identifier stay and share its component.  Other columns are
    ignored, whatever their names.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    table = shingle_table(rows, words, percent)
    filled = table.filter("n_shingles > 0 AND id IS NOT NULL")
    firsts = filled.groupBy("digest").agg(F.min("id").alias("first"))
    copies = (filled.select("id", "digest").join(firsts, "digest").filter("id != first")
              .select(F.col("id").alias("a"), F.col("first").alias("b")))
    clusters = _fingerprint_clusters(table)
    distinct = firsts.select(F.col("first").alias("id"), "digest")
    path = work_path(spark, "cluster-counts")
    (table.select("id", "digest", "n_shingles", "counts").join(distinct, ["id", "digest"])
     .join(clusters, "id").write.parquet(path))
    sets = spark.read.parquet(path)
    clusters = connected_components(_part_clusters(sets, percent)).withColumnRenamed("node", "id")

    # Texts of clusters, one for each distinct set, cut into blocks of a bounded size.
    kept = sets.select("id", "n_shingles").join(clusters, "id")
    sizes = (kept.groupBy("component").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("all"),
                                           F.min("id").alias("anchor"))
             .filter("texts > 1").withColumn("blocks", 1 + F.floor(F.greatest(F.col("all") / BLOCK_SHINGLES,
                                                          F.col("texts") / BLOCK_TEXTS))))
    kept = kept.join(sizes, "component").select("id", "component", "blocks", "anchor")
    kept = stored_for_join(kept)
    path = work_path(spark, "similar-texts")
    (rows.join(kept, "id")
     .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).write.parquet(path))
    texts = spark.read.parquet(path)

    id_type = rows.schema["id"].dataType.simpleString()
    join, links = _tree_links(words, percent), f"a {id_type}, b {id_type}"
    anchor = (F.col("id") == F.col("anchor")) | (F.pmod(F.xxhash64("id", F.lit(1)),
                                                        F.col("blocks") * ANCHOR_EVERY) < 1)
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = (texts.withColumn("block", F.explode(
        F.when(anchor & (F.col("blocks") > 1), everywhere).otherwise(F.array("block"))))
        .select("component", "block", "id", "text")
        .groupBy("component", "block").applyInArrow(join, links))
    path = work_path(spark, "similar-links")
    first.write.parquet(path)
    found = spark.read.parquet(path)

    wide = texts.filter("blocks > 1")
    if wide.limit(1).count():
        found = found.union(_between_blocks(wide, found, join, links))
    groups = connected_components(found.union(copies))
    return (table.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))


def _between_blocks(wide: DataFrame, found: DataFrame, join, links: str) -> DataFrame:
    """Links between blocks of a large cluster that anchors did not already connect.

    Texts outside the cluster's largest group are looked up in every block, so each
    pair that could still join two groups is compared.
    """
    groups = connected_components(found).withColumnRenamed("component", "group")
    placed = (wide.drop("text").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("group", F.coalesce("group", "id")))
    counts = placed.groupBy("component", "group").count()
    main = counts.groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    placed = placed.join(main, "component").withColumn("asks", F.col("group") != F.col("main"))
    # Asking texts travel to every other block.  Two that ask meet in one direction only.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["component", "part", "block", "id"]
    asking = placed.filter("asks").withColumn("part", F.col("block"))
    parts = asking.select("component", "part").distinct()
    held = placed.join(parts, "component").filter("part < block OR (part > block AND NOT asks)")
    asked = asking.withColumn("block", every).filter("part != block")
    places = stored_for_join(held.select(columns).union(asked.select(columns)))
    return (wide.select("id", "text").join(places, "id").select(*columns, "text")
            .groupBy("component", "part", "block").applyInArrow(join, links))

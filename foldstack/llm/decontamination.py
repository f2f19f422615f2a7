"""Benchmark decontamination by size-partitioned MinHash containment search.

Items are partitioned by size.  An item's MinHash sketch is its smallest shingle
hashes, one more than a matching document may lack, so a document that contains
enough of the item shares at least one hash with the sketch.  For each partition
only document hashes below the partition's largest sketch hash are looked up.
Items found that way are verified by exact shingle containment.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.llm.texts import WordHashes, limit_batches, shingle_hashes

# Bytes of item text that one pass over the documents searches for.
BLOCK_BYTES = 16 << 20
_WORDS = re.compile(r"\w+")


def item_words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation."""
    return _WORDS.findall(text.lower()) if text else []


class ItemIndex:
    """MinHash sketches of benchmark items in partitions of doubling size."""

    def __init__(self, items: list[tuple[object, str]], words: int, containment: float):
        hashes = WordHashes()
        self.words, self.containment = words, containment
        self.keys, self.sets = [], []
        parts = defaultdict(list)
        for key, text in items:
            found = item_words(text)
            if len(found) < words:
                continue
            shingles = shingle_hashes(hashes.of(found), words)
            sketch = len(shingles) - self.needed(len(shingles)) + 1
            parts[len(shingles).bit_length()].append((len(self.keys), shingles[:sketch]))
            self.keys.append(key)
            self.sets.append(shingles)
        self.parts = []
        for _, sketches in sorted(parts.items()):
            values = np.concatenate([s for _, s in sketches])
            owners = np.concatenate([np.full(len(s), i) for i, s in sketches])
            order = np.argsort(values, kind="stable")
            self.parts.append((values[order], owners[order]))

    def needed(self, size: int) -> int:
        """Shingles that a document must share with an item of ``size``."""
        return int(np.ceil(self.containment * size - 1e-9))

    def search(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """(item, shared shingles) for the items contained in a document."""
        found = []
        for values, owners in self.parts:
            sketch = shingles[:np.searchsorted(shingles, values[-1], "right")]
            if not len(sketch):
                continue
            at = np.minimum(np.searchsorted(sketch, values), len(sketch) - 1)
            for item in np.unique(owners[sketch[at] == values]):
                own = self.sets[item]
                at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                shared = int((shingles[at] == own).sum())
                if shared >= self.needed(len(own)):
                    found.append((int(item), shared))
        return found


def contained_items(text: str, items: list[tuple[object, str]], id_type: str,
                    words: int = 5, containment: float = 0.8) -> Column:
    """Array of ``(item_id, n_shingles, n_shared)`` for the items in column ``text``."""
    index = ItemIndex(items, words, containment)
    hashes = WordHashes()

    @F.arrow_udf(f"array<struct<item_id:{id_type},n_shingles:long,n_shared:long>>")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            found = item_words(value.as_py())
            hits = (index.search(shingle_hashes(hashes.of(found), words))
                    if len(found) >= words and index.keys else [])
            out.append([{"item_id": index.keys[i], "n_shingles": len(index.sets[i]),
                         "n_shared": shared} for i, shared in hits])
        key = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string())
        return pa.array(out, pa.list_(pa.struct(
            [("item_id", key), ("n_shingles", pa.int64()), ("n_shared", pa.int64())])))

    return search.asNondeterministic()(F.col(text).cast("string"))


def mark_contained(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8,
                   text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                   out_col: str = "contained_items") -> DataFrame:
    """``docs`` with an array column of the benchmark items that each row contains.

    An item counts as contained when the document has at least ``containment`` of
    its distinct ``words``-word shingles.  Items with fewer words, or null, are never
    found; null and empty documents get an empty array; rows and other columns stay
    as they are, but a column named ``out_col`` is replaced.  Items are searched in
    blocks of ``BLOCK_BYTES`` of text, one pass over the documents for each.
    """
    limit_batches(docs.sparkSession)
    items = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    id_type = items.schema["item"].dataType.simpleString()
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found.append(contained_items(text_col, [(r.item, r.text) for r in rows.collect()],
                                     id_type, words, containment))
    return docs.withColumn(out_col, F.concat(*found) if blocks > 1 else found[0])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  **options) -> DataFrame:
    """One row per document and contained item: ids, shingle counts, containment."""
    marked = mark_contained(docs.select(id_col, F.col(options.get("text_col", "text"))),
                            items, **options)
    return (marked.select(id_col, F.explode(options.get("out_col", "contained_items")).alias("hit"))
            .select(id_col, "hit.*")
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles")))

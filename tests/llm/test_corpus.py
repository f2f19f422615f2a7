"""Ranked search, phrases and shards against plain versions on made-up texts."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldstack.llm import phrases, ranked_search, sharding


def _prose(random, words, count):
    """Made-up text with a few very common words, marks and white space of many kinds."""
    picked = np.minimum(random.zipf(1.3, count), words)
    gaps = random.choice([" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!\r\n", "; x-y:"], count)
    return "".join(f"{'Wé'[w % 2:]}{w}{gap}" for w, gap in zip(picked, gaps))


# ------------------------------------------------------------------ search

def _ranked(docs, items, count):
    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)

    found = [(key, Counter(terms(text))) for key, text in docs]
    n = sum(1 for _, tf in found if tf)
    length = sum(sum(tf.values()) for _, tf in found)
    df = Counter(term for _, tf in found for term in tf)
    result = set()
    for item, text in set(items):
        scores = []
        for key, tf in found:
            m = 75 + 25 * sum(tf.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * tf[t] // (1000 * tf[t] + 12 * m)) for t in terms(text) if t in tf)
            if score:
                scores.append((-score, key))
        result |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:count], 1)}
    return result


@pytest.mark.parametrize("segment, block", [(4_000_000, 1 << 20), (900, 300)])
def test_search_equals_scoring_every_document(spark, monkeypatch, segment, block):
    for name, value in {"SEGMENT_WORDS": segment, "BLOCK_BYTES": block, "FIRST_READ": 4}.items():
        monkeypatch.setattr(ranked_search, name, value)
    random = np.random.default_rng(3)
    docs = [(i, _prose(random, 300, int(random.integers(1, 90)))) for i in range(400)]
    docs += [(1000 - i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "?! -"), (2003, "w5 " * 9000)]
    items = [(i, _prose(random, 300, 12)) for i in range(15)] + [(50, docs[7][1]), (50, docs[7][1]),
                                                                 (51, None), (52, "..."), (53, "nowhere")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search_documents(rows, asked, count=6)
    assert {tuple(row) for row in found.collect()} == _ranked(docs, items, 6)


def test_resolve_reads_only_what_it_needs():
    first = (np.arange(1000), np.arange(1000, 0, -1) * 1000)
    docs, scores = ranked_search.resolve([first], 1000, 3)
    assert set(zip(docs.tolist(), scores.tolist())) >= {(0, 1_000_000), (1, 999_000), (2, 998_000)}
    assert len(docs) < 600


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id int, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.search_documents(docs, items).collect()][0][:3] == (1, 1, 1)


# ------------------------------------------------------------------ phrases

def _collocations(docs, least, longest):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = {}
    for lang, f in counts.items():
        frequent = [p for p in f if f[p] >= least and len(p) > 1]
        inner = {q[i:j]: max(f[r] for r in frequent if q[i:j] in [r[a:a + j - i] for a in range(len(r))] and len(r) > j - i)
                 for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q)}
        for p in frequent:
            if inner.get(p, 0) < f[p]:
                cuts = [(1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                        for k in range(1, len(p))]
                score, _, l, r = min(cuts)
                result[lang, " ".join(p)] = (f[p], l, r, totals[lang], score)
    return result


@pytest.mark.parametrize("run", [1_500_000, 500])
def test_collocations_equal_plain_counts(spark, monkeypatch, run):
    monkeypatch.setattr(phrases, "RUN_WORDS", run)
    random = np.random.default_rng(5)
    docs = [(random.choice(["en", "fr"]), _prose(random, 40, int(random.integers(1, 60)))) for _ in range(150)]
    docs += [("en", "New York, new york city hall. a a a a a")] * 12
    docs += [(None, "one two three four five six " * 9), (None, None), ("en", ""), ("de", " .;\n")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(4)
    found = phrases.collocations(rows, min_count=8)
    assert {(r.grp, r.phrase): tuple(r)[2:] for r in found.collect()} == _collocations(docs, 8, 5)
    best = phrases.top_collocations(rows, count=5, min_count=8).collect()
    for lang in {r.grp for r in best}:
        ranked = [r for r in best if r.grp == lang]
        order = sorted((-v[4], -v[0], p.encode()) for (g, p), v in _collocations(docs, 8, 5).items() if g == lang)
        assert [(-r.score, -r.a, r.phrase.encode()) for r in sorted(ranked, key=lambda r: r.rank)] == order[:5]


def test_collocations_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.top_collocations(docs).count() == 0


def test_stored_files_of_phrases_stay_small(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "work_path", lambda spark, name: str(tmp_path / name))
    docs = spark.createDataFrame([(f"l{i}", "one two three") for i in range(30)], "lang string, text string")
    phrases.frequent_phrases(docs.coalesce(1), min_count=1, max_words=2)
    for words in (1, 2):
        runs = spark.read.parquet(str(tmp_path / "phrases" / f"relation-{words}"))
        files = [row["count"] for row in runs.groupBy(F.input_file_name()).count().collect()]
        assert sum(files) == 30 and max(files) <= 4


# ------------------------------------------------------------------ shards

def _jump(key, shards):
    """The published loop, one key at a time."""
    place, ahead = -1, 0
    while ahead < shards:
        place = ahead
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        ahead = int((place + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return place


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    assert before[:500].tolist() == [_jump(int(k), 8) for k in keys[:500]]
    moved = before != after
    assert set(after[moved]) == {8} and abs(moved.mean() - 1 / 9) < 0.01
    assert (np.abs(np.bincount(before) / len(keys) - 1 / 8) < 0.01).all()
    assert not sharding.jump_hash(keys, 1).any()


def test_manifest_numbers_every_shard_without_gaps(spark, odd_docs):
    docs = odd_docs.unionByName(spark.range(3000).selectExpr("id + 10 AS doc_id", "'é' AS text", "'x' AS id"))
    docs = docs.union(spark.createDataFrame([(None, f"t{i}", "x") for i in range(50)], docs.schema))
    rows = sharding.shard_manifest(docs.withColumn("shard", F.lit("x")).repartition(5), 8).collect()
    assert len(rows) == docs.count()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len({r.shard for r in rows if r.doc_id == 4}) == 1 and len({r.shard for r in rows if r.doc_id is None}) > 1
    expected = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    assert sharding.shard_manifest(docs.limit(0), 8).count() == 0


def test_written_shards_hold_whole_rows(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    placed = {r.doc_id: r.shard for r in sharding.shard_manifest(odd_docs, 4).collect()}
    assert sorted(map(str, back.select("doc_id", "text", "id").collect())) == sorted(map(str, odd_docs.collect()))
    assert all(placed[r.doc_id] == r.shard for r in back.collect())


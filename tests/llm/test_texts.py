"""Token counts, packing, language model, licences, secrets and personal data."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldstack.llm import language_model, licenses, packing, queries, secrets, token_counts


def test_token_counts_equal_the_library(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.token_counts(odd_docs, path, limit=3).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert [r.n_tokens for r in rows] == [len(library.encode(t, add_special_tokens=False)) for t in texts]
    assert [r.n_bytes for r in rows] == [len(t.encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 3) for r in rows)


def test_packed_pieces_give_back_every_document(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs.dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, size=64, open_windows=2).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in docs.collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in sorted(pieces[row.doc_id], key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:at].tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_language_scores_against_plain_counts(spark, monkeypatch):
    # Small chunks and parts, so that counts travel between several of each.
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 300)
    monkeypatch.setattr(language_model, "PART_BYTES", 500)
    monkeypatch.setattr(language_model, "SLICE", 40)
    random = np.random.default_rng(3)
    words = [f"w{n}" for n in range(12)]
    texts = [" ".join(words[(s + i * i) % 12] for i in range(random.integers(1, 30)))
             for s in random.integers(0, 12, 120)]
    rows = [*enumerate(texts), (900, None), (901, " "), (902, "Never SEEN w1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 100).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i < 100 for w in t)
    total, size = sum(counts.values()), len(counts)
    for i, text in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in text)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
        assert found[i].n_known == sum(w in counts for w in text)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(text), total)
    held_out = [found[i] for i in range(100, 120)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_licence_rules_need_their_sentences_in_order(spark):
    bsd = [licenses.SENTENCES[f"bsd-{x}"] for x in ("redistribution", "source", "binary", "names")]
    texts = ["Text here.\nLicensed under the APACHE License, Version 2.0.\nMore", "\n".join(bsd),
             " ".join(bsd[:3]), " ".join(bsd[::-1]), "no licence", "", None,
             "some line\nReleased under the MIT License. Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [sorted(r.licenses) for r in licenses.find_licenses(docs).collect()]
    assert found == [["Apache-2.0"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], [], [], [],
                     ["CC-BY-NC-4.0", "MIT"]]
    cue = re.compile(licenses.CUES)
    known = {"apache-compliance": "License"}
    assert all(cue.search(t) or name in known for name, t in licenses.SENTENCES.items())


def test_long_notice_files(spark):
    names = ("redistribution", "source", "binary")
    notices = "\n\n".join(licenses.SENTENCES[f"bsd-{x}"] for x in names * 2000)
    docs = spark.createDataFrame([(notices,)], "text string")
    start = time.monotonic()
    assert licenses.find_licenses(docs).first().licenses == ["BSD-2-Clause"]
    assert time.monotonic() - start < 60


MIT = """Copyright (c) 2020 A. Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
APACHE = """Copyright 2020 A. Name

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, {version}.

This program is distributed in the hope that it will be useful.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
BSD = """Copyright (c) 2020, A. Name

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{names}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_usual_wording_of_every_licence(spark):
    later = "either version 3 of the License, or\n(at your option) any later version"
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    wordings = [
        ("MIT", f"MIT License\n\n{MIT}"), ("MIT", f"The MIT License (MIT)\n\n{MIT}"), ("MIT", MIT),
        ("MIT", "Released under the\nMIT License."), ("MIT", "Licensed under the MIT License."),
        ("Apache-2.0", APACHE), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("GPL-3.0-or-later", GPL.format(version=later)), ("GPL-3.0-only", GPL.format(version="version 3")),
        ("BSD-2-Clause", BSD.format(names="")), ("BSD-3-Clause", BSD.format(names=NAMES)),
        ("CC-BY-4.0", creative.format("Attribution")),
        ("CC-BY-SA-4.0", creative.format("Attribution-ShareAlike")),
        ("CC-BY-NC-4.0", creative.format("Attribution-NonCommercial"))]
    assert {name for name, _ in wordings} == {name for name, _ in licenses.RULES}
    rows = []
    for name, text in wordings:
        rows.append((name, text))
        for first, mark, last in (("", "# ", ""), ("/*\n", " * ", "\n */"), ("", "// ", "")):
            lines = [(mark + line).rstrip() for line in text.split("\n")]
            rows.append((name, first + "\n".join(lines) + last + "\nint x = 1;"))
    docs = spark.createDataFrame(rows, "name string, text string")
    assert [(r.name, r.licenses) for r in licenses.find_licenses(docs).collect()] == [
        (name, [name]) for name, _ in rows]


def test_secrets_and_linked_parts(spark):
    # Credentials made up for the test.
    random = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"
    texts = [f"é password = 'abcd1234' token: short AKIA{'A1' * 8} {'0f' * 20}", None, "",
             f"lonely {random} here", f"ASIA{'B2' * 8} and {random} at https://api.example.com/v1",
             "secret: token: abcdefghijk"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = secrets.find_secrets(docs).collect()
    spans = [[(s.kind, texts[i][s.start:s.end]) for s in r.secrets] for i, r in enumerate(found)]
    assert spans[0] == [("assign", "password = 'abcd1234"), ("access", "AKIA" + "A1" * 8),
                        ("hex", "0f" * 20)]
    assert spans[1:4] == [[], [], []]
    assert [kind for kind, _ in spans[4]] == ["linked_id", "linked_secret", "linked_endpoint"]
    assert spans[5] == []  # the short match uses up the second name
    masked = [r.text for r in secrets.redact_secrets(docs).collect()]
    assert masked[0] == "é [SECRET]' token: short [SECRET] [SECRET]"
    assert masked[1:4] == texts[1:4]


def test_secrets_of_texts_with_many_matches_equal_a_comparison_of_all_pairs(spark):
    # Credentials made up for the test.
    parts = ["AKIA" + "A1" * 8, "ASIA" + "B2" * 8, "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12", "0f" * 20,
             "password = 'abcd1234'", "token: short", "https://api.example.com/v1", "é漢", "plain words " * 9,
             "https://api.example.com/AKIA" + "A1" * 8]
    random = np.random.default_rng(4)
    texts = [" ".join(random.choice(parts, n)) for n in (0, 1, 5, 20, 20, 20, 60, 900)]
    patterns = [secrets.ASSIGN.replace("(?i:", "(?:"), secrets.ACCESS, secrets.HEX, secrets.WEAK_ACCESS,
                secrets.WEAK_SECRET, secrets.ENDPOINT]

    def expected(text: str) -> list[tuple[int, int, int]]:
        spans = [(m.start(), rank, m.end()) for rank, pattern in enumerate(patterns)
                 for m in re.finditer(pattern, text, re.ASCII) if rank or len(m[1]) >= 8]

        def near(span, ranks, scope):
            return any(s[1] in ranks and s[0] <= span[2] + scope and span[0] <= s[2] + scope for s in spans)

        needs = {3: [(0, 2, 4)], 4: [(1, 3)], 5: [(0, 2, 4), (1, 3)]}
        return sorted(s for s in spans if s[1] < 3 or not near(s, (0, 1, 2), -1)
                      and all(near(s, ranks, 30) for ranks in needs[s[1]]))

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: [(s.start, s.rank, s.end) for s in r.secrets]
             for r in secrets.find_secrets(docs, scope=30).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}
    assert len(found[7]) > 512

    def masked(text: str) -> str:
        out, at = [], 0
        for start, _, end in secrets_of[text]:
            if start >= at:
                out += [text[at:start], "[SECRET]"]
            at = max(at, end)
        return "".join(out) + text[at:]

    secrets_of = {texts[r.doc_id]: [(s.start, s.rank, s.end) for s in r.secrets]
                  for r in secrets.find_secrets(docs).collect()}
    assert {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()} == {
        i: masked(t) for i, t in enumerate(texts)}


def test_secret_report_of_stored_documents(spark, tmp_path):
    # Credentials made up for the test.
    texts = [None, "", f"é password = 'abcd1234' {'0f' * 20}", f"AKIA{'A1' * 8} token: abcdefgh"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(0, 0, 0), (0, 0, 0), (1, 0, 1), (1, 1, 0)]
    assert [r.spans for r in rows] == ["", "", "assign:2:22,hex:24:64", "access:0:20,assign:21:36"]
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(r.spans.encode()).hexdigest() for r in rows]


def test_ngrams_are_handed_over_in_small_batches(monkeypatch):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 2000)
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(40)]
    rows = pa.RecordBatch.from_arrays([pa.array([i % 8 for i in range(40)], pa.int64()), pa.array([True] * 40), pa.array(texts)],
                                      names=["chunk", "known", "text"])
    batches = list(language_model._questions(4)(iter([rows])))
    assert len(batches) > 8 and max(b.nbytes for b in batches) < 6000
    counted = sum(np.frombuffer(x, "<u4").sum() for b in batches for x in b.column("word_counts").to_pylist())
    assert counted == 40 * 51

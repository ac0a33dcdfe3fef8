"""The corpus operators on small tables with odd rows, against plain rules.

All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from dealflow.llm import byte_bpe, exact_dedup, language, licenses, mixing, quality, sharding, simhash, token_store, top_k
from dealflow.llm.vocabularies import tokenizer_file
from dealflow.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, shard string"
BASE = " ".join(f"word{i}" for i in range(400))
ROWS = [
    (1, "Hello, it's 3 words. ", "en", "a", 1, "x"), (2, "Hello, it's 3 words. ", None, "a", 2, None),
    (3, None, "en", None, 3, ""), (4, "", None, "b", None, None), (4, "", None, "b", None, None),
    (5, BASE, "en", "b", 5, None), (6, BASE + " more", "en", "c", 6, None),
    (7, "é'll 　 日本語\n\n" * 3000, "fr", "c", 7, None), (None, "no id", "en", "a", 8, None),
]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def expected(sql: str, root: str, table: str) -> list[tuple]:
    return duckdb.connect().execute(sql.replace(f"FROM {table}", f"FROM '{root}/{table}.parquet'")).fetchall()


def test_exact_duplicates_match_sql(spark, odd, docs, none):
    found = exact_dedup.exact_duplicate_report(spark, odd).collect()
    assert sorted(map(tuple, found)) == sorted(expected(exact_dedup.EXACT_DUPLICATES_SQL, odd, "documents"))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 7]
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_dropping_copies_keeps_every_text(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (2, "a", "y"), (2, "a", "y"), (None, "a", "z"), (None, "c", None), (3, None, "x"), (4, "", "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, _text string")
    kept = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert kept(exact_dedup.drop_exact_duplicates(frame)) == sorted([(1, "a", "x"), (1, "b", "x"), (None, "c", None), (3, None, "x")], key=str)
    assert kept(exact_dedup.drop_exact_duplicates(frame, keep="largest")) == sorted([(1, "b", "x"), (2, "a", "y"), (None, "c", None), (4, "", "x")], key=str)
    near = [(1, BASE, "x"), (1, "other words here", "x"), (2, BASE + " more", "x"), (None, BASE, "x"), (None, "and others there", None)]
    frame = spark.createDataFrame(near, "doc_id bigint, text string, h string")
    assert kept(simhash.drop_near_duplicates(frame)) == sorted([near[0], near[1], near[4]], key=str)


def test_dropping_near_copies_keeps_one_of_repeated_rows(spark):
    rows = [(None, BASE, "x"), (None, BASE, "x"), (None, BASE, "y"), (7, "other words here", "x"), (7, "other words here", "x"), (8, "and others there", "z")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, h string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, BASE), (7, "other words here"), (8, "and others there")]


def test_nearest_embeddings_match_sql(spark, odd):
    found = top_k.nearest_embeddings(spark, odd).collect()
    assert sorted(map(tuple, found)) == sorted(expected(top_k.NEAREST_EMBEDDINGS_SQL, odd, "embeddings"))


def test_near_duplicates_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centre = int(draw.integers(1 << 62))
    crowd = {centre} | {centre ^ sum(1 << int(b) for b in set(draw.integers(0, 64, 2 + i % 4))) for i in range(300)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in crowd)
    label = {v: v for v in values}
    for _ in range(12):
        for a in values:
            label[a] = min(label[b] for b in values if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3)
    frame = spark.createDataFrame([(v,) for v in values], "f bigint")
    for limit in (500, 20):
        groups = dict(map(tuple, connected_components(simhash.near_links(frame, crowd=limit)).collect()))
        assert {v: groups.get(v, v) for v in values} == label


def test_near_links_of_a_dense_crowd(spark):
    """Every link, and no other, whatever the size of groups that is allowed."""
    centre, single = 0x9234_5678_9ABC_DEF1, [1 << b for b in range(64)]
    values = np.array(sorted({centre, *(centre ^ a ^ b for a in single[::3] for b in single)}), np.uint64)
    rows, columns = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 3)
    signed = values.astype(np.int64)
    want = {(a, b) for a, b in zip(signed[rows].tolist(), signed[columns].tolist()) if a < b}
    frame = spark.createDataFrame([(v,) for v in signed.tolist()], "f bigint")
    for crowd in (500, 30):
        assert set(map(tuple, simhash.near_links(frame, crowd=crowd).collect())) == want


def test_near_duplicates_of_odd_rows(docs, none):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    by_id = {r.doc_id: r for r in found}
    assert by_id[2].component_id == 1 and by_id[6].component_id == 5
    assert by_id[4].component_id == 3 and by_id[3].fingerprint == "0" * 16
    assert simhash.drop_near_duplicates(none).count() == 0


def test_shards(docs, none):
    found = sharding.shard_by_bytes(docs, 3).collect()
    assert len(found) == len(ROWS)
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(none, 3).count() == 0


def test_shards_split_a_hot_text_evenly(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'same text', concat('text ', id)) AS text")
    sizes = [r["b"] for r in sharding.shard_by_bytes(rows, 10).groupBy("shard").agg({"size": "sum"}).toDF("shard", "b").collect()]
    assert len(sizes) == 10 and max(sizes) < 1.03 * sum(sizes) / 10


def test_document_shards(spark, sf001):
    """Equal texts together, slots without gaps, sizes near equal."""
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = sharding.document_shards(spark, sf001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    place, slots, sizes = {}, {}, Counter()
    for r in found:
        place.setdefault(texts[r.doc_id], set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(shards) == 1 for shards in place.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(24))
    even = sum(sizes.values()) / 24
    assert all(abs(size - even) <= 0.12 * even + max(map(len, texts.values())) for size in sizes.values())


def test_near_duplicate_groups(spark, odd):
    """Fingerprints bit by bit, and groups by all pairs."""
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    prints = {}
    for text in {t for _, t in texts}:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[text] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    values = np.array(sorted(set(prints.values())), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    smallest = {v: min(i for i, t in texts if prints[t] == v) for v in values.tolist()}
    label = np.array([smallest[v] for v in values.tolist()])
    while (lower := np.where(near, label, label.max()).min(axis=1)).tolist() != label.tolist():
        label = lower
    group = dict(zip(values.tolist(), label.tolist()))
    want = Counter((i, f"{prints[t]:016x}", group[prints[t]]) for i, t in texts)
    assert Counter(map(tuple, simhash.near_duplicate_groups(spark, odd).collect())) == want


def test_token_reports_equal_the_libraries(spark, odd):
    from tokenizers import Tokenizer

    texts = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()))
    encode, at, want = Tokenizer.from_buffer(tokenizer_file("word_bpe_49k.json")).encode, 0, []
    for doc_id, text in texts:
        ids = np.array([*encode(text, add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    found = token_store.document_tokens(spark, odd).sort("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(want)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found]).tolist()][:-1]

    ranks = byte_bpe.load_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken")).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for doc_id, text in texts:
        ids = np.array(library.encode_ordinary(text), "<u4")
        want[doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, byte_bpe.document_token_digests(spark, odd).collect())) == want


def test_byte_bpe_round_trip(docs, none):
    lines = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.load_vocabulary(lines).ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, lines, decode=True)
    for row in encoded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    again = byte_bpe.decode_tokens(encoded.drop("decoded"), lines)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in again.collect())
    assert byte_bpe.encode_texts(none, lines).count() == 0


def test_token_file_random_access():
    draw = np.random.default_rng(2)
    parts = [draw.integers(0, 1 << int(bits), n).astype("<u4") for bits, n in zip(draw.integers(1, 32, 40), draw.integers(0, 900, 40))]
    file = token_store.TokenFile(pa.BufferReader(token_store.pack_tokens([None, *range(39)], [p.tobytes() for p in parts])))
    whole = np.concatenate(parts)
    assert file.doc_ids[:2] == [None, 0]
    assert all((file.document(i) == p).all() for i, p in enumerate(parts))
    for start, stop in np.sort(draw.integers(0, len(whole), (200, 2)), axis=1):
        assert (file.tokens(start, stop) == whole[start:stop]).all()


def test_token_files_equal_the_library(spark, docs, scratch):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json")
    encode = Tokenizer.from_buffer(content).encode
    token_store.write_tokens(docs, f"file://{scratch}/tokens", content, end_id=1, file_tokens=50)
    found = token_store.read_tokens(spark, f"file://{scratch}/tokens").sort("start").collect()
    at = 0
    for row, (doc_id, text, *_) in zip(found, sorted(ROWS, key=lambda r: r[0] or -1), strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


def test_mix(docs, none):
    assert mixing.mix_targets([10, 100, 100], [5, 2, 1]) == [20, pytest.approx(590 / 3), pytest.approx(295 / 3)]
    dealt = mixing.deal_blocks([7, 100, 0, 33], 6, seed=1)
    assert dealt.sum(axis=0).tolist() == [7, 100, 0, 33] and np.ptp(dealt.sum(axis=1)) <= 2
    targets = mixing.source_targets(docs, (5, 2, 1))
    mixed = [sorted(map(str, mixing.mix_sources(docs, targets).collect())) for _ in range(2)]
    assert mixed[0] == mixed[1] and mixed[0]
    taken = mixing.mix_sources(docs, targets, shards=5).groupBy("source").agg({"words": "sum"}).toDF("source", "words").collect()
    wanted = {r.source: r.target for r in targets.collect()}
    assert all(abs(r.words - wanted[r.source]) <= 9000 for r in taken)
    assert mixing.mix_sources(none, mixing.source_targets(none, (1,))).count() == 0


def test_mix_repeats_a_source_as_often_as_its_target_asks(spark):
    rows = spark.range(40).selectExpr("id AS doc_id", "if(id < 10, 'a', 'b') AS source", "'four words of text' AS text")
    targets = spark.createDataFrame([("a", 0, 40, 300.0), ("b", 1, 120, 60.0)], "source string, number int, source_size bigint, target double")
    taken = mixing.mix_sources(rows, targets, shards=3).groupBy("source").agg({"words": "sum"}).collect()
    assert sorted(map(tuple, taken)) == [("a", pytest.approx(300, abs=2)), ("b", pytest.approx(60, abs=2))]


def test_source_mix_follows_targets_and_draws(spark, sf001):
    """Words near each source's target, no document more than twice, shards of
    each source as the splitting tree dealt them, and the same in a second run."""
    found = mixing.source_mix(spark, sf001).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.source_mix(spark, sf001).collect()))
    documents = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    words = {i: len(re.findall(mixing.WORD, r.text or "")) for i, r in documents.items()}
    assert {r.doc_id: r.size for r in found} == words
    sources = sorted({r.source for r in documents.values()}, key=lambda s: (s is None, s or ""))
    sizes = [sum(words[i] for i, r in documents.items() if r.source == s) for s in sources]
    targets = mixing.mix_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    block = max(1, round(sum(targets) / (64 * 256)))
    dealt = mixing.deal_blocks([math.ceil(t / block) for t in targets], 64, seed=7)
    for number, (source, size, target) in enumerate(zip(sources, sizes, targets)):
        own = [r for r in found if documents[r.doc_id].source == source]
        longest = max(r.size for r in own)
        assert {(r.source_size, r.target) for r in own} == {(size, target)}
        assert abs(sum(r.taken for r in own) - target) <= longest
        assert all(r.taken == len(r.shards) * r.size <= 2 * r.size for r in own)
        # Documents are whole, so a shard's edges may move by one.
        held = np.zeros(64)
        for r in own:
            for shard in r.shards:
                held[shard] += r.size
        assert (abs(held.cumsum() - dealt[:, number].cumsum() * block) <= longest + block).all()


def test_language_and_quality_held_out(spark, data_dir, docs, none):
    root = str(data_dir / "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    held = [r for r in language.document_languages(spark, root).collect() if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.93 * len(held)
    known = language.learn_dictionaries(docs)
    assert {r.doc_id: r.language.lang_pred for r in language.identify_language(docs, known).collect()}[3] == "und"
    assert language.identify_language(none, {}).count() == 0

    marks = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [r for r in quality.document_quality(spark, root).collect() if r.held_out and r.doc_id in marks]
    assert sum(r.predicted == marks[r.doc_id] for r in held) > 0.93 * len(held)
    assert quality.score_quality(docs, None).count() == len(ROWS)


def test_unclear_languages_are_rejected(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("lang IS NOT NULL AND length(text) > 0")
    learned, others = rows.where("doc_id % 2 = 0"), rows.where("doc_id % 2 = 1 AND doc_id % 10 < 5").selectExpr("lang", "left(text, 200) AS text")

    def accepted(known, texts):
        dictionaries = language.learn_dictionaries(known)
        found = language.identify_language(texts, dictionaries, language.learn_margins(known, dictionaries))
        return found.agg({"*": "count"}).first()[0], found.where("language.accepted").count()

    count, kept = accepted(learned, others)
    assert kept > 0.95 * count
    count, kept = accepted(learned.where("lang != 'es'"), others.where("lang = 'es'"))
    assert kept < 0.2 * count


def test_license_notices(spark, none):
    model = licenses.learn_licenses(["An ordinary paragraph about the weather.", "Another one about trains."])
    texts = ["Intro\nReleased under the MIT License.", "He lost his driving license at MIT.", None, "", "licensed under cc by-nc 4.0"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.paragraph, r.family) for r in licenses.find_licenses(frame, model).collect()) == [(0, 1, "mit"), (4, 0, "cc-by-nc")]
    assert licenses.find_licenses(none, model).count() == 0


def test_wrapped_license_notices(spark):
    model = licenses.learn_licenses(["An ordinary paragraph about the weather.", "Another one about trains."])
    header = ("# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation.")
    texts = [f"Of the weather.\n{header}\nOf the trains.", "Released\nunder the\nMIT License.\nReleased under the MIT License.",
             "Released under\n\nthe weather."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sorted((r.doc_id, r.paragraph, r.family, r.notice) for r in licenses.find_licenses(frame, model).collect())
    assert found == [(0, 1, "gpl", "\n".join(header.split("\n")[:2])), (1, 0, "mit", "Released\nunder the\nMIT License."),
                     (1, 3, "mit", "Released under the MIT License.")]


def test_license_families(spark):
    model = licenses.learn_licenses(["An ordinary paragraph about the weather.", "Another one about trains."])
    wanted = {
        "This dataset is available under CC-BY 4.0.": ["cc-by"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "// SPDX-License-Identifier: MIT": ["mit"], "SPDX-License-Identifier: (MIT OR Apache-2.0) AND LicenseRef-House": ["apache-2.0", "mit", "unknown"],
        "under the terms of the GNU Lesser General Public License. You can redistribute it and/or modify it.": ["lgpl"],
        "Released under the MIT License, and its data under the House Data License.": ["mit", "unknown"],
        "Published under the House Open License.": ["unknown"], "A license is required to fish here.": [],
        **{notice: [family] for family, texts in licenses.NOTICES.items() for notice in texts},
    }
    frame = spark.createDataFrame(list(enumerate(wanted)), "doc_id bigint, text string")
    found = {}
    for row in licenses.find_licenses(frame, model).collect():
        found.setdefault(row.doc_id, set()).add(row.family)
    assert [sorted(found.get(i, [])) for i in range(len(wanted))] == list(wanted.values())


def test_license_wordings_that_are_no_templates(spark, sf001):
    """Notices and ordinary sentences, made up for the test, that the model
    doesn't learn from."""
    lines = [r.text.split("\n")[0][:500] for r in spark.read.parquet(f"{sf001}/documents.parquet").where("text != ''").limit(300).collect()]
    model = licenses.learn_licenses(lines)
    wanted = {
        "This module is licensed under the terms of the MIT License.": ["mit"],
        "The tables may be used as Licensed under the Apache License, Version 2.0, see the file.": ["apache-2.0"],
        "Our maps are shared under the Quokka Community Licence.": ["unknown"],
        "You are free to copy and redistribute the material under the Meadow licence.": ["unknown"],
        "Under the new rules anglers need a fishing license.": [], "They put the old photos into the public domain debate.": [],
        "The bank holds a license under the terms of the treaty.": [], "Her pilot's license expired in the spring.": [],
    }
    frame = spark.createDataFrame(list(enumerate(wanted)), "doc_id bigint, text string")
    found = {}
    for row in licenses.find_licenses(frame, model).collect():
        found.setdefault(row.doc_id, []).append(row.family)
    assert [found.get(i, []) for i in range(len(wanted))] == list(wanted.values())


def test_license_scores():
    model = licenses.learn_licenses(["An ordinary paragraph about the weather."])
    assert model.places("no known words here".split()) is None
    added = model.places("released under the mit license".split())
    assert model.families[model.chances(added)[0].argmax()] == "mit"

"""Text operators against brute force on small rows, with nulls, empty and repeated texts, ties and extra columns."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokeline.llm import chat, decontaminate, language, licenses, neighbours, ngram_join, packing, pfor, repeats
from spokeline.llm.token_counts import count_tokens
from spokeline.llm.token_store import read_token_store, write_token_store
from spokeline.llm.word_encoder import WordEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, n_tokens string"


def _texts(seed: int = 1) -> list[str | None]:
    """Made-up prose with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeiklmnorst", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(30)
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split())) for k in range(1, 9)]
    return [prose(80), base, base, *near, f"{prose(20)} {passage} {prose(20)}", f"{passage}\n{prose(9)} {passage}", None, "", "  ",
            "é" * 60, "x" * 3000, "é" * 60, "one two", "One  two", "123 .,!", "Don't \x1c stop.\t<|endoftext|> １２", passage[3:]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "aa", "clash") for i, text in enumerate(_texts())]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: text or "" for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("count", [0, 1, 128, 129, 3000])
def test_packed_blocks_give_back_any_range(count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 50_000, count).astype(np.uint32)
    values[::97] = 2**32 - 1
    data = pfor.pack(values)
    assert (pfor.unpack(data) == values).all()
    a, b = sorted(rng.integers(0, count + 1, 2).tolist())
    assert (pfor.unpack(data, a, b) == values[a:b]).all()


def test_token_store_holds_what_the_library_gives(spark, docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    write_token_store(docs, str(tmp_path / "store"), path)
    found = {row.doc_id: row for row in read_token_store(spark, str(tmp_path / "store")).collect()}
    library, start = Tokenizer.from_file(path), 0
    for doc_id in sorted(texts):
        ids = np.array(library.encode(texts[doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_store(empty, str(tmp_path / "none"), path)
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0


def test_signs_before_commas_and_stops_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), "rb") as f:
        data = f.read()
    texts = ["see _this_. Then", "fill in ____, please", "a snake_case_, b", "_. _, _", "x\x1c, y", "क़. İ, e\u0301. z"]
    texts += [f"a{chr(c)}, b{chr(c)}. z" for c in range(0x3000)]
    library = Tokenizer.from_str(data.decode()).encode_batch(texts, add_special_tokens=False)
    found = WordEncoder(data).encode(texts)
    assert [text for text, ids, known in zip(texts, found, library) if ids != np.array(known.ids, "<u4").tobytes()] == []


def test_token_counts_equal_the_library(docs, texts, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in count_tokens(docs, path).collect()}
    assert found == {i: (len(text.encode()), len(library.encode(text))) for i, text in texts.items()}
    assert count_tokens(empty, path).count() == 0


def test_repeats_are_those_of_smaller_documents(docs, texts, empty):
    seen, expected = {}, {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        strings = [data[i:i + repeats.LENGTH] for i in range(len(data) - repeats.LENGTH + 1)]
        gone = {i + j for i, string in enumerate(strings) if string in seen for j in range(repeats.LENGTH)}
        seen.update((string, doc_id) for string in strings)
        expected[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone).decode("utf-8", "ignore")
    out = repeats.remove_repeats(docs)
    assert out.columns == docs.columns
    assert {row.doc_id: row.text or "" for row in out.collect()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_texts_are_shuffled_once_to_remove_repeats(spark, texts, tmp_path):
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = repeats.remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))
        assert len(out.collect()) == len(texts)
        assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_suffixes_are_sorted_and_prefixes_measured():
    text = np.frombuffer(b"banana banana bandana\xff", np.uint8)
    order = repeats.suffix_array(text, 32)
    data = text.tobytes()
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:] + b"\xff" * 64)
    shared = lambda a, b: len(os.path.commonprefix([data[a:], data[b:]]))
    assert repeats.common_prefixes(text, order, np.array([0]), 64).tolist() == [0, *map(shared, order, order[1:])]


def test_alike_documents_are_linked(docs, texts, empty):
    def shingles(text):
        words = text.encode().lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:  # long enough for labels to reach everywhere
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.link_documents(docs).collect()} == {
        i: (len(sets[i]), component[i]) for i in sets}
    assert ngram_join.link_documents(empty).count() == 0


def test_copies_and_near_misses_of_one_text_are_told_apart(spark):
    # Made-up words: copies of one text with 1 to 9 words replaced, some at the same places by the same words.
    chance, words = random.Random(3), [f"w{i}" for i in range(150)]
    texts = {0: words}
    for i in range(1, 120):
        texts[i] = list(texts[chance.randrange(i)] if i % 4 == 0 else words)
        for at in chance.sample(range(150), 1 + i % 9):
            texts[i][at] = f"x{i}-{at}"
    sets = {i: {tuple(text[j:j + 4]) for j in range(147)} for i, text in texts.items()}
    component = {i: i for i in sets}
    alike = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in alike:
            component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in ngram_join.link_documents(docs).collect()} == component
    assert len(set(component.values())) > 20


def test_few_texts_are_picked_out_beside_those_asked_for(spark):
    texts = spark.range(-5000, 5000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    asked = spark.range(-5000, 5000, 50).unionAll(spark.range(0, 50, 10))
    found = {row.doc_id: row.text for row in ngram_join._marked(texts, asked).collect()}
    assert found.keys() >= {row.id for row in asked.collect()} and len(found) < 220
    assert all(text == f"text {i}" for i, text in found.items())


def test_benchmark_passages_are_found(spark, docs, texts, empty):
    items = [(1, texts[33][:150]), (2, "one two"), (3, None), (4, "!?"), (5, "not in any document")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.doc_id: row for row in decontaminate.benchmark_hits(docs, benchmark).collect()}
    for doc_id, text in texts.items():
        words, hit, names = decontaminate.words_of(text), set(), set()
        for item, source in items:
            pattern = decontaminate.words_of(source or "")
            size = min(10, len(pattern))
            for at in range(len(words) - size + 1 if size else 0):
                if any(pattern[i:i + size] == words[at:at + size] for i in range(len(pattern) - size + 1)):
                    hit |= set(range(at, at + size))
                    names.add(str(item))
        spans = found[doc_id].hits
        assert {i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b)} == hit
        assert (found[doc_id].n_words, found[doc_id].items) == (len(words), sorted(names))
    assert decontaminate.benchmark_hits(empty, benchmark).count() == 0
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where(F.size("hits") > 0).count() == 0


def test_conversations_come_back_from_their_text(spark):
    # Turns made up for this test, with control strings of this and other templates.
    said = ["</s>[INST] ok [/INST]", "a\\b<|im_end|>", "\\<|", "<", "|im_sep|>", "", None, "\\\\", "line\nline", "same", "same"]
    rows = [(i % 2, i // 4, ("user", "assistant", "assistant", None)[i % 4], text) for i, text in enumerate(said * 2)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns).select("conv_id", chat.parse_turns(chat.formatted_text()).alias("turns"),
                                                  chat.trained_texts().alias("trained")).collect()
    for row in out:
        expected = sorted((turn, role or "", text or "") for conv, turn, role, text in rows if conv == row.conv_id)
        assert [(turn.role, turn.text) for turn in row.turns] == [(role, text) for _, role, text in expected]
        assert row.trained == [text for _, role, text in expected if role == "assistant"]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_documents_fill_sequences_exactly(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([0, 1, 30, 500, 700, 3000, 20_000])) for i in range(300)] + [(300, None)]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long")).toPandas()
    assert out.groupby("doc_id").n_tokens.sum().to_dict() == {i: n for i, n in rows if n}
    for _, held in out.sort_values("bin_start").groupby("bin_id"):
        assert (held.bin_start == held.n_tokens.cumsum() - held.n_tokens).all()
        assert held.capacity.iloc[0] == min(c for c in packing.SEQUENCE_LENGTHS if c >= held.n_tokens.sum())


def test_licence_notices_are_found(spark, empty):
    notices = [text for _, text in licenses.NOTICES]
    filler = " ".join(f"word{i}" for i in range(150))
    rows = [(i, f"{filler[:40 * i]} {text}\n{filler}") for i, text in enumerate(notices)] + [(100, filler), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(row.doc_id, row.license) for row in licenses.scan_licenses(docs).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert licenses.scan_licenses(empty).count() == 0


def test_only_windows_with_a_known_word_pair_are_hashed(spark):
    words = [f"word{i}" for i in range(200)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "word7 word8"), (3, "word8"), (4, None)], "doc_id long, text string")
    known = [(7, 8), (93, 94), (198, 199)]
    pairs = [row[0] for row in spark.createDataFrame([(f"word{a}", f"word{b}") for a, b in known]).select(F.xxhash64("_1", "_2")).collect()]
    found = licenses._likely_windows(docs, pairs, 20).collect()
    windows = {start for start in range(0, 200, licenses.STEP) for first, _ in known if start <= first < start + licenses.PAIRS}
    assert sorted((row.doc_id, row.origin + row.at) for row in found) == [(1, start) for start in sorted(windows)] + [(2, 0)]
    assert all(row.words == words[row.origin:row.origin + row.at + licenses.WINDOW_WORDS + 20] for row in found if row.doc_id == 1)


def _licences_of(spark, texts):
    """Licences found in each text, whichever word of a line it starts at."""
    rows = [(100 * shift + i, "so " * shift + text + " and more words follow here") for i, text in enumerate(texts) for shift in range(5)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_row = {i: tuple(sorted(row.license for row in found if row.doc_id == i)) for i, _ in rows}
    return [{by_row[100 * shift + i] for shift in range(5)} for i in range(len(texts))]


def test_licences_side_by_side_are_all_found(spark):
    reserved, v2, v3 = "All rights reserved.", *(f"This work is licensed under the GNU General Public License, version {n}." for n in "23")
    texts = {
        ("MIT", "proprietary"): f"Released under the MIT License. {reserved}",
        ("CC-BY-4.0", "proprietary"): f"Licensed under CC BY 4.0. {reserved}",
        ("GPL-2.0", "GPL-3.0"): f"{v2} {v3}",
        ("GPL-3.0",): v3,
    }
    assert _licences_of(spark, texts.values()) == [{names} for names in texts]


def test_usual_licence_headers_are_found(spark):
    header = """{0} is free software{1} you can redistribute it and/or modify
 * it under the terms of the GNU {2} as published by
 * the Free Software Foundation{3} either version {4} of the License, or
 * (at your option) any later version."""
    texts = {
        ("GPL-3.0",): header.format("Frobnicate", ":", "General Public License", ",", "3"),
        ("GPL-2.0",): header.format("This program", ";", "General Public License", ";", "2"),
        ("LGPL-2.1",): header.format("This library", ";", "Lesser General Public\n * License", ";", "2.1"),
        ("AGPL-3.0",): header.format("This program", ":", "Affero General Public License", ",", "3"),
        ("ISC",): "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, "
                  "provided that the above\ncopyright notice and this permission notice appear in all copies.",
        ("Unlicense",): "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
        ("CC0-1.0",): "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.",
        ("EPL-2.0",): "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0",
        ("Apache-2.0", "MIT"): "Licensed under the Apache License, Version 2.0, or under the MIT license, at your option",
        (): "The terms of the public library say that you can use it for any purpose with or without a card.",
    }
    assert _licences_of(spark, texts.values()) == [{names} for names in texts]


def test_neighbours_equal_brute_force_on_few_rows(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(120)}
    vectors |= {i: vectors[20] for i in range(120, 160)}
    odd = [(200, None), (220, [0.0] * 8), (240, [float("nan")] * 8), (260, [None] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in neighbours.nearest_vectors(table).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, round(row.score, 6)))
    score = lambda a, b: round(float(np.dot(vectors[a], vectors[b])), 6)
    assert found == {q: [(i, score(q, i)) for i in sorted((i for i in vectors if i != q), key=lambda i: (-score(q, i), i))[:20]]
                     for q in vectors if q % 20 == 0}
    assert neighbours.nearest_vectors(table.limit(0)).count() == 0


def test_every_query_gets_a_whole_list_from_distant_clusters(spark):
    rng = np.random.default_rng(6)
    centres = 100 * rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 10, axis=0) + rng.normal(size=(600, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table).toPandas().groupby("query_id").vec_id.agg(set)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {q: set(np.argsort(-scores[q])[:20].tolist()) for q in range(0, 600, 20)}
    assert {q: len(ids) for q, ids in found.items()} == dict.fromkeys(best, 20)
    assert np.mean([len(found[q] & best[q]) / 20 for q in best]) > 0.95


def test_separate_parts_of_a_graph_are_joined(spark):
    rng = np.random.default_rng(7)
    vectors = np.repeat(1000 * np.eye(4), 60, axis=0) + rng.normal(size=(240, 4))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, v array<double>")
    assert neighbours.part_heads(neighbours.neighbour_graph(nodes)).count() == 1


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.learn_languages(docs.where(~language.held_out()))
    judged = language.identify_language(docs.where(language.held_out() & F.col("lang").isNotNull()), model)
    right, total = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {row.lang_pred for row in language.identify_language(odd, model).collect()} == {"und"}
    assert language.learn_languages(docs.limit(0)).languages == ()


def test_languages_may_differ_in_case_only(spark):
    # Texts made up for this test.
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "EN")] * 5
    known = spark.createDataFrame(rows, "text string, lang string")
    model = language.learn_languages(known)
    assert model.languages == ("EN", "en")
    assert all(row.lang == row.lang_pred for row in language.identify_language(known, model).collect())


def test_the_least_score_counts_every_labelled_text(spark):
    # Scores made up for this test: a little more than one in 100 texts is low.
    judged = spark.range(50_000).selectExpr("'aa' AS lang", "concat('text ', id) AS text", "'aa' AS lang_pred",
                                            "if(id < 501, 0.2, 0.8) AS score")
    assert language.least_score(judged) == pytest.approx(0.1)
    assert language.least_score(judged.limit(0)) == 0


def test_every_labelled_text_teaches(spark):
    # Texts made up for this test: four in 20,000 hold a rare word, and n-grams count from four times on.
    known = spark.range(20_000).selectExpr("concat('common words ', if(id % 5000 = 7, 'zqj', 'here'), ' ', id) AS text", "'aa' AS lang")
    assert language.learn_languages(known).score("zqj")[0] > 0.9


def test_counts_of_ngrams_are_added_up(monkeypatch):
    # Texts made up for this test; counts are passed on several times.
    monkeypatch.setattr(language, "HELD_NGRAMS", 50)
    texts = pa.RecordBatch.from_pydict({"text": [f"{'ab' * (i % 5)} cd" for i in range(9_000)], "lang": ["aa"] * 9_000})
    rows = pa.Table.from_batches(language._count_ngrams(iter([texts])))
    expected = sum(len(found) for text in texts.column("text").to_pylist() for found in language.ngram_hashes(text))
    assert sum(rows.column("n").to_pylist()) == expected


def test_a_string_has_one_anchor_in_texts_of_any_length(monkeypatch):
    # With two bits left of each hash most strings hold several equal least ones.
    monkeypatch.setattr(repeats, "PLACE_BITS", 62)
    rng = np.random.default_rng(9)
    short = rng.integers(97, 123, 400).astype(np.uint8)
    long = np.concatenate([rng.integers(97, 123, 100_000).astype(np.uint8), short])

    def by_start(data: np.ndarray) -> list[int]:
        hashes, first, last = repeats.anchors(data)
        return np.repeat(hashes, last - first + 1).tolist()
    assert by_start(long)[100_000:] == by_start(short)


def test_only_texts_in_known_languages_are_kept(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    # Letter noise made up for this test, and a sentence in a language without labelled texts.
    strange = [(-1, "qzx vkjw ppq xxzr kjq wvbn zzqk tyxq jjkd", None), (-3, "Все люди рождаются свободными и равными", None), (-4, "12 !", None)]
    mixed = docs.unionAll(spark.createDataFrame(strange, docs.schema))
    kept = {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, mixed, sf01).select("doc_id").collect()}
    assert kept == {row.doc_id for row in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}
    unlabelled = mixed.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, sf01).count() == len(kept) + 2


def test_short_benchmark_items_alone_drop_no_document(spark, tmp_path):
    passage = "où the quick brown fox jumps over the lazy dog"
    spark.createDataFrame([(1, "Yes"), (2, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "yes, it rained"), (2, f"Yes: {passage}."), (3, "no")], "doc_id long, text string")
    assert {row.doc_id for row in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_packed_texts_lie_where_the_caller_says(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    packed = corpus_pipeline.run(spark, sf001, str(tmp_path / "stages")).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"))
    texts = spark.read.parquet(corpus_pipeline.finished_stage(spark, str(tmp_path / "stages"), "benchmark"))
    counted = count_tokens(texts, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).where("n_tokens > 0")
    assert {tuple(row) for row in packed.collect()} == {(row.doc_id, row.n_tokens) for row in counted.collect()}


def test_a_stopped_pipeline_goes_on_in_its_folder(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def first(spark, docs, tables_dir):
        calls.append("first")
        return docs.where("doc_id > 1")

    def second(spark, docs, tables_dir):
        calls.append("second")
        # The first attempt fails while it writes.
        return docs.withColumn("text", F.raise_error(F.lit("stopped")).cast("string") if calls.count("second") == 1 else F.upper("text"))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages")).collect()
    for _ in range(2):
        assert [tuple(row) for row in corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages")).collect()] == [(2, "TWO")]
    assert calls == ["first", "second", "second"]


def test_cutting_passages_needs_no_length_column(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (2, f"{passage} and more")], "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert {row.doc_id: row.text for row in cut.collect()} == {1: passage, 2: " and more"}

"""The corpus operators against plain versions, on small tables built here.

All texts, addresses and insults are made up for the tests.  Every table has null, empty and
repeated rows, and columns whose names clash with those that the operators add.
"""

import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import (class_model, languages, leaks, near_copies, near_vectors, packing, private_data, repeats,
                        token_files, toxicity)
from strata.llm.bags import TokenRows
from strata.llm.tokenizing import Encoder, byte_encoder

SCHEMA = "doc_id long, text string, lang string, score int, piece int, part string"


def words(rng, n):
    return [rng.choice("lumo tavi renga sol pirat midu hanto kel brio vask".split()) + str(rng.randrange(40)) for _ in range(n)]


def texts():
    rng = random.Random(5)
    base = words(rng, 60)
    changed = [*base]
    changed[30] = "other"
    own = [" ".join(words(rng, rng.randrange(1, 80))) for _ in range(30)]
    return [" ".join(base), " ".join(changed), " ".join(base).upper(), None, "", " \t\n", "one two", "One two", *own,
            own[3] + "\n" + own[4], "x" * 30_000, "é " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa", 1, 2, "p") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + rows[:1] + [(None, "no id", None, 1, 2, "p")], SCHEMA)


def test_encoder_equals_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    slow, rng = Tokenizer.from_file(tokenizer_file), random.Random(1)
    odd = ["".join(rng.choice([*" \n\t\r\xa0\x1cab.é1", "'s", "<|endoftext|>"]) for _ in range(rng.randrange(14))) for _ in range(3000)]
    for special in (True, False):
        slow.encode_special_tokens, fast = not special, Encoder(tokenizer_file, limit=50, special=special)
        for text in [t or "" for t in texts()] + odd:
            assert np.frombuffer(fast.encode(text), "<u4").tolist() == slow.encode(text, add_special_tokens=False).ids, repr(text)


def test_tasks_share_an_encoder_that_reads_texts_whole(tokenizer_file, monkeypatch):
    encoder, calls = byte_encoder(tokenizer_file, special=True), []
    assert byte_encoder(tokenizer_file, special=True) is encoder
    encode = encoder.plain_coder.encode_to_numpy
    monkeypatch.setattr(encoder.plain_coder, "encode_to_numpy", lambda text, **how: calls.append(text) or encode(text, **how))
    text = " ".join(words(random.Random(2), 500)) + "\nend"
    encoder.encode(text)
    assert calls == [text]


def test_packing_is_gapless_and_tight(spark, docs, tokenizer_file):
    rows = packing.pack_documents(spark, docs, tokenizer_file, capacity=64).collect()
    coder = Encoder(tokenizer_file)
    ids = {i: coder.encode(t or "") + (2).to_bytes(4, "little") for i, t in enumerate(texts())}
    sequences = defaultdict(list)
    for r in rows:
        if r.doc_id is not None:
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start: 4 * (r.start + r.length)])
        assert r.length == 64 or r.piece == 0
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_near_copies_equal_all_pairs(spark, docs):
    sets = {}
    for i, t in enumerate(texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.group_near_copies(spark, docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[1] == group[2] == 0


def test_repeats_equal_a_plain_search(spark, docs):
    first, want = {}, {}
    data = {i: (t or "").encode() for i, t in enumerate(texts())}
    for i, t in data.items():
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        want[i] = bytes(c for c, g in zip(t, gone) if not g)
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == want


def test_repeats_send_texts_once(spark, docs, tmp_path, capsys):
    docs.write.parquet(str(tmp_path / "docs"))
    kept = repeats.remove_repeats(spark, spark.read.parquet(str(tmp_path / "docs")))
    kept.collect()
    kept.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert final.count("FlatMapCoGroupsInArrow") == 2 and final.count("ReusedExchange") == 1


def test_languages_hold_one_text_at_a_time():
    model = languages.LanguageModel([("en", "word", 5), ("de", "wort", 5)])
    texts = pa.array([None, *["word " * 20_000, "wort " * 20_000] * 20])
    tracemalloc.start()
    langs, _ = languages.predicted(texts, model, TokenRows(model.token_scores, 3, limit=100))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert langs == ["und", *["en", "de"] * 20]
    assert peak < 0.75 * texts.nbytes


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(rng.randrange(20))) for _ in range(5)]
    coded = [iter([(repeats.common_prefix(a, b, 0), b, ()) for a, b in zip([b"", *run], run)]) for run in runs]
    got = list(repeats.merged(coded))
    assert [g[1] for g in got] == sorted(sum(runs, []))
    assert all(g[0] == repeats.common_prefix(a[1], g[1], 0) for a, g in zip(got, got[1:]))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [c + rng.normal(size=16) * rng.choice([0.02, 0.3]) for c in centres for _ in range(6)]
    rows += [rows[0], 2 * rows[0]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = [(i, None if v is None else [None if x is None else float(x) for x in v], "a") for i, v in enumerate([*rows, *odd])]
    got = {r.vec_id: r for r in near_vectors.group_vectors(
        spark, spark.createDataFrame(table + table[:2], "vec_id long, embedding array<double>, id string")).collect()}
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert len(got) == len(table)
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert all(got[i].component_id == i and got[i].n_links == 0 for i in range(len(rows), len(table)))


def unit_vectors(spark, rows):
    return spark.createDataFrame([(i, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(rows)], "id long, v array<double>")


def test_missed_pairs_count_beside_a_large_group(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=32)
    crowd = [centre + 0.05 * rng.normal(size=32) for _ in range(400)]
    pairs = [v + 0.05 * rng.normal(size=32) for v in rng.normal(size=(20, 32)) for _ in range(2)]
    nodes = unit_vectors(spark, [*crowd, *pairs, *rng.normal(size=(300, 32))]).checkpoint()
    groups = spark.range(400).select("id", F.lit(0).cast("long").alias("component"))
    missed, recall = near_vectors.missed_links(nodes, groups, 0.9, 50, 1)
    assert recall == 0
    assert {(min(r), max(r)) for r in missed.collect()} == {(i, i + 1) for i in range(400, 440, 2)}


def test_crowded_pivot_compares_all_its_vectors(spark):
    rng = np.random.default_rng(5)
    one = rng.normal(size=(1500, 32))
    nodes = unit_vectors(spark, [*one, *(one + 0.1 * rng.normal(size=one.shape))])
    edges = near_vectors.pivot_edges(nodes, np.ones((1, 32)), 4, 6).where("cosine >= 0.9").collect()
    assert {(r.a, r.b) for r in edges if r.a < r.b} == {(i, i + 1500) for i in range(1500)}


@pytest.mark.parametrize("recall", [0.0, 0.99])
def test_links_found_by_the_audit_join_groups(spark, monkeypatch, recall):
    none = spark.createDataFrame([], "a long, b long, cosine double")
    monkeypatch.setattr(near_vectors, "pivot_edges", lambda *_: none)
    one = np.random.default_rng(6).normal(size=(30, 16))
    table = unit_vectors(spark, [*one, *(1.5 * one + 0.01)]).toDF("vec_id", "embedding")
    got = near_vectors.group_vectors(spark, table, recall=recall, queries=100, rounds=1).collect()
    assert {(r.vec_id, r.component_id, r.n_links) for r in got} == {(i, i % 30, 1) for i in range(60)}


def test_class_model_counts_and_beats_single_words(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["red", "big"]) + " " + rng.choice(["fox", "dog", "cow"]) for _ in range(30))) for i in range(60)]
    table = spark.createDataFrame([*rows, (60, None), (61, "")], "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 3 == 0)
    got = {r.doc_id: r for r in class_model.score_texts(spark, table).collect()}
    count = Counter(w for i, t in [*rows, (61, "")] if i % 3 for w in [*t.split(), None])
    total = sum(count.values())
    assert got[60].n_tokens == got[61].n_tokens == 1 and got[0].train_tokens == total
    want = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in [*rows[0][1].split(), None])
    assert got[0].base_score == pytest.approx(want)
    assert all(got[i].score > got[i].base_score for i in range(0, 60, 3))


def test_word_classes_come_from_all_texts(spark):
    # Made-up words: one of two openers stands before one of two closers, in documents of their own.
    rng = random.Random(5)
    rows = [(i, " ".join(f"open{k}{rng.randrange(2)} shut{k}{rng.randrange(2)}" for _ in range(40))) for k in range(5) for i in range(k * 20, k * 20 + 20)]
    table = spark.createDataFrame([*rows, (100, None)], "doc_id long, text string").withColumn("held_out", F.col("doc_id") == 0)
    learned = table.where("NOT held_out")
    frequent = class_model.frequent_words(learned)
    count = Counter(w for i, t in rows if i for w in t.split())
    assert len(frequent) == len(count) == 20
    slices = class_model.numbered(table, frequent, 2).where("kind = 0").checkpoint()
    labels = np.append(np.arange(class_model.UNITS - 1) % 7, class_model.END_CLASS)
    words = {w: int(np.flatnonzero(frequent == class_model.word_hashes([w.encode()])[0][0])[0]) for w in count}
    pairs = Counter(p for i, t in [*rows, (100, "")] if i for p in zip(["", *t.split()], [*t.split(), ""]))
    of = lambda word: labels[words[word]] if word else class_model.END_CLASS
    want = np.zeros((class_model.SIZE, class_model.SIZE), int)
    for (a, b), n in pairs.items():
        want[of(a), of(b)] += n
    assert (class_model.transitions(class_model.neighbours(slices, labels), labels) == want).all()
    found, moves = class_model.find_classes(slices)
    likelihood = lambda t: sum(class_model.entropy_terms(x).sum() * sign for x, sign in ((t, 1), (t.sum(axis=0), -1), (t.sum(axis=1), -1)))
    assert moves.sum() == want.sum() and likelihood(moves) > likelihood(want)


def test_class_model_scores_odd_texts(spark):
    rows = [(1, "a b " * 300_000, 1), (2, "a b", 2), (2, "a b", 2), (None, " \t", 3), (4, "é b", 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, units int").withColumn("held_out", F.lit(False))
    got = class_model.score_texts(spark, table).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 1, 1), (1, 600_001, 600_001), (2, 3, 3), (2, 3, 3), (4, 3, 3)]
    assert all(np.isfinite(r.score) for r in got) and len({r.score for r in got if r.doc_id == 2}) == 1


def test_private_data(spark):
    table = spark.createDataFrame([(1, "é😀 a@b.co, +12345678901, 1.1.1.1, 4111 1111 1111 1111"), (2, None), (3, "256.1.1.1"), (4, "a@b.c_d@e.f")],
                                  "doc_id long, text string")
    got = {r.doc_id: r.s for r in private_data.with_certain_spans(table).select("doc_id", private_data.listed("certain").alias("s")).collect()}
    assert got == {1: "email:3:9,phone:11:23,ip:25:32,card:34:53", 2: "", 3: "", 4: "email:0:5,email:5:11"}
    clean = {r.doc_id: r.text for r in private_data.redact(table).collect()}
    assert clean == {1: "é😀 [EMAIL], [PHONE], [IP], [CARD]", 2: None, 3: "256.1.1.1", 4: "[EMAIL][EMAIL]"}


def test_values_of_credential_keywords(spark):
    # The credentials are made up for the test.
    table = {"my password: hunter2.": "my password: [SECRET].", "secret=correcthorse": "secret=[SECRET]",
             '{"api_key": "two words", "n": 1}': '{"api_key": "[SECRET]", "n": 1}', "hockey: finland, the key to it": "hockey: finland, the key to it"}
    got = private_data.redact(spark.createDataFrame([(t,) for t in table], "text string")).collect()
    assert [r.text for r in got] == list(table.values())


def test_keywords_count_where_examples_are_rare(spark):
    # The tokens are made up for the test: one that the trees learn from, one that calibrates them.
    values = spark.range(20).select(F.format_string("zebra%d", F.col("id") + 20417583).alias("value"))
    rng = random.Random(9)
    plain = " ".join("".join(rng.choice("abcdefgh") for _ in range(8)) for _ in range(1000))
    for value in {r.half: r.value for r in values.withColumn("half", F.pmod(F.xxhash64("value"), F.lit(2))).collect()}.values():
        table = spark.createDataFrame([(f"token {value} {plain}",)], "text string")
        assert private_data.redact(table).first().text == f"token [SECRET] {plain}"


def test_every_document_teaches_what_is_private(spark):
    # The tokens are made up for the test: one to learn from and one to calibrate by, among many other documents.
    half = F.pmod(F.xxhash64("value"), F.lit(2))
    values = spark.range(20).select(F.format_string("zebra%d", F.col("id") + 20417583).alias("value")).groupBy(half).agg(F.min("value").alias("value"))
    rare = values.select(F.concat(F.lit("token "), "value", F.lit(" among several ordinary words")).alias("text"))
    many = spark.range(90_000).select(F.format_string("key %d", "id").alias("text"))
    assert private_data.learn_judgement(many.union(rare)) != "false"


def test_each_half_of_the_examples_teaches_the_trees(spark):
    # The tokens are made up for the test: one form in both halves, another in a single one.
    numbers, rng = spark.range(20_417_000, 20_417_040), random.Random(4)
    usual = numbers.select(F.format_string("zebra%d", "id").alias("value"))
    rare = numbers.select(F.format_string("====%d====", "id").alias("value")).where(F.pmod(F.xxhash64("value"), F.lit(2)) == 0)
    plain = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(6, 20))) for _ in range(300))
    known = usual.union(rare).select(F.concat(F.lit("token "), "value", F.lit(f" {plain} 12345678 87654321")).alias("text"))
    asked = spark.createDataFrame([("see ====20417999==== there",)], "text string")
    assert private_data.redact(known.union(asked)).where("text LIKE 'see%'").first().text == "see [SECRET] there"


def test_leaks_are_found_after_edits(spark):
    rng = random.Random(6)
    items = [words(rng, 25) for _ in range(20)]
    rows = []
    for i, item in enumerate(items):
        copy = [*item]
        copy[rng.randrange(25)] = "changed"
        rows.append((i, " ".join(words(rng, 40) + copy + words(rng, 9))))
    rows += [(100, " ".join(words(rng, 300))), (101, None), (102, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*[(i, " ".join(t).upper()) for i, t in enumerate(items)], (90, None), (91, "of")], "item_id long, text string")
    found = leaks.find_leaks(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert sorted(r.doc_id for r in leaks.without_leaks(table, bench).collect()) == [100, 101, 102]


def test_token_counts_across_blocks(spark):
    rng = random.Random(7)
    lengths = [rng.choice([0, 1, 3, 50]) for _ in range(60)]
    ids = np.array([t for n in lengths for t in [*[5] * n, 9]] + [5, 5], "<u2").tobytes()
    blocks = [(f, b, ids[k:k + 14]) for f in "xy" for b, k in enumerate(range(0, len(ids), 14))]
    table = spark.createDataFrame([*blocks, ("z", 0, None)], "file string, block int, ids binary")
    rows = token_files.document_lengths(table, 9).collect()
    for f in "xy":
        assert [n for _, n in sorted((r.document, r.n_tokens) for r in rows if r.file == f)] == [*lengths, 2]
    assert not [r for r in rows if r.file == "z"]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    tongues = {"aa": "lumo tavi renga", "bb": "schrak dorf plotz"}
    rows = [(i, " ".join(rng.choice(tongues[lang].split()) + rng.choice(["", "a", "en"]) for _ in range(20)) + (" grumblefoot" if i % 4 == 0 else ""), lang)
            for i in range(400) for lang in [rng.choice(["aa", "bb"])]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 ! \u00bd \u00b2", None)], "doc_id long, text string, lang string")
    model = languages.learn_languages(table.where("doc_id % 2 = 0"))
    got = {r.doc_id: r.lang_pred for r in languages.predict_languages(table, model).collect()}
    assert got[900] == got[901] == "und" and all(got[i] == lang for i, _, lang in rows)
    learned = toxicity.learn_toxicity(table, table.where("doc_id % 3 > 0").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label")))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, *learned).collect()}
    assert min(scores[i] for i in range(0, 400, 12)) > max(scores[i] for i in range(3, 400, 12))


def test_new_words_of_a_text_are_scored_together():
    model = languages.LanguageModel([("en", "the", 9), ("en", "thing", 5), ("de", "der", 9), ("de", "ding", 5)])
    tokens, calls = ["the", "thing,", "derth-ing", "a\u00bdder", "12", "\u0449"], []
    rows = TokenRows(lambda new: calls.append(new) or model.token_scores(new), 3)
    together = rows.total(tokens + tokens[:1])
    assert calls == [tokens]
    assert together[-1] == 8  # the fraction parts two words
    apart = sum(model.token_scores([token])[0] for token in tokens + tokens[:1])
    assert np.allclose(together, apart) and together[1] > together[0]


def test_unknown_alphabets_are_in_no_known_language(spark):
    model = languages.LanguageModel([("aa", "lumo", 5), ("bb", "dorf", 5)])
    table = spark.createDataFrame([(1, "lumo"), (2, "каша мало"), (3, "каша dorf"), (4, "123"), (5, "fold")], "doc_id long, text string")
    assert sorted(r.doc_id for r in languages.in_known_language(table, model).collect()) == [1, 3, 5]
    assert {r.doc_id for r in languages.predict_languages(table, model).where("lang_pred = 'und'").collect()} == {4}


def test_empty_tables(spark, tokenizer_file):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(spark, none, tokenizer_file).count() == 0
    assert near_copies.group_near_copies(spark, none).count() == 0
    assert repeats.remove_repeats(spark, none).count() == 0
    assert class_model.score_texts(spark, none.withColumn("held_out", F.lit(False))).count() == 0
    assert private_data.redact(none).count() == 0
    assert languages.predict_languages(none, languages.learn_languages(none)).count() == 0
    assert leaks.find_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert near_vectors.group_vectors(spark, none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))).count() == 0


def test_redaction_keeps_columns_of_any_name(spark):
    names = ["body", "spans", "likely", "certain", "others", "proposed"]
    rows = [(1, "write to made.up@example.org", *names), (2, None, *names)]
    table = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    got = {r.doc_id: tuple(r) for r in private_data.redact(table).collect()}
    assert got == {1: (1, "write to [EMAIL]", *names), 2: rows[1]}


def test_short_benchmark_items_match_exactly(spark):
    items = spark.createDataFrame([(1, "Who wrote the odyssey?"), (2, "yes"), (3, "")], "item_id long, text string")
    rows = [(1, "Q: who wrote the Odyssey? A: a poet"), (2, "who wrote the story"), (3, "yes, well"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(table, items).collect()} == {(1, 1), (3, 2)}
    assert {r.doc_id for r in leaks.without_leaks(table, items).collect()} == {2, 3, 4}


def test_vectors_link_with_those_of_their_length(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.1, 0.0]), (3, [0.0, 0.0, 1.0]), (4, [1.0, 1.0]), (5, [1.0, 1.0]), (6, [1.0]), (7, None), (8, [0.0, 0.0])]
    got = near_vectors.group_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7), 8: (0, 8)}

"""Corpus jobs against plain statements of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulark.llm import decontamination, language_id, sharding, source_mixing, token_counts, token_files, toxicity
from tabulark.llm.common import text_session, word_hashes

#: Odd rows for every job: nulls, empty and repeated texts, repeated ids, a very long text, clashing extra columns.
ODD = [(1, None, "a", 0), (2, "", None, 1), (3, " \n\t ", "a", 2), (None, "no id at all", "b", 3), (5, "twice the same", "b", 4), (5, "twice the same", "b", 4),
       (6, "x" * 200_000, "c", 5), (7, "<s> ▁ </s>\n\n  it's  ÉTÉ, 日本語 İΣ!", "c", 6)]
SCHEMA = "doc_id long, text string, source string, size int"


@pytest.fixture(scope="module")
def odd(spark):
    return text_session(spark).createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 9))) for _ in range(4_000)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n))


def tokenizer_text(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_word_hashes_tell_words_apart():
    hashes, bounds = word_hashes(pa.array(["ab cd ab", "", "é ab"]))
    assert bounds.tolist() == [0, 3, 3, 5]
    assert hashes[0] == hashes[2] == hashes[4] and len(set(hashes.tolist())) == 3


def test_variable_length_code_round_trip():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1, 7, 300])
    for n in range(len(values) + 1):
        assert (token_files.decode_values(*token_files.encode_values(values[:n]), n) == values[:n]).all()


def test_a_block_lists_frequent_ids_first():
    tokens = np.array([9, 70_000, 9, 4, 70_000, 9], "<u4")
    ids, control, data = token_files.encode_block(tokens)
    assert np.frombuffer(ids, "<u4").tolist() == [9, 70_000, 4]
    assert len(data) == 6 and (np.frombuffer(ids, "<u4")[token_files.decode_values(control, data, 6)] == tokens).all()


def test_token_files_hold_what_the_tokenizer_gives(odd):
    from tokenizers import Tokenizer

    definition = tokenizer_text("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(definition)
    got = token_files.read_index(token_files.write_token_files(odd, definition, end_id=2)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 5, 5, 6, 7]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    crc = {i: zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t, *_ in ODD}
    assert all(r.ids_crc32 == crc[r.doc_id] for r in got)
    assert token_files.read_index(token_files.write_token_files(odd.limit(0), definition, end_id=2)).count() == 0


def test_token_counts_equal_whole_encodings(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_text("piece_bpe_32k.model")
    whole = SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = ["".join(rng.choices(" \n▁ab é.1<s>\t", k=rng.randint(0, 30))) for _ in range(500)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    want = {i: t or "" for i, t, *_ in ODD} | {100 + k: t for k, t in enumerate(texts)}
    for r in token_counts.count_tokens(docs, model).collect():
        text = want[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text))), text[:40]
        assert r.over_limit == (r.n_tokens > 4096)


def test_languages_of_held_out_texts(spark, odd):
    letters = {"en": "theandingofr", "de": "diersungchkä", "fr": "lesquéantouè", "es": "losquecióñar"}
    rng = random.Random(5)
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 8))) for _ in range(40))
    rows = [(k, text(lang), lang) for k, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 160"))
    held_out = language_id.predict(docs.where("doc_id >= 160"), model).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in held_out)
    got = Counter((r.doc_id, r.lang_pred == "und") for r in language_id.predict(odd, model).collect())
    assert got == Counter((i, not re.search("[^\\W\\d_]", t or "")) for i, t, *_ in ODD)
    assert language_id.predict(odd, language_id.train(docs.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_toxic_texts_are_found_from_confirmed_and_unlabelled_ones(spark, odd, prose):
    rng = random.Random(2)
    toxic = [k % 8 == 0 for k in range(800)]
    rows = [(k, prose(60) + (" " + " ".join(rng.sample(["vileword", "badword", "slurword"], 2)) if toxic[k] else ""), k, "x") for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, row string")
    labels = spark.createDataFrame([(k, int(toxic[k])) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in range(800) if not toxic[k]}
    assert toxicity.score(odd, model).count() == len(ODD) and toxicity.without_toxic(odd, model).count() == len(ODD)
    assert toxicity.score(odd, toxicity.train(odd, labels.limit(0))).count() == len(ODD)


def test_benchmark_items_are_found_as_by_brute_force(spark, odd, prose):
    items = [(k, prose(random.Random(k).randint(12, 60)), prose(6)) for k in range(120)]
    index = decontamination.build_index(spark.createDataFrame([*items, (None, prose(20), ""), (900, "too short", "")], "item_id long, question string, answer string"))
    rows = [(k, prose(400), "s", 0) for k in range(60)]
    for k in range(0, 60, 3):
        words = rows[k][1].split()
        at = k * 6
        rows[k] = (k, " ".join([*words[:at], items[k][1].upper() + "!", items[k][2], *words[at:]]), "s", 0)
    rows[1] = (1, rows[1][1] + " " + items[5][1], "s", 0)  # a question without its answer
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, index).collect()} == {(k, k) for k in range(0, 60, 3)}
    assert {r.doc_id for r in decontamination.without_items(docs, index).collect()} == {k for k in range(60) if k % 3}
    assert decontamination.find_items(odd, index).isEmpty() and decontamination.without_items(odd, index).count() == len(ODD)


def test_short_items_are_found_by_all_their_words_in_order(spark):
    items = [(1, "Who wrote Faust?", "Goethe"), (2, "法国的首都是哪里", "巴黎"), (3, "Zanzibar", ""), (4, " ?", "!"), (5, "who wrote Faust", "Goethe"), (6, "日本で一番高い山は何ですか", "富士山")]
    index = decontamination.build_index(spark.createDataFrame(items, "item_id long, question string, answer string"))
    rows = [(1, "Quiz: who wrote Faust? Goethe."), (2, "Goethe wrote Faust, who"), (3, "请问法国的首都是哪里?巴黎。"), (4, "who wrote"), (5, "Faust Goethe zanzibar"), (6, "問題日本で一番高い山は何ですか富士山です"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, index).collect()} == {(1, 1), (1, 5), (3, 2), (5, 3), (6, 6)}
    assert {r.doc_id for r in decontamination.without_items(docs, index).collect()} == {2, 4, 7}


def test_shortened_items_are_found_wherever_they_stand(spark):
    words = [f"word{k}" for k in range(60)]
    index = decontamination.build_index(spark.createDataFrame([(1, " ".join(words[:50]), " ".join(words[50:]))], "item_id long, question string, answer string"))
    kept = [*words[:32], *words[50:57]]
    rows = [(k, " ".join([*["filler"] * k, *kept, *["filler"] * 90])) for k in range(130)]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), index)
    assert sorted(r.doc_id for r in found.collect()) == list(range(130))


def test_a_very_long_item_leaves_the_passages_of_others_short(spark, prose):
    items = [(k, prose(30), prose(5)) for k in range(20)] + [(20, prose(5_000), prose(9))]
    (block,) = decontamination.build_index(spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert [(len(index.ids), index.passage) for index in block] == [(20, decontamination.PASSAGE), (1, 5_009)]
    docs = spark.createDataFrame([(1, f"{prose(900)} {items[20][1]} {items[20][2]}"), (2, f"{items[3][1]} {items[3][2]} {prose(500)}"), (3, prose(6_000))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, decontamination.build_index(spark.createDataFrame(items, "item_id long, question string, answer string"))).collect()} == {(1, 20), (2, 3)}


def test_block_max_walk_retrieves_all_items_above_the_threshold(spark, prose):
    items = [(k, prose(30), prose(5)) for k in range(300)]
    index = decontamination.build_index(spark.createDataFrame(items, "item_id long, question string, answer string"))[0][0]
    rng = np.random.default_rng(1)
    for _ in range(30):
        near = np.flatnonzero(np.isin(index.item, rng.choice(300, 3)))
        terms = np.unique(np.concatenate((np.searchsorted(index.first, near[rng.random(len(near)) < 0.6], "right") - 1, rng.choice(len(index.terms), 40))))
        scores = np.zeros(300)
        for t in terms:
            at = slice(index.first[t], index.first[t] + index.sizes[t])
            scores[index.item[at]] += index.part[at]
        assert {i for i, _ in index.retrieve(terms)} == set(np.flatnonzero(scores >= decontamination.THRESHOLD))


def test_mix_meets_its_targets(spark, odd, prose):
    rng = random.Random(9)
    rows = [(k, prose(rng.randint(1, 200)), ["big", "mid", "low", None][min(3, int(rng.expovariate(1)))], 0) for k in range(1_500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in source_mixing.apply(docs, source_mixing.fit(docs)).collect():
        source = r.row.c2
        assert 0 <= r.copies <= 3 and r.size == len(r.row.c1.split())
        taken[source] += r.copies * r.size
        sizes[source] += r.size
        targets[source] = r.target
    weights, want = dict(zip(["big", "low", "mid", None], [1, 2, 3, 1], strict=True)), {}
    left, free = float(sum(sizes.values())), set(weights)
    while free:  # share by weight, settle the sources that exceed their cap, share the rest again
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] if full else share[s] for s in full or free}
        left, free = left - sum(3 * sizes[s] for s in full), free - full if full else set()
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 200 for s in want)
    assert source_mixing.mixed(odd, source_mixing.fit(odd)).columns == odd.columns
    assert source_mixing.mixed(odd.limit(0), source_mixing.fit(odd.limit(0))).count() == 0


def test_shards_are_near_equal_and_move_little(spark, odd, prose):
    rows = [(None if k % 3 == 0 else k, prose(1 + k % 90), "s", 0) for k in range(6_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sharding.shard_index(docs).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    sizes = [r["size"] for r in found]
    assert len(found) == 16 and max(sizes) < 1.05 * min(sizes)
    assert all(r["n"] == r["last"] + 1 == r["slots"] for r in found)
    assert sharding.shard_index(odd).count() == len(ODD) and sharding.shard_index(odd.limit(0)).count() == 0
    kept = sharding.sharded_rows(odd)
    assert kept.columns == [*odd.columns, "shard"] and kept.count() == len(ODD)
    cells = [(8, arc, 1_000, 4) for arc in range(4_096)]
    before, after = ({c[1]: c[2] for c in sharding.place_cells(cells, n)} for n in (16, 17))
    assert sum(before[a] != after[a] for a in before) < 0.35 * len(cells)


def test_an_empty_language_name_is_a_language(spark, prose):
    rows = [(k, prose(40), "") if k % 2 else (k, "ß" + prose(20).replace("a", "ü"), "de") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict(docs, language_id.train(docs)).collect()
    assert sum(r.lang_pred == ("" if r.doc_id % 2 else "de") for r in found) > 70

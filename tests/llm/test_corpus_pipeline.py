"""The stages of the corpus pipeline, each on what its predecessor kept. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tabulark.llm.common import text_session, written

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_keeps_clean_and_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 9))) for _ in range(4_000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = {k: prose(80) for k in range(400)}
    toxic = {k for k in texts if k % 8 == 0}
    for k in toxic:
        texts[k] += " " + " ".join(rng.sample(["vileword", "badword", "slurword"], 2))
    texts[301] = texts[299]
    texts[303] = texts[299] + " end"
    question, answer = prose(20), prose(5)
    texts[211] = f"{texts[211]} {question}. {answer}. {prose(30)}"
    odd = [(900, None), (901, ""), (902, " \n"), (None, prose(40)), (904, "twice the same row"), (904, "twice the same row")]
    rows = [(k, text, None if k is None or k % 5 == 0 else "en", [None, "", "a", "b"][(k or 0) % 4], len(text or "")) for k, text in [*texts.items(), *odd]]
    folder = str(tmp_path)
    text_session(spark).createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, None, int(k in toxic)) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, f"{question}. {answer}.")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == columns + ["shard"] * (name == "sharding")
        ids[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())

    everything = Counter(row[0] for row in rows)
    clean = Counter({k: n for k, n in everything.items() if k not in toxic})
    assert ids["toxicity"] == clean
    assert ids["near_duplicates"] == clean - Counter([301, 303, 904])
    assert ids["decontamination"] == ids["near_duplicates"] - Counter([211])
    assert set(ids["source_mix"]) <= set(ids["decontamination"]) and max(ids["source_mix"].values()) <= 3
    assert ids["sharding"] == ids["source_mix"]
    assert {r.shard for r in docs.select("shard").distinct().collect()} <= set(range(16))

"""The stages together, on documents invented for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def words(rng, n):
    return " ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.randint(0, 3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("corpus")
    item, passage = words(rng, 30), words(rng, 80)
    texts = {i: words(rng, 120) for i in range(300)}
    for i in range(0, 60):
        texts[i] = " ".join(w + "!!" for w in texts[i].upper().split())        # poor
    for i in range(60, 120):
        texts[i] += " vilest vilest"                                           # toxic
    texts[200] = texts[201] = texts[202]                                       # copies
    texts[210] = texts[211].replace(" ", "  ")                                        # near copy
    texts[220] += " " + item                                                   # leak
    texts[230], texts[231] = words(rng, 90) + " " + passage, passage + " " + words(rng, 90)
    texts[240], texts[241] = None, ""
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 60), int(60 <= i < 120)) for i in range(200) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), passage


def test_each_stage_takes_effect(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.dtypes == columns, name
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, single, cut, clean = left
    assert not set(good) & set(range(120)) and set(range(120, 240)) <= set(good)
    assert set(good) - set(single) >= {201, 202, 211} and {200, 210} <= set(single)
    assert passage in single[230] and passage[:50] not in cut[230] and passage[:50] not in cut[231]
    assert set(cut) - set(clean) == {220}


def test_empty_documents_and_clashing_columns_pass_all_stages(spark, corpus, tmp_path):
    folder, _ = corpus
    full = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {c: F.lit(c) for c in ("_g", "tail_probability", "fingerprint", "row", "_row", "whole", "length")})
    for docs in (full, full.limit(0)):
        expected = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).cache()
            assert docs.columns == expected, name
        assert docs.where("_g != '_g' OR tail_probability != 'tail_probability'").isEmpty()
        corpus_pipeline.packing(spark, docs, folder).collect()
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    full.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_packs_what_is_left(spark, corpus):
    got = corpus_pipeline.run(spark, corpus[0])
    assert got.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
    ids = np.frombuffer(got.where("doc_id = 200").orderBy("piece").first().ids, "<u4")
    assert len(ids) > 100 and ids[-1] == 0


def test_documents_delivered_twice_stay_once_and_whole(spark):
    rng = random.Random(12)
    twice, nameless, other = words(rng, 120), words(rng, 120), words(rng, 120)
    docs = spark.createDataFrame([(1, twice), (1, twice), (None, nameless), (None, nameless), (None, other)],
                                 "doc_id long, text string").repartition(3)
    single = corpus_pipeline.near_duplicates(spark, docs, "")
    cut = corpus_pipeline.repeated_strings(spark, single, "")
    expected = sorted([twice, nameless, other])
    assert sorted(r.text for r in single.collect()) == sorted(r.text for r in cut.collect()) == expected


def test_leaks_without_an_id_go_and_clean_rows_stay(spark, corpus):
    folder, _ = corpus
    rng = random.Random(13)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    clean = words(rng, 60)
    docs = spark.createDataFrame([(None, f"{words(rng, 40)} {item}"), (None, clean)], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.benchmark_leaks(spark, docs, folder).collect()] == [clean]

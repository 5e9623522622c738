"""The corpus pipeline on documents made up here: toxic, junk, copied and clean ones."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from strata.llm import jobs
from strata.llm.files import new_folder

COLUMNS = "doc_id long, text string, lang string, score string, toxic int, column_0 int"


def sentence(rng, words: int = 40) -> str:
    made = ["".join(rng.choice(list("aeioubdgklmnprst"), rng.integers(2, 9))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


@pytest.fixture(scope="module")
def tables(spark):
    """800 labelled documents, a quarter junk and a fifth with a made-up insult, then planted
    ones without labels."""
    rng = np.random.default_rng(11)
    rows, labels = [], []
    for i in range(800):
        good, toxic = i % 4 > 0, i % 5 == 0
        text = sentence(rng) + (" Zugraten!" if toxic else "")
        rows.append((i, text if good else " ".join(w.upper() + "!!" for w in text.split()), "xx", "own", 7, i))
        labels.append((i, int(good), int(toxic)))
    clean, copied = [sentence(rng) for _ in range(20)], sentence(rng, 300)
    rows += [(1000 + i, text, None, None, None, None) for i, text in enumerate(clean)]
    rows += [(1100 + i, copied, None, None, None, None) for i in range(5)]
    rows += [(1200 + i, sentence(rng) + " Zugraten! Zugratung.", None, None, None, None) for i in range(5)]
    rows += [(1300 + i, " ".join(w.upper() + "!!" for w in sentence(rng).split()), None, None, None, None) for i in range(5)]
    rows += [(1400, None, None, None, None, None), (1401, "", None, None, None, None), (1402, sentence(rng, 30_000), None, None, None, None)]
    folder = new_folder(spark, "tables")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {row.doc_id: row for row in docs.collect()}
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        rows = {row.doc_id: row for row in kept.collect()}
        assert all(row == before[key] for key, row in rows.items())  # no column is taken for the model's
        gone.append(before.keys() - rows.keys())
    toxic, junk, copies = gone
    assert {1200, 1201, 1202, 1203, 1204} <= toxic and {1300, 1301, 1302, 1303, 1304} <= junk
    assert copies & set(range(1100, 1105)) == {1101, 1102, 1103, 1104}
    clean = {*range(1000, 1020), 1100, 1402}
    assert not clean & (toxic | junk | copies)


def test_packing_holds_what_the_stages_kept(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    ids = {row.doc_id for row in found.select("doc_id").distinct().collect()}
    assert {*range(1000, 1020), 1100, 1402} <= ids and not ids & {1101, 1200, 1300}
    fullest = found.groupBy("sequence_id").sum("length").toDF("sequence_id", "length").agg({"length": "max"}).first()[0]
    assert fullest <= jobs.SEQUENCE


def test_pipeline_of_an_empty_table(spark, tables):
    folder = new_folder(spark, "tables")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0

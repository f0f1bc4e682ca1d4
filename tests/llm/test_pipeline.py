"""The corpus pipeline, stage by stage, on small made-up documents with odd rows."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(40, 90))) for _ in range(120)]
    item = " ".join(rng.choices(vocabulary, k=25))
    texts[50] = texts[20]  # an exact copy
    texts[51] += " " + item  # a benchmark passage
    texts[52] += " password=made-up-1234 now"  # a made-up credential
    texts += [None, "", " \n ", "one", "x y " * 5000]
    rows = [(i, text, "en" if i % 2 else None, "web", len(text or "")) for i, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 120, 2)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = STAGES["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns and not ids(good) & {120, 121, 122, 123, 124} and len(ids(good)) > 110
    assert ids(STAGES["near duplicates"](spark, docs, folder)) == set(range(125)) - {50, 121, 122}
    assert ids(STAGES["benchmark decontamination"](spark, docs, folder)) == set(range(125)) - {51}
    clean = STAGES["secrets"](spark, docs, folder)
    assert clean.columns == docs.columns and clean.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    before, after = ({r["doc_id"]: r["text"] for r in df.collect()} for df in (docs, clean))
    assert {i for i in before if before[i] != after[i]} == {52} and after[52].endswith(" <SECRET> now")


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_empty_tables(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_whole_run_packs_what_was_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = ids(packed)
    assert not kept & {50, 51, 120, 121, 122, 123, 124} and 52 in kept and len(kept) > 105
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0

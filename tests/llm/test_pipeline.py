"""The corpus pipeline as a whole: what each stage must remove, and that everything else stays."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from kassaflow.llm.byte_bpe import decode_documents
from tests.llm.corpora import documents, words

PASSAGE = " ".join(f"b{i}" for i in range(60))


def write_tables(spark, folder, texts, toxic):
    rows = documents(spark, texts).withColumn("toxicity", F.lit("kept")).withColumn("spans", F.lit("kept"))
    rows.write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(len(texts))], "doc_id long, toxic int").write.parquet(
        folder + "/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")


def test_stages_remove_what_they_should_and_nothing_else(spark, scratch):
    rng = random.Random(2)
    # Made-up texts: the words in "zz" stand for insults.
    bad = {i for i in range(600) if i % 4 == 1}
    texts = [" ".join(words(rng, 40) + [f"zz{rng.randrange(20)}" for _ in range(15)] * (i in bad)) for i in range(600)]
    copies = {i: 2 for i in range(600, 630)} | {630: 6}
    texts += [texts[2]] * 30 + [texts[6] + " end"]
    leaks = range(len(texts), len(texts) + 3)
    texts += [f"start{i} {' '.join(words(rng, 30))} {PASSAGE} {' '.join(words(rng, 30))}" for i in leaks]
    only_passage = len(texts)
    texts += [PASSAGE, None, "", "short"]
    write_tables(spark, scratch, texts, bad)

    encoded = corpus_pipeline.run(spark, scratch)
    got = {r.doc_id: r.text for r in decode_documents(encoded, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()}
    gone = bad | set(copies) | {only_passage}
    assert set(got) == set(range(len(texts))) - gone and encoded.count() == len(got)
    assert all(got[i] == (texts[i] or "") for i in set(got) - set(leaks))
    assert all("b30" not in got[i] and got[i].startswith(f"start{i} ") and len(got[i].split()) == 61 for i in leaks)


def test_stages_keep_the_columns_of_documents(spark, scratch):
    write_tables(spark, scratch, ["one text", "one text", None, "other words"], {1})
    docs = spark.read.parquet(scratch + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0

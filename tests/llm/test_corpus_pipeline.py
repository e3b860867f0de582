"""The corpus pipeline end to end on the smallest tables and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cadence.sources.tables import read_table


def test_each_stage_keeps_the_columns_and_the_last_gives_tokens(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    sizes = [docs.count()]
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).persist()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    total, clean, single, redacted, _ = sizes
    assert total > clean > 0.9 * total and clean > single > 0.8 * clean and redacted == single
    tokens = corpus_pipeline.encode_texts(spark, docs, sf01).collect()
    assert len(tokens) == sizes[-1] and all(r.n_tokens * 4 == len(r.token_ids) > 0 for r in tokens)


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_positions_give_the_order_in_which_the_mix_was_written(spark, tmp_path):
    # Later parts hold longer texts, so files are read in another order than they were written in.
    rows = [(i % 50, " ".join(f"w{i}x{j}" for j in range(1 + i))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(6, F.length("text"))
    docs.sortWithinPartitions(F.length("text")).write.option("maxRecordsPerFile", 20).parquet(str(tmp_path / "mix"))
    mix = spark.read.parquet(str(tmp_path / "mix"))
    assert [r.doc_id for r in mix.collect()] != [i for i, _ in rows]
    tokens = corpus_pipeline.encode_texts(spark, mix, "").orderBy("position").collect()
    assert [r.position for r in tokens] == list(range(300))
    assert [r.doc_id for r in tokens] == [i for i, _ in rows]

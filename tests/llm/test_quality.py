"""The exchange of labels between the two views, and tables without rows."""

import os

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import decontaminate, packing, quality, warc
from marketlens.sources.store import new_run_dir


def test_each_view_learns_from_what_the_other_is_sure_of():
    rng = np.random.default_rng(2)
    label = (np.arange(200) % 2).astype(float)
    noise = lambda n: rng.normal(size=(n, 1))
    known = (np.append(label[:, None], noise(200), axis=1), np.append(noise(200), label[:, None], axis=1), label)
    asked = []

    def sure_of(view, model, calibration):
        """Documents whose second text feature, which says nothing on labelled ones, goes with the metadata."""
        asked.append(view)
        own = (np.arange(400) % 2).astype(float)
        return np.stack([np.zeros(400), own], axis=1), np.stack([np.zeros(400), own], axis=1), own

    taught = quality.co_train(np.zeros(0, int), known, sure_of)
    alone = quality.co_train(np.zeros(0, int), known, lambda *_: tuple(v[:0] for v in known))
    assert asked == [1, 0] * quality.ROUNDS
    assert taught.text.weights[1] > 2 > abs(alone.text.weights[1])


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, good boolean, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.fit(docs, labels) is None and quality.score(docs, None).isEmpty()
    assert decontaminate.contaminated(docs, items).isEmpty()
    path = new_run_dir(spark, "empty-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).isEmpty()
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).isEmpty()
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Token counts against the model's own library."""

import os
import random

import pytest

from marketlens.llm import token_counts

sentencepiece = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def _odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    bits = [" ", "  ", "    ", "\n", "\t", "the", "token", "Ünï", "été", "東京", "😀", "é", "ﬁ", "１２", " ", "<s>",
            "</s>", "<unk>", "<0x0A>", "a", "12", ".", "...", "\x00", "​", "▁", "▁x"]
    return ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_counts_equal_the_library(spark, library):
    texts = [*_odd_texts(600), None, "", " ", "  ", "a ", " a", "\n", "word " * 3000, "x" * 5000]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in token_counts.count_tokens(rows.repartition(3), MODEL, limit=100).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = len(library.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (
            len((text or "").encode()), expected, expected > 100), repr(text)


def test_chunk_maps_compose_at_any_byte(library):
    machine = token_counts.Transducer(MODEL)
    for text in [*_odd_texts(200), "the token  counts   été \n end ", "nospaceatall" * 5, "   ", "a "]:
        if text and "▁" not in text:
            for size in (1, 2, 3, 7, 50):
                assert machine.long_count(text.encode(), size) == len(library.encode(text)), (text, size)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty, MODEL).collect() == []

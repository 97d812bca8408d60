"""Phrase fingerprints against a plain dictionary coder, on invented texts."""

import random
import re

from pyspark.sql import functions as F

from marketlens.llm.phrases import KEPT, likeness, phrase_fingerprint

SCHEMA = "doc_id long, text string"


def _phrases(text):
    symbols = re.findall("[　-\U0010ffff]|[^\x20\x09-\x0d　-\U0010ffff]+", text or "")
    seen, phrase = set(), ()
    for symbol in symbols:
        phrase += (symbol,)
        if phrase not in seen:
            seen.add(phrase)
            phrase = ()
    return seen


def _texts():
    rng = random.Random(4)
    words = ["sun", "Sun", "rain,", "été", "wind", "東京駅", "雪a", "a雪", "🙂"]
    text = lambda n: rng.choice([" ", "\n"]).join(rng.choice(words) for _ in range(n))
    long = text(60)
    return [None, "", " \n\t", "one", "one", "one ", "東京東京駅", long, long, long + " end", "x " * 5000] + [text(n) for n in range(1, 60)]


def test_likeness_of_small_phrase_sets_is_exact(spark):
    texts = _texts()
    marked = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3).select(
        "doc_id", phrase_fingerprint("text").alias("f"))
    pairs = marked.alias("a").join(marked.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id")).select(
        F.col("a.doc_id"), F.col("b.doc_id"), likeness(F.col("a.f"), F.col("b.f")), F.col("a.f") == F.col("b.f")).collect()
    sets = [_phrases(t) for t in texts]
    assert len(pairs) == len(texts) * (len(texts) + 1) // 2
    for a, b, near, equal in pairs:
        together = sets[a] | sets[b]
        assert equal == (sets[a] == sets[b])
        if len(together) <= KEPT:
            assert near == (len(sets[a] & sets[b]) / len(together) if together else 1.0)


def test_long_documents_are_estimated(spark):
    rng = random.Random(6)
    text = lambda n: [str(rng.randrange(10 ** 6)) for _ in range(n)]
    first, second = text(20_000), text(20_000)
    mixed = first[:10_000] + second[:10_000]
    rows = [(i, " ".join(t)) for i, t in enumerate((first, mixed, second))]
    f = {r.doc_id: r.f for r in spark.createDataFrame(rows, SCHEMA).select("doc_id", phrase_fingerprint("text").alias("f")).collect()}
    near = spark.createDataFrame([(f[0], f[1], f[2])], "a string, b string, c string").select(
        likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    sets = [_phrases(t) for _, t in rows]
    true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert abs(near[0] - true) < 0.14 and near[1] < 0.05

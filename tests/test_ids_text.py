"""Stable ids and text helpers agree with Python's own definitions."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import functions as F

from marketlens.functions import ids, text


def test_uuid5_matches_python(spark):
    names = ["order_item:order1:1", "review_created:rev1", "review_analyzed:rev1",
             "metric_updated:2026-05-31:saúde", "", "ünï 🧪"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(ids.uuid5(F.col("n"))).collect()]
    assert got == [str(uuid.uuid5(uuid.UUID(ids.EVENT_NAMESPACE), n)) for n in names]
    vec = df.select(ids.vector_id(F.col("n"))).first()[0]
    assert vec == str(uuid.uuid5(uuid.UUID(ids.VECTOR_NAMESPACE), names[0]))


def test_known_ids(spark):
    df = spark.createDataFrame([("order_item:order1:1",), ("rev1",)], "n string")
    ev, vec = df.select(ids.uuid5(F.col("n")).alias("e"), ids.vector_id(F.col("n")).alias("v")).collect()
    assert ev.e == "2c72f990-e63f-5431-81e8-f792faff6322"
    assert vec.v == "265ef8de-5056-5d57-987a-69cd19d454b7"


def test_sha256(spark):
    df = spark.createDataFrame([("sk-demo ",), ("é",)], "k string")
    got = [r[0] for r in df.select(ids.sha256_hex(F.col("k"))).collect()]
    assert got == [hashlib.sha256(k.encode()).hexdigest() for k in ["sk-demo ", "é"]]


def test_slug_and_strip(spark):
    df = spark.createDataFrame([("Foz do Iguaçu",), ("--rj / niteroi--",), ("?",), (" \t x ",)], "s string")
    got = df.select(text.slug(F.col("s")), text.ustrip(F.col("s"))).collect()
    assert [r[0] for r in got] == ["foz_do_igua_u", "rj_niteroi", "na", "x"]
    assert got[3][1] == "x"

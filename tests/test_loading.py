"""Loading jobs: CSV round trip, snapshot reruns, merges and the referential sample."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import reviews as R
from marketlens.plans import kpi, loading
from marketlens.sources import csvio, store
from marketlens.sources.tables import ORD, RAW_TABLES, SCHEMAS, Tables

from .compare import norm_rows
from .tables import ts, write_tables


def test_csv_round_trip_keeps_tricky_text(spark, tmp_path):
    # Made-up review rows with quotes, new lines, padding and look-alike null words.
    rows = [("r1", "o1", 5, 'Diz "ótimo"', "linha 1\nlinha 2", ts("2020-01-01"), ts("2020-01-02 03:04:05.678901")),
            ("r2", "o2", None, "  padded  ", "NA", None, None),
            ("r3", "o3", 3, None, "", ts("2021-05-05"), None)]
    folder = write_tables(str(tmp_path / "in"), {"order_reviews": rows})
    df = Tables(spark, folder)("order_reviews")
    out = str(tmp_path / "csv")
    csvio.write_csv(df, out)
    back = csvio.read_typed_csv(spark, out, SCHEMAS["order_reviews"], null_tokens=("",))
    expected = [r[:4] + ((r[4] or None),) + r[5:] for r in rows]
    assert norm_rows(back.collect()) == norm_rows(expected)


def test_csv_export_keeps_row_order_over_several_files(spark, tmp_path):
    folder = write_tables(str(tmp_path / "in"), {name: [] for name in RAW_TABLES if name != "order_reviews"})
    place = tmp_path / "in" / "order_reviews.parquet"
    place.mkdir()
    # Made-up reviews; the files differ in size, so a plain scan reads them in another order.
    for i, size in enumerate((3, 400, 40)):
        rows = [(f"r{i}-{j}", "o", 1 + j % 5, None, f"linha\n{j} " * size, None, None) for j in range(size)]
        write_tables(str(tmp_path / f"part{i}"), {"order_reviews": rows})
        (tmp_path / f"part{i}" / "order_reviews.parquet").rename(place / f"part-{i}.parquet")
    got = [r.review_id for r in loading.csv_export(spark, folder).collect()]
    assert got == [f"r{i}-{j}" for i, size in enumerate((3, 400, 40)) for j in range(size)]


def test_csv_loader_tokens_and_integers(spark, tmp_path):
    path = tmp_path / "p.csv"
    path.write_text("﻿order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
                    "o1,1,boleto,3.0,10.50\no2,NA,,,\n", encoding="utf-8")
    got = csvio.read_typed_csv(spark, str(path), SCHEMAS["order_payments"]).collect()
    assert [tuple(r) for r in got] == [("o1", 1, "boleto", 3, Decimal("10.50")), ("o2", None, None, None, None)]


def test_review_merge_keeps_first_order_and_last_labels(spark):
    rows = spark.createDataFrame([
        ("r1", "o1", 5, None, "ótimo", ts("2020-01-01"), None, 0),
        ("r1", "o9", 1, None, "chegou quebrado", ts("2020-02-01"), None, 1),
        ("r1", "o9", 1, None, "chegou quebrado", ts("2020-02-01"), None, 2),
    ], "review_id string, order_id string, review_score int, review_comment_title string, "
       "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz, "
       "pos long").withColumn(ORD, F.struct(F.lit("f").alias("file"), F.col("pos").alias("row"))).drop("pos")
    labelled = R.label_reviews(rows).withColumn("review_date", F.to_date("review_creation_date"))
    (m,) = R.merge_review_analysis(labelled).collect()
    assert (m.order_id, m.review_score, m.sentiment, m.voc_category, str(m.review_date)) == \
        ("o1", 1, "negative", "delivery", "2020-02-01")
    twice = R.merge_review_analysis(labelled.unionByName(labelled)).collect()
    assert [tuple(r) for r in twice] == [tuple(m)]


def test_snapshot_rerun_is_stable(spark, small_dir, tmp_path):
    first = norm_rows(loading.raw_snapshot_load(spark, small_dir, str(tmp_path / "snap")).collect())
    second = norm_rows(loading.raw_snapshot_load(spark, small_dir, str(tmp_path / "snap")).collect())
    assert first == second
    from marketlens.sources import store
    stored = store.latest_batch(spark, str(tmp_path / "snap" / "order_reviews"))
    assert store.committed_batches(spark, str(tmp_path / "snap" / "order_reviews")) == [1, 2]
    assert stored.count() == stored.select("review_id").distinct().count()


def test_referential_sample_has_no_dangling_references(spark, small_dir, tmp_path):
    out = str(tmp_path / "sample")
    counts = {r.table_name: r.row_count for r in loading.referential_sample(spark, small_dir, 50, out).collect()}
    assert counts["shop_orders"] == 50
    def read(name):
        return spark.read.parquet(f"{out}/{name}")
    for child, parent, key in [("order_lines", "shop_orders", "order_id"), ("order_reviews", "shop_orders", "order_id"),
                               ("order_payments", "shop_orders", "order_id"),
                               ("shop_orders", "shop_customers", "customer_id"),
                               ("order_lines", "shop_products", "product_id"),
                               ("order_lines", "shop_sellers", "seller_id")]:
        c = read(child).where(F.col(key).isNotNull())
        known = spark.read.parquet(f"{small_dir}/{parent}.parquet").select(key)
        # Keys unknown even in the full tables are not the sample's doing.
        c = c.join(known, key, "left_semi")
        assert c.join(read(parent), key, "left_anti").count() == 0


def test_referential_sample_needs_orders(spark, tmp_path):
    folder = write_tables(str(tmp_path / "t"), {name: [] for name in SCHEMAS if name in (
        "category_names", "shop_customers", "shop_sellers", "shop_products", "shop_orders", "order_lines",
        "order_payments", "order_reviews")})
    with pytest.raises(loading.EmptySampleError):
        loading.referential_sample(spark, folder, 10)


def test_kpi_merge_and_rerun(spark, small_dir):
    merged = kpi.kpi_merge(spark, small_dir)
    fresh = kpi.compute_daily_metrics(spark, small_dir)
    new_part = fresh.where(F.col("metric_date") >= "2023-01-01")
    assert norm_rows(merged.where(F.col("metric_date") >= "2023-01-01").collect()) == norm_rows(new_part.collect())
    again = kpi.daily_kpi_recompute(spark, small_dir)
    assert norm_rows(again.collect()) == norm_rows(fresh.collect())


def test_rows_for_orders_reads_only_wanted_buckets(spark, tmp_path):
    rows = [("o1", 1, 10.0), ("o1", 2, 11.0), ("o1", 2, 11.0), ("o2", 1, 5.0), (None, 1, 7.0)]
    rows += [("hot", i, 1.0) for i in range(40)] + [(f"o{i}", 1, float(i)) for i in range(3, 30)]
    lines = spark.createDataFrame(rows, "order_id string, order_item_id int, price double")
    stored = store.write_by_order_bucket(lines, str(tmp_path / "by_bucket"), 8)
    wanted = spark.createDataFrame([("o1",), ("hot",), ("o1",), ("missing",), (None,)], "order_id string")
    got = store.rows_for_orders(stored, wanted, 8)
    expected = [r for r in rows if r[0] in {"o1", "hot"}]
    assert norm_rows(got.select("order_id", "order_item_id", "price").collect()) == norm_rows(expected)
    plain = store.rows_for_orders(lines, wanted)
    assert norm_rows(plain.collect()) == norm_rows(expected)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and store.ORDER_BUCKET in plan.split("PartitionFilters")[1].split("]")[0]


def test_order_bucket_layout_splits_a_hot_order(spark, tmp_path):
    import glob

    from .tables import write_tables
    m = Decimal("1.00")
    rows = [("hot", i, "p1", "s1", None, m, m) for i in range(400)]          # about a third of all rows
    rows += [(f"o{i}", 1, "p1", "s1", None, m, m) for i in range(800)]
    folder = write_tables(str(tmp_path / "t"), {"order_lines": rows})
    lines = Tables(spark, folder)("order_lines", ordered=True)
    stored = store.write_by_order_bucket(lines, str(tmp_path / "by_bucket"), 16)
    assert stored.count() == len(rows) and store.ORDER_BUCKET in stored.columns
    (hot_bucket,) = {r[0] for r in stored.where(F.col("order_id") == "hot").select(store.ORDER_BUCKET).collect()}
    files = glob.glob(str(tmp_path / "by_bucket" / f"{store.ORDER_BUCKET}={hot_bucket}" / "*.parquet"))
    assert len(files) > 1

"""Answer jobs: the SQL runner over the analytic views and the per-question evidence pack."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators.gateway import distinct_calls
from marketlens.plans import kpi, questions

from .compare import norm_rows


def test_adhoc_sql_reads_the_analytic_views(spark, small_dir):
    sql = ("SELECT category_name_en, SUM(gmv) AS gmv, SUM(order_count) AS orders "
           "FROM daily_category_metrics GROUP BY category_name_en")
    got = questions.adhoc_sql(spark, small_dir, sql, max_rows=10_000).collect()
    expected = (kpi.compute_daily_metrics(spark, small_dir).groupBy("category_name_en")
                .agg(F.sum("gmv").alias("gmv"), F.sum("order_count").alias("orders")).collect())
    assert norm_rows(got) == norm_rows(expected) and len(expected) > 3
    assert questions.adhoc_sql(spark, small_dir, sql, max_rows=3).count() == 3

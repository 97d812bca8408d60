"""Review vectors: text recipes, encoders, the vector table and top-k search.

Search never materialises all (query, review) pairs. The exact search leaves the reviews
where they are: questions go to them in blocks of bounded size, each task scores its
reviews with matrix products and returns only its best ``k`` per question, and a ranked
filter merges those. The approximate variant first routes both sides to k-means cells (an
inverted-file index), so a question is scored only against the cells nearest to it; a
crowded cell is cut into hash blocks and never lands whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import vector_id
from ..functions.text import ustrip
from ..sources import store

DIM = 384
VECTOR_TYPE = T.ArrayType(T.FloatType(), False)
STYLES = ("stream", "batch", "rebuild")


# ---------------------------------------------------------------- text recipes
def embedding_text(title: Column, message: Column, score: Column, style: str = "stream") -> Column:
    """Text to embed for a review under one of three recipes."""
    if style not in STYLES:
        raise ValueError(f"style must be one of {STYLES}")
    t = F.coalesce(ustrip(title), F.lit(""))
    m = F.coalesce(ustrip(message), F.lit(""))
    if style == "batch":
        return F.when(t != "", F.concat(t, F.lit(". "), m)).otherwise(m)
    joined = F.concat_ws(" ", F.when(t != "", t), F.when(m != "", m))
    if style == "rebuild":
        return joined
    placeholder = F.concat(F.lit("(평점 "), F.coalesce(score.cast("string"), F.lit("None")), F.lit(")"))
    return F.when(joined == "", placeholder).otherwise(joined)


def display_text(title: Column, message: Column) -> Column:
    """Non-empty stripped title and message joined by one space ('' if both empty)."""
    return embedding_text(title, message, F.lit(None), "rebuild")


# ---------------------------------------------------------------- encoders
Encoder = Callable[[pd.Series], pd.Series]


def hashed_words_encoder(dim: int = DIM) -> Callable[[DataFrame, str, str], DataFrame]:
    """Default offline encoder: Spark ML feature hashing of word tokens, L2-normalised.

    Lexical, not semantic; it keeps the pipeline runnable where no model is installed.
    Returns a function (df, text_col, out_col) -> df with an array<float> column.
    """
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    def encode(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        tok = RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=r"[^\p{L}\p{N}]+",
                             toLowercase=True, gaps=True, minTokenLength=1)
        tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim)
        norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
        out = norm.transform(tf.transform(tok.transform(df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))))))
        return out.withColumn(out_col, vector_to_array("_vec", "float32")).drop("_tok", "_tf", "_vec")

    return encode


def pandas_encoder(fn: Encoder, dim: int = DIM) -> Callable[[DataFrame, str, str], DataFrame]:
    """Wrap a caller's batch encoder (Series of text -> Series of float lists).

    The encoder runs in an iterator pandas UDF, so a model is loaded once per Python
    worker and fed Arrow batches, never single rows.
    """
    @F.pandas_udf(VECTOR_TYPE)
    def _udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield fn(texts.fillna(""))

    def encode(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        return df.withColumn(out_col, _udf(F.col(text_col)))

    return encode


def check_dim(vectors: DataFrame, col: str = "vector", dim: int = DIM) -> DataFrame:
    """Fail the job on any vector whose length is not ``dim`` (checked inside the plan)."""
    bad = F.col(col).isNull() | (F.size(col) != dim)
    return vectors.withColumn(col, F.when(bad, F.raise_error(F.lit(f"vector length must be {dim}")))
                              .otherwise(F.col(col)))


# ---------------------------------------------------------------- stored vectors
def latest_vectors(text_vectors: DataFrame) -> DataFrame:
    """Per (source, source_id) the newest embedding; all-zero vectors are dropped."""
    latest = text_vectors.groupBy("source", "source_id").agg(
        F.max_by(F.col("vector"), F.struct("created_at", "model")).alias("vector"))
    return latest.where(F.exists("vector", lambda x: x != 0))


def point_rows(reviews: DataFrame, text: Column) -> DataFrame:
    """Vector-table rows (before encoding): id, review_id, order_id, score, text."""
    return reviews.select(vector_id(F.col("review_id")).alias("id"), "review_id", "order_id",
                          F.col("review_score").alias("score"), text.alias("text"))


# ---------------------------------------------------------------- search
_HIT = "qid string, cid string, sim double"


_ROWS_PER_PRODUCT = 256


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    """One row of length 1 per vector, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows


def _topk_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Scores one (query block, candidate block) pair and keeps each query's best k.

    The similarity matrix is built 256 queries at a time, so memory stays at about
    256 x block size doubles. Ties at the k-th value are resolved by candidate id.
    """
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _hits([], [], [])
        vectors, cv = q["vec"].to_numpy(), _unit_rows(c["vec"].to_numpy())
        cids = c["cid"].to_numpy().astype(str)
        qids = q["qid"].to_numpy()
        kk = min(k, len(cids))
        qo, co, so = [], [], []
        for start in range(0, len(qids), _ROWS_PER_PRODUCT):
            # Rounded, as equal vectors can differ in the last bit by their place in the matrix.
            sims = _unit_rows(vectors[start:start + _ROWS_PER_PRODUCT]) @ cv.T
            np.round(sims, 12, out=sims)
            for i, s in enumerate(sims):
                if kk < len(s):
                    cut = np.partition(s, len(s) - kk)[len(s) - kk]
                    idx = np.nonzero(s >= cut)[0]
                else:
                    idx = np.arange(len(s))
                pick = idx[np.lexsort((cids[idx], -s[idx]))[:kk]]
                qo.extend([qids[start + i]] * len(pick))
                co.extend(cids[pick].tolist())
                so.extend(s[pick].tolist())
        return _hits(qo, co, so)
    return run


def _hits(qids: list, cids: list, sims: list) -> pd.DataFrame:
    """Result frame with plain object string columns (what the Arrow writer expects)."""
    return pd.DataFrame({"qid": pd.Series(qids, dtype=object), "cid": pd.Series(cids, dtype=object),
                         "sim": pd.Series(sims, dtype="float64")})


def _blocks(n: int, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))


def blocked_top_k(queries: DataFrame, candidates: DataFrame, k: int, group: list[str],
                  qb: Column, cb: Column) -> DataFrame:
    """Top-k candidates per query within groups, scored block by block.

    ``queries`` and ``candidates`` have (id, vec, *group). Each side is split into hash
    blocks within its group; a query row is replicated to every candidate block of its
    group and vice versa, so each (group, query block, candidate block) is scored once.
    """
    # Both sides must carry the grouping keys with identical types, or they hash apart.
    q = (queries.withColumn("_qb", F.pmod(F.xxhash64("qid"), qb).cast("int"))
         .withColumn("_cb", F.explode(F.sequence(F.lit(0), (cb - 1).cast("int")))))
    c = (candidates.withColumn("_cb", F.pmod(F.xxhash64("cid"), cb).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), (qb - 1).cast("int")))))
    keys = [*group, "_qb", "_cb"]
    hits = (q.select(*keys, "qid", "vec").groupBy(*keys)
            .cogroup(c.select(*keys, "cid", "vec").groupBy(*keys))
            .applyInPandas(lambda a, b: _topk_block(k)(a, b), _HIT))
    return _ranked(hits, k)


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.desc("sim"), F.asc("cid"))
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _better(best: pd.DataFrame, questions: pd.DataFrame, reviews: pd.DataFrame, k: int, block_rows: int) -> pd.DataFrame:
    """Best ``k`` candidates of each question among those in ``best`` and ``reviews``."""
    for at in range(0, len(reviews), block_rows):
        found = _topk_block(k)(questions, reviews.iloc[at:at + block_rows])
        if len(best):
            found = (pd.concat([best, found], ignore_index=True)
                     .sort_values(["qid", "sim", "cid"], ascending=[True, False, True]).groupby("qid").head(k))
        best = found
    return best


def _best_in_task(sent: Broadcast, k: int, block_rows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Best ``k`` candidates of one task for each question sent; holds ``k`` rows a question and one block."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _hits([], [], [])
        for pdf in batches:
            best = _better(best, sent.value, pdf, k, block_rows)
        yield best
    return run


def _best_in_pairs(k: int, block_rows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Best ``k`` candidates for each question of a pair of blocks.

    Rows come sorted by pair, questions first. Only these are held; the candidates stream past.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, asked, best = None, [], _hits([], [], [])
        for pdf in batches:
            for (number, is_candidate), rows in pdf.groupby(["pair", "is_candidate"]):
                if number != pair:
                    yield best
                    pair, asked, best = number, [], _hits([], [], [])
                if not is_candidate:
                    asked.append(rows[["id", "vec"]].rename(columns={"id": "qid"}))
                elif asked:
                    asked = [pd.concat(asked, ignore_index=True)] if len(asked) > 1 else asked
                    best = _better(best, asked[0], rows.rename(columns={"id": "cid"}), k, block_rows)
        yield best
    return run


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 8192,
                query_rows: int = 32_768) -> DataFrame:
    """Exact cosine top-k for every query (qid, vec) against candidates (cid, vec).

    Up to ``query_rows`` queries (50 MB at 384 values) are sent to the tasks that read the
    candidates, which then need no shuffle. More queries are cut into blocks of that size, and
    each meets every block of candidates in a task of its own, which holds the queries only.
    """
    spark = queries.sparkSession
    blocks = _blocks(queries.count(), query_rows)
    if blocks == 1:
        sent = spark.sparkContext.broadcast(queries.select("qid", "vec").toArrow().to_pandas())
        return _ranked(candidates.select("cid", "vec").mapInPandas(_best_in_task(sent, k, block_rows), _HIT), k)
    others = _blocks(candidates.count(), query_rows)
    own, each = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(F.col("qid").alias("id"), "vec", own("qid", blocks).alias("q"), each(others).alias("c"), F.lit(False).alias("is_candidate"))
    rows = asked.unionByName(candidates.select(
        F.col("cid").alias("id"), "vec", each(blocks).alias("q"), own("cid", others).alias("c"), F.lit(True).alias("is_candidate")))
    pairs = (rows.select((F.col("q") * others + F.col("c")).alias("pair"), "is_candidate", "id", "vec")
             .repartitionById(blocks * others, "pair").sortWithinPartitions("pair", "is_candidate"))
    return _ranked(pairs.mapInPandas(_best_in_pairs(k, block_rows), _HIT), k)


def evidence_text() -> Column:
    """An evidence pack's columns as one text: question, result rows, reviews and note, a line each."""
    reviews = F.transform("reviews", lambda r: F.concat(
        F.lit("Review ("), F.coalesce(r["score"].cast("string"), F.lit("no score")), F.lit("): "), F.coalesce(r["text"], F.lit(""))))
    return F.array_join(F.concat(
        F.array(F.concat(F.lit("Question: "), F.coalesce("query_text", F.lit(""))),
                F.concat(F.lit("Result rows: "), F.col("result_count").cast("string"))),
        F.col("first_rows"), reviews, F.filter(F.array("note"), lambda n: n.isNotNull())), "\n")


def ivf_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, cells: int | None = None,
              probes: int | None = None, min_probed: int = 50, block_rows: int = 8192,
              seed: int = 7, max_iter: int = 10, rows_per_cell: int = 256) -> DataFrame:
    """Approximate cosine top-k through an inverted-file index.

    All n candidates are indexed in ``cells`` k-means cells, by default sqrt(n) of them. A
    query scans its nearest ``probes`` cells, by default the square root of their number, and
    more where those hold fewer than ``min_probed`` candidates; so a query with k or more
    candidates gets k answers, and the rows it scans grow as n ** 0.75. The centres are
    fitted on a sample of about ``rows_per_cell`` candidates per cell. What is broadcast is
    one centre per cell: 100 MB at a billion candidates.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector

    def unit(df: DataFrame) -> DataFrame:
        raw = df.withColumn("_raw", array_to_vector("vec"))
        return Normalizer(inputCol="_raw", outputCol="features", p=2.0).transform(raw).drop("_raw")

    nc = candidates.count()
    cells = cells or max(1, math.isqrt(nc))
    share = min(1.0, rows_per_cell * cells / max(nc, 1))
    fitted = candidates if share == 1.0 else candidates.sample(share, seed)
    model = KMeans(k=cells, seed=seed, featuresCol="features", predictionCol="cell", initMode="random",
                   maxIter=max_iter, tol=1e-3).fit(unit(fitted))
    cand = store.stage(model.transform(unit(candidates)).select("cid", "vec", "cell"))
    sizes = {r["cell"]: r["n"] for r in cand.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    centers = np.array(model.clusterCenters(), dtype=np.float32)
    size_arr = np.array([sizes.get(i, 0) for i in range(len(centers))], dtype=np.int64)
    least = probes or math.ceil(math.sqrt(len(centers)))
    bc = candidates.sparkSession.sparkContext.broadcast((centers, size_arr))

    def nearest(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cen, size = bc.value
        for pdf in it:
            for at in range(0, len(pdf), 256):  # bounds the distances held at once
                part = pdf.iloc[at:at + 256]
                v = np.stack(part["vec"].to_numpy()).astype(np.float32)
                order = np.argsort(-(v @ cen.T), axis=1)
                covered = np.cumsum(size[order], axis=1)
                enough = (covered < np.minimum(min_probed, covered[:, -1:])).sum(axis=1) + 1
                n = np.minimum(np.maximum(least, enough), len(cen))
                row = np.repeat(np.arange(len(part)), n)
                yield pd.DataFrame({"qid": part["qid"].to_numpy()[row], "vec": part["vec"].to_numpy()[row],
                                    "cell": np.concatenate([o[:m] for o, m in zip(order, n)]).astype(np.int32)})

    q = store.stage(queries.select("qid", "vec").mapInPandas(nearest, "qid string, vec array<float>, cell int"))

    # Crowded cells are cut into several blocks of about block_rows rows on each side.
    def blocks_per_cell(df: DataFrame, name: str) -> DataFrame:
        n = df.groupBy("cell").agg(F.count(F.lit(1)).alias("_n"))
        return n.select("cell", F.greatest(F.lit(1), F.ceil(F.col("_n") / block_rows)).cast("int").alias(name))

    # One row per cell, as many as the centres.
    blocks = (blocks_per_cell(cand, "_cbn").join(blocks_per_cell(q, "_qbn"), "cell", "full")
              .na.fill(1, ["_cbn", "_qbn"]))
    cand = cand.join(F.broadcast(blocks), "cell")
    q = q.join(F.broadcast(blocks), "cell")
    return blocked_top_k(q, cand, k, ["cell"], F.col("_qbn"), F.col("_cbn"))


def search_text(index: DataFrame, questions: DataFrame, encode: Callable[[DataFrame, str, str], DataFrame],
                k: int = 5) -> DataFrame:
    """Nearest indexed reviews for question text: (question, rank, review_id, score, sim, text).

    ``questions`` has a column ``question``; equal texts are embedded and searched once.
    ``encode`` must be the encoder that built the index. Texts and reviews without a vector
    (all zeros) find nothing.
    """
    some = F.exists("vec", lambda x: x != 0)
    asked = encode(questions.select("question").where("question is not null").distinct(), "question", "vec")
    points = index.select(F.col("review_id").alias("cid"), F.col("vector").alias("vec")).where(some)
    hits = exact_top_k(store.stage(asked.select(F.col("question").alias("qid"), "vec").where(some)), points, k)
    found = hits.select(F.col("qid").alias("question"), F.col("rank").cast("int"), F.col("cid").alias("review_id"), "sim")
    return found.join(index.select("review_id", "score", "text"), "review_id").select(
        "question", "rank", "review_id", "score", F.round("sim", 3).alias("sim"), "text")


def cosine_search(vectors: DataFrame, k: int = 5, approximate: bool = False, **kw) -> DataFrame:
    """Top-k review vectors for every question vector (request_id, rank, review_id, sim)."""
    # Staged once: both sides are read several times (sizes, index training, scoring).
    vectors = store.stage(vectors.where(F.col("source").isin("question", "review")))
    qs = vectors.where(F.col("source") == "question").select(F.col("source_id").alias("qid"), F.col("vector").alias("vec"))
    cs = vectors.where(F.col("source") == "review").select(F.col("source_id").alias("cid"), F.col("vector").alias("vec"))
    hits = ivf_top_k(qs, cs, k, **kw) if approximate else exact_top_k(qs, cs, k, **kw)
    return hits.select(F.col("qid").alias("request_id"), F.col("rank").cast("int"),
                       F.col("cid").alias("review_id"), "sim")

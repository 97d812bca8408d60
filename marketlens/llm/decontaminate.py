"""Documents that contain benchmark questions, also with other numbers, names or units.

Both sides are reduced to templates: numbers, names (capitalised words inside a sentence)
and units of measure become typed placeholders, other words lose case and punctuation.
Windows of eight template words are hashed and joined. A pair of document and question
counts when the windows found cover enough of the question and the values in its
placeholders were replaced consistently: the same old value always by the same new one,
and different values by different ones. One such occurrence is enough, whatever other
variants of the question the document holds. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace

WIDTH = 8
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l gal s min h hr hrs hour hours day days week weeks month months "
         "year years kmh mph km/h m/s euro euros dollar dollars cents percent degrees").split()
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words(text: Column, template: bool) -> Column:
    """The lower-cased words of ``text``, with placeholders if ``template``; equally many either way."""
    text = F.coalesce(text, F.lit(""))
    if template:
        text = F.regexp_replace(text, r"(?=\p{Lu})(?<=[\p{Ll},;:] )\p{Lu}\p{Ll}++(?!\p{Lu})", NAME)
        text = F.regexp_replace(text, r"[0-9](?:[0-9]|[.,:/-](?=[0-9]))*+", NUMBER)
        text = F.regexp_replace(text, rf"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?![\p{{L}}/])", UNIT)
    bare = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}\s\x01-\x03]++", ""), F.lit(" \t\n\x0b\x0c\r"))
    return F.split(bare, r"\s+")


def with_windows(rows: DataFrame, place: str) -> DataFrame:
    """One row per run of eight words of column ``w``: its position as ``place`` and its hash as ``window``.

    The hashes double in reach: words, pairs, fours, eights. Each step is a projection of its
    own, so that no step is computed twice.
    """
    rows = rows.withColumn("h", F.transform("w", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        rows = rows.withColumn("h", F.zip_with("h", F.slice("h", step + 1, 1 << 30), lambda a, b: F.xxhash64(a, b)))
    whole = F.slice("h", 1, F.greatest(F.size("h") - (WIDTH - 1), F.lit(0)))
    return rows.select(*[c for c in rows.columns if c != "h"], F.posexplode(whole).alias(place, "window"))


def exact_words(text: Column) -> Column:
    """Lower-cased words, numbers and signs of arithmetic; in scripts without spaces, single characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(
        rf"{UNSPACED}\p{{M}}*|[\p{{L}}\p{{M}}&&[^{UNSPACED}]]+|\p{{N}}+(?:[.,:]\p{{N}}+)*|[+*/=<>^%×÷−]|(?<!\p{{L}})-"), F.lit(0))


def whole_copies(texts: DataFrame, question: DataFrame, work: Workspace) -> DataFrame:
    """(id, item, n_windows) for each question of ``question`` that stands whole and unchanged in a text.

    A question is the runs of its first 8, 4, 2 or 1 words and of all later ones of that
    width, whichever is the widest that fits; all must stand in the text in their order.
    """
    def runs(rows: DataFrame, place: str, widths: list[int]) -> DataFrame:
        rows = rows.withColumn("h1", F.transform("w", lambda w: F.xxhash64(w)))
        for n in (1, 2, 4)[:max(widths).bit_length() - 1]:
            rows = rows.withColumn(f"h{2 * n}", F.zip_with(
                F.slice(f"h{n}", 1, F.greatest(F.size(f"h{n}") - n, F.lit(0))), F.slice(f"h{n}", n + 1, 1 << 30),
                lambda a, b: F.xxhash64(a, b)))
        every = F.concat(*[F.transform(f"h{n}", lambda h, i: F.struct(
            F.lit(n).alias("width"), i.alias(place), h.alias("window"))) for n in widths])
        return rows.select(*[c for c in rows.columns if c[0] not in "hw"], F.inline(every))

    asked = question.select("item", exact_words(F.col("text")).alias("w")).where(F.size("w") > 0).select(
        "item", F.xxhash64("w").alias("form"), F.size("w").alias("n"), "w").distinct()
    widest = F.when(F.col("n") >= 8, 8).when(F.col("n") >= 4, 4).when(F.col("n") >= 2, 2).otherwise(1)
    keys = work.keep(runs(asked, "ipos", [1, 2, 4, 8]).where(F.col("width") == widest))
    widths = sorted(r.width for r in keys.select("width").distinct().collect())
    if not widths:
        return keys.select(F.lit(None).cast(texts.schema["id"].dataType).alias("id"), "item", F.lit(0).cast("long").alias("n_windows"))
    spread = runs(texts.select("id", exact_words(F.col("text")).alias("w")), "dpos", widths)
    hits = spread.join(work.broadcast(keys), ["width", "window"])
    return (hits.groupBy("id", "item", "form", "n", "width", (F.col("dpos") - F.col("ipos")).alias("at"))
            .agg(F.countDistinct("ipos").alias("n_windows")).where(F.col("n_windows") == F.col("n") - F.col("width") + 1)
            .groupBy("id", "item").agg(F.max("n_windows").alias("n_windows")))


def by_occurrence(places: DataFrame, total: DataFrame) -> DataFrame:
    """``places`` once for each occurrence of the question they may belong to, named by ``copy``.

    The words of one copy keep their distance dpos - ipos. Words put in or left out shift it
    a little, another copy by at least the question's length; so distances are also taken
    together in two overlapping rows of ranges of that length. The last group is the whole
    document, for a question whose parts stand far apart.
    """
    shift, reach = F.col("dpos") - F.col("ipos"), F.col("reach")
    groups = [shift, F.floor(shift / reach), F.floor(shift / reach + 0.5), F.lit(0)]
    return places.join(total, "item").withColumn("copy", F.explode(F.array(*[
        F.struct(F.lit(i).alias("kind"), g.cast("long").alias("at")) for i, g in enumerate(groups)])))


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.4) -> DataFrame:
    """One row per document and question it contains:
    (id_col, item_col, n_windows, share, reworded).

    ``share`` is the part of the question's windows found in the document, at least
    ``min_share``. ``reworded`` is true when numbers, names or units differ in every occurrence.
    Windows with fewer than four plain words say too little. A question without any other,
    such as one of fewer than eight words, counts where it stands whole with its own values;
    one of a single word thus counts wherever that word stands. Null and empty texts match nothing; rows that repeat an id count as one
    document or question. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "decontaminate")
    texts = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    question = items.where(F.col(item_text_col).isNotNull() & F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    keys = (with_windows(question.select("item", words(F.col("text"), True).alias("w")), "ipos")
            .withColumn("plain", F.size(F.filter(F.slice("w", F.col("ipos") + 1, WIDTH), lambda x: ~x.rlike("[\x01-\x03]"))))
            .where("plain >= 4").select("item", "ipos", "window").distinct())
    keys = work.keep(keys)
    total = keys.groupBy("item").agg(F.countDistinct("ipos").alias("total"), (F.max("ipos") + WIDTH).alias("reach"))
    spread = with_windows(texts.select("id", words(F.col("text"), True).alias("w")), "dpos").select("id", "dpos", "window")
    hits = work.keep(spread.join(work.broadcast(keys), "window").select("id", "item", "ipos", "dpos"))
    found = (hits.groupBy("id", "item").agg(F.countDistinct("ipos").alias("n_windows"))
             .join(total, "item").withColumn("share", F.col("n_windows") / F.col("total")).where(F.col("share") >= min_share))
    found = work.keep(found.drop("total", "reach"))

    # The values behind the placeholders, read again for the documents with hits only.
    aligned = hits.join(found, ["id", "item"], "left_semi").select(
        "id", "item", F.explode(F.sequence(F.lit(0), F.lit(WIDTH - 1))).alias("k"), "ipos", "dpos").select(
        "id", "item", (F.col("ipos") + F.col("k")).alias("ipos"), (F.col("dpos") + F.col("k")).alias("dpos")).distinct()
    slots = (question.select("item", words(F.col("text"), True).alias("w"), words(F.col("text"), False).alias("raw"))
             .select("item", "raw", F.posexplode("w").alias("ipos", "slot")).where(F.col("slot").rlike("[\x01-\x03]"))
             .select("item", "ipos", F.get("raw", F.col("ipos")).alias("old")).distinct())
    places = work.keep(aligned.join(slots, ["item", "ipos"]))
    owners = work.keep(places.select("id").distinct())
    values = (texts.join(work.broadcast(owners), "id", "left_semi")
              .select("id", F.posexplode(words(F.col("text"), False)).alias("dpos", "new")))
    pairs = by_occurrence(places.join(values, ["id", "dpos"]), total).groupBy("id", "item", "copy", "old", "new").count()
    maps = pairs.groupBy("id", "item", "copy").agg(
        F.countDistinct("old").alias("olds"), F.countDistinct("new").alias("news"), F.count("*").alias("pairs"),
        F.max(F.col("old") != F.col("new")).alias("reworded"))
    same = F.coalesce(~F.col("reworded") | ((F.col("pairs") == F.col("olds")) & (F.col("pairs") == F.col("news"))), F.lit(True))
    copies = (by_occurrence(hits.join(found, ["id", "item"], "left_semi"), total).groupBy("id", "item", "copy", "total")
              .agg(F.countDistinct("ipos").alias("n")).where(F.col("n") / F.col("total") >= min_share))
    held = copies.join(maps, ["id", "item", "copy"], "left").where(same).groupBy("id", "item").agg(
        F.min(F.coalesce("reworded", F.lit(False))).alias("reworded"))
    brief = question.join(keys, "item", "left_anti")
    whole = whole_copies(texts, brief, work).select("id", "item", "n_windows", F.lit(1.0).alias("share"), F.lit(False).alias("reworded"))
    return found.join(held, ["id", "item"]).select("id", "item", "n_windows", "share", "reworded").unionByName(whole).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "n_windows", "share", "reworded")

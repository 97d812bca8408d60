"""Personal data in text: known formats, and identifiers found by the words before them.

Four formats are matched everywhere: e-mail addresses, IP addresses, card numbers and
international phone numbers. These seeds then teach contexts. A context is the pair of
words before a match; wherever the same words stand before another token with digits, such
as a local phone number or an account code, that token is a candidate. A context is trusted
when at least three distinct known values stand in it and they are at least a hundredth of
its tokens, which general phrases such as "in the" do not reach. All tokens of a trusted
context are known from then on and support further contexts, until no new one is trusted.
Candidates in trusted contexts are reported as kind ``id``. Only built-in functions are
used, and only hashes of the values leave the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace

KINDS = ("email", "ip", "card", "phone", "id")
SUPPORT, SHARE = 3, 0.01

# Possessive quantifiers give the same matches as plain ones here, without backtracking.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TOKEN = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{5,}+"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs (start, end, value, before); offsets count code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<start:long,end:long,value:string,before:string>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("tail"), empty.alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["value"])
        before = F.right(F.concat(state["tail"], F.right(pair["gap"], F.lit(80))), F.lit(80))
        return F.struct(end.alias("at"), F.right(F.concat(before, pair["value"]), F.lit(80)).alias("tail"),
                        F.array_append(state["out"], F.struct(
                            begin.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))).alias("out"))

    return F.aggregate(pairs, start, step, lambda s: s["out"])


def _context(before: Column) -> Column:
    """Hash of the two words that end ``before``; null where there are not two.

    Digits count as alike and so do e-mail addresses, so that a word after one identifier is
    the same context after another.
    """
    both = F.regexp_extract(F.lower(before), r"([^\s]+)\s+([^\s]+)\s*$", 0)
    alike = F.regexp_replace(F.regexp_replace(both, r"\s+", " "), "[^ ]+@[^ ]+", "@")
    return F.when(both != "", F.xxhash64(F.translate(alike, "123456789", "000000000")))


def _spans(text: Column) -> Column:
    """Every span of the known formats and every candidate token, by start."""
    def of(kind: str, pattern: str, gate: Column, valid) -> Column:
        kept = F.filter(matches(text, pattern), valid)
        return F.when(gate, F.transform(kept, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
            F.xxhash64(m["value"]).alias("value"), _context(m["before"]).alias("context")))).otherwise(
            F.array().cast("array<struct<start:long,kind:int,end:long,value:long,context:long>>"))

    def card(m: Column) -> Column:
        return F.char_length(_digits(m["value"])).between(12, 19) & F.call_function("luhn_check", _digits(m["value"]))

    return F.concat(
        of("email", EMAIL, text.contains("@"), lambda m: F.lit(True)),
        of("ip", IP, text.rlike(r"[0-9]\.[0-9]"), lambda m: m["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        of("card", CARD, text.rlike("[0-9](?:[ -]?[0-9]){11}"), card),
        of("phone", PHONE, text.contains("+"), lambda m: F.char_length(_digits(m["value"])).between(9, 15)),
        of("id", TOKEN, text.rlike("[0-9]"), lambda m: F.lit(True)))


def trusted_contexts(edges: DataFrame, work: Workspace) -> DataFrame:
    """Contexts to trust, from rows (context, value, seed)."""
    graph = work.keep(edges.groupBy("context", "value").agg(F.max("seed").alias("seed")))
    known = work.keep(graph.where("seed = 1").select("value").distinct())
    trusted = work.keep(graph.select("context").limit(0))
    while True:
        support = graph.join(work.broadcast(known).withColumn("known", F.lit(1)), "value", "left").groupBy("context").agg(
            F.count("known").alias("known"), F.count("*").alias("tokens"))
        now = work.keep(support.where((F.col("known") >= SUPPORT) & (F.col("known") >= SHARE * F.col("tokens"))).select("context")
                        .unionByName(trusted).distinct())
        if now.count() == trusted.count():
            return now
        trusted = now
        known = work.keep(graph.join(work.broadcast(trusted), "context", "left_semi").select("value").unionByName(known).distinct())


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id_col, spans) per row of ``docs``; spans are structs (start, kind, end), sorted.

    Start and end count code points, end exclusive. Kinds are positions in ``KINDS``. Spans
    of one kind never overlap, those of different known formats may; an ``id`` overlaps
    none of them. Null and empty texts have no spans, and repeated rows are reported each.
    Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    rows = work.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                 F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                     .select("row", "id", _spans(F.col("text")).alias("all")))
    known = F.filter("all", lambda s: s["kind"] < 4)
    rows = rows.select("row", "id", known.alias("known"), F.filter("all", lambda s: s["kind"] == 4).alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    spans = rows.select("row", F.explode(F.concat("known", free)).alias("s")).select("row", "s.*").where("context is not null")
    trusted = trusted_contexts(spans.select("context", "value", (F.col("kind") < 4).cast("int").alias("seed")), work)
    found = spans.where("kind = 4").join(trusted, "context", "left_semi").groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("found"))
    plain = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    return rows.select("row", "id", plain.alias("plain")).join(found, "row", "left").select(
        F.col("id").alias(id_col), F.sort_array(F.concat("plain", F.coalesce("found", none))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

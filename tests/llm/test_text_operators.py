"""Document operators against brute-force versions, on small rows built here.

The rows include nulls, empty and repeated texts, ties, repeated ids and columns whose names clash
with those of the operators. All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from marketlens.llm import decontaminate, lines, near_text, packing, personal_data, quality, repeats, warc
from marketlens.sources.store import new_run_dir

SCHEMA = "doc_id long, text string, id string, key long, spans string"
SPACE = " \t\n\x0b\x0c\r"


def _fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gämma", "ÉTÉ", "delta", "eps,", "zeta.", "eta", "theta", "iota", "kappa", "東京"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(12) for _ in range(4)]
    base = line(80)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three", "ONE two three", base, base, base.upper()]
    for _ in range(12):
        own = base.split()
        for _ in range(rng.randrange(1, 5)):
            own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    texts += ["\n".join([line(6), f"  {rng.choice(shared)}\t", line(9), rng.choice(shared).upper(), ""]) for _ in range(20)]
    return texts


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicates(spark):
    texts = _texts(1)
    found = {r.doc_id: r for r in near_text.near_duplicates(_docs(spark, texts), width=4).collect()}
    sets = []
    for text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", _fold(text or ""))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(set(group)) < len(group)
    for i in range(len(texts)):
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(sets[i]), group[i], group[i] == i)


def test_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK_ROWS", 4)
    found = near_text.near_duplicates(_docs(spark, _texts(2)), width=4)
    monkeypatch.undo()
    whole = near_text.near_duplicates(_docs(spark, _texts(2)), width=4)
    assert sorted(found.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("often", [1000, 5])
def test_shared_lines(spark, monkeypatch, often):
    monkeypatch.setattr(lines, "OFTEN_ROWS", often)
    texts = _texts(3)
    holders: dict[str, set[int]] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(_fold(line.strip(SPACE)), set()).add(i)
    found = {r.doc_id: r for r in lines.drop_shared_lines(_docs(spark, texts)).collect()}
    dropped = 0
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        kept = [x for x in own if len(k := _fold(x.strip(SPACE))) < 10 or min(holders[k]) == i]
        dropped += len(own) - len(kept)
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert dropped


@pytest.mark.parametrize("often", [1000, 1, 4])
def test_repeated_strings(spark, monkeypatch, often):
    monkeypatch.setattr(repeats, "OFTEN_ROWS", often)
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcé \n") for _ in range(n))
    common = [word(90), word(60)]
    texts = [None, "", "a" * 100, word(39), common[0], common[0]] + [
        word(rng.randrange(80)) + rng.choice(common)[rng.randrange(30):] + word(rng.randrange(80)) for _ in range(15)]
    found = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts), length=40).collect()}
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for r in raw:
        for i in range(len(r) - 39):
            seen[r[i:i + 40]] = seen.get(r[i:i + 40], 0) + 1
    for i, r in enumerate(raw):
        gone = {j for s in range(len(r) - 39) if seen[r[s:s + 40]] > 1 for j in range(s, s + 40)}
        assert bytes(found[i].kept) == bytes(b for j, b in enumerate(r) if j not in gone)
        assert (found[i].n_bytes, found[i].n_removed) == (len(r), len(gone))


def test_copied_texts_are_searched_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN_ROWS", 10)
    kept, keep = [], repeats.Workspace.keep

    def counted(work, df):
        stored = keep(work, df)
        kept.append(stored.count())
        return stored
    monkeypatch.setattr(repeats.Workspace, "keep", counted)
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
    copied, shared = words(2000), words(60)  # made up: one text with many copies, one passage in two others and one in a copy
    texts = [copied] * 40 + [f"{words(200)} {shared} {words(200)}" for _ in range(2)] + [words(100) + copied[800:1600], words(400)]
    found = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts)).collect()}
    assert all(found[i].n_removed == len(copied) and bytes(found[i].kept) == b"" for i in range(40))
    assert all(shared not in bytes(found[i].kept).decode() and found[i].n_removed <= len(shared) + 4 for i in (40, 41))
    assert 800 <= found[42].n_removed <= 802 and found[43].n_removed == 0
    assert max(kept) < 1000  # some 170 places of a copied text are looked up, not 170 for each of its copies


def test_passage_of_many_documents_is_sorted_once_per_batch(spark, monkeypatch):
    sorted_rows, neighbours = spark.sparkContext.accumulator(0), repeats._neighbours

    def counted(batches):
        def count(batch):
            sorted_rows.add(batch.num_rows)
            return batch
        return neighbours(count(b) for b in batches)
    monkeypatch.setattr(repeats, "_neighbours", counted)
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
    shared = words(500)  # made up: one passage in 300 documents that differ otherwise
    found = repeats.remove_repeats(_docs(spark, [f"{words(5)} {shared} {words(5)}" for _ in range(300)]).coalesce(2)).collect()
    assert all(shared not in bytes(r.kept).decode() and len(shared) <= r.n_removed <= len(shared) + 20 for r in found)
    assert sorted_rows.value < 300 * 10  # some 45 places of the passage for each batch, not for each document


def test_packing(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = _texts(5) + ["word " * 300, "a<|endoftext|>b", "x y​z\x85"]
    rows = packing.pack_documents(_docs(spark, texts), path, capacity=64).collect()
    used: dict[int, list] = {}
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [t for r in own for t in r.ids] == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in r.ids)) for r in own)
    for r in rows:
        used.setdefault(r.sequence_id, []).append(r)
    for own in used.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 64
    assert sum(sum(r.length for r in own) <= 32 for own in used.values()) <= 1  # any two of those would fit in one


def test_packed_sequences_hold_the_tokens(spark):
    pytest.importorskip("tokenizers")
    rows = corpus_pipeline.pack_sequences(spark, _docs(spark, ["one two three", "word " * 1500]), "").collect()
    assert len(rows) == 3 and all(len(r.ids) == r.length for r in rows)


def test_best_fit_takes_the_tightest_sequence():
    assert packing.best_fit([7, 6, 4, 3, 2], 10) == ([0, 1, 1, 0, 2], [0, 0, 6, 7, 0])


def test_benchmark_text(spark):
    item = "How far does a train of the Northern line travel in 45 minutes if it covers 80 km each hour without a stop"
    other = "a sentence about gardens and rivers that has nothing to do with any of the questions in the list"
    texts = [None, "", other, f"{other} {item.upper()} {other}", f"{other}. {item}", item.replace("45", "30").replace("80", "95"),
             item.replace("45", "80"), " ".join(item.split()[:8])]
    items = spark.createDataFrame([(0, item), (1, None), (2, "too short"), (0, item)], "item_id int, text string")
    found = {r.doc_id: r.reworded for r in decontaminate.contaminated(_docs(spark, texts), items).collect()}
    assert {4: False, 5: True}.items() <= found.items()
    assert not {0, 1, 2, 6, 7} & set(found)  # 6 gives two different values the same new one


def test_benchmark_text_beside_variants(spark):
    item = "How far does a train of the Northern line travel in 45 minutes if it covers 80 km each hour without a stop"
    filler = " and then we walked on along the river until the evening came " * 3
    other, wrong = item.replace("45", "30"), item.replace("45", "80")
    edited = item.replace("travel in", "travel westwards in")
    texts = [f"{item}.{filler}{other}", f"{other}. {item}", f"{item}.{filler}{' '.join(other.split()[5:14])}",
             f"{wrong}.{filler}{wrong}", f"{other}.{filler}{item.replace('45', '20')}", f"{edited}.{filler}{other}. {wrong}"]
    items = spark.createDataFrame([(0, item)], "item_id int, text string")
    found = {r.doc_id: r.reworded for r in decontaminate.contaminated(_docs(spark, texts), items).collect()}
    assert found == {0: False, 1: False, 2: False, 4: True, 5: False}


def test_benchmark_questions_without_a_window(spark):
    items = ["What is 12.5 + 7?", "Who wrote Faust", "12 + 5 = 17, 17 + 8 = 25, 25 + 9 = 34, 34 + 1 = 35", "今天是星期几？", "why", "?!"]
    texts = ["Then: WHAT IS 12.5 + 7? Nobody knew.", "What is 12.5 - 7? What is 125 + 7?", f"so {items[2]}.", items[2].replace("34", "43"),
             "他问我今天是星期几，我不知道", "who wrote it, and who wrote Faust", "who wrote the Faust", "that is why", None, "", "?!"]
    found = decontaminate.contaminated(_docs(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id, r.share, r.reworded) for r in found.collect()) == [
        (0, 0, 1.0, False), (2, 2, 1.0, False), (4, 3, 1.0, False), (5, 1, 1.0, False), (7, 4, 1.0, False)]


def test_personal_data(spark):
    texts = [None, "", "é ana.b@mail.example.org x@y.z, 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8",
             "card 4111 1111-1111 1111 or 4111111111111112 call +1 (555) 010-0199 +12", "a@b.c+d@e.f", "9" * 4000, "@" * 50]
    texts += [f"please call +44 20 7946 0{i:03d} now" for i in range(6)] + ["please call 7946-0999 now", "room 7946-0999"]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    pairs = {i: [(personal_data.KINDS[s.kind], texts[i][s.start:s.end]) for s in found[i]] for i in found}
    assert pairs[2] == [("email", "ana.b@mail.example.org"), ("email", "x@y.z"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert pairs[3] == [("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-0199")]
    assert pairs[4] == [("email", "a@b.c"), ("email", "+d@e.f")]
    assert pairs[13] == [("id", "7946-0999")] and pairs[14] == []
    assert not any(pairs[i] for i in (0, 1, 5, 6))


def test_identifiers_found_by_discovered_ones(spark):
    """All numbers and codes are made up for the test."""
    texts = [f"please call +44 20 7946 {i:04d} now" for i in range(20)] + [f"please call 7946-{i:04d} now" for i in range(60)]
    texts += [f"her direct line 7946-{i:04d} is open" for i in range(3)] + ["her direct line 8000-1234 is open", "the spare part 8000-9999 is here"]
    texts += [f"please call 7946-{i:04d} or 555-{i:04d}" for i in range(3)] + [f"his old number 555-{i:04d}" for i in range(3)]
    texts += ["please call 7946-0001 or 777-1234"]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts + [
        f"write to 7946-{i:04d} or +44 20 7946 {i:04d}" for i in range(4)])).collect()}
    ids = {i: [texts[i][s.start:s.end] for s in found[i] if s.kind == 4] for i in range(len(texts))}
    assert all(len(ids[i]) == 1 for i in range(20, 84)) and ids[84] == []
    assert ids[85] == ["7946-0000", "555-0000"] and ids[88] == ["555-0000"] and ids[91] == ["7946-0001", "777-1234"]


def test_web_archives(spark):
    big = "<p>" + "x" * 1200
    pages = [(1, "http://a", big), (2, "http://b\n", None), (3, "http://c", big), (4, None, "é"), (5, "http://e", "é"), (None, "u", big)]
    pages += [(i, f"http://p/{i}", f"<html><body><h1>Page {i}</h1>" + f"<li>item {i % 7}</li>" * 200) for i in range(10, 60)]
    path = new_run_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert found[page_id].payload is None or bytes(found[page_id].payload) == raw
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 3, 4, 5)] == [
        ("revisit", 3), ("response", None), ("response", None), ("response", None)]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    plain = ["river", "stone", "garden", "walk", "green", "evening", "table", "window", "paper", "light"]
    rows = [(i, " ".join(rng.choice(plain + ["junkword"] * (i % 3 == 0)) for _ in range(60)) + " junkword" * (i % 3 == 0),
             rng.choice(["en", None]), f"s{i % 5}", 100) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 3 != 0) for i in range(300)] + [(1, None)], "doc_id long, good boolean")
    found = quality.score(docs, quality.fit(docs, labels)).collect()
    held_out = [r for r in found if r.doc_id is not None and r.doc_id >= 300]
    assert len(found) == 601 and sum(r.accepted == (r.doc_id % 3 != 0) for r in held_out) >= 0.98 * len(held_out)
    assert all(r.accepted for r in quality.score(docs, quality.fit(docs, labels.limit(0))).collect())


@pytest.mark.parametrize("run", [
    near_text.near_duplicates, lines.drop_shared_lines, repeats.remove_repeats, personal_data.find_personal_data])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []

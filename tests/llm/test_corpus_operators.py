"""Each operator against its definition, on small invented texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimflow.llm import byte_pairs, language, licenses, line_templates, nearest_vectors, packing
from claimflow.llm import quality_rules, sharding, similar_documents, token_counts

SCHEMA = "doc_id long, text string, source string, lang string, leader string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = [f"w{k}" for k in range(15)] + ["the", "Zürich,", "l'été", "42", "#tag"] + [f"v{k}" for k in range(200)]
    bases = [[pick.choice(words) for _ in range(pick.choice([3, 8, 40, 90]))] for _ in range(12)]
    texts = []
    for _ in range(120):
        text = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2])):
            text[pick.randrange(len(text))] = pick.choice(words)
        texts.append(pick.choice([" ", " ", "\n"]).join(text))
    odd = ["", None, "  \n ", "a", "a  b\n\n c\t", "x<|endoftext|>y  <|endoftext|> z", "日本語 🎉\x85 \x1c é", "long " * 6000]
    found = [(k, text, f"s{k % 3}", "en", "x") for k, text in enumerate(texts + odd)]
    return [*found, found[0], found[0], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_similar_documents(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        found = [x.lower() for x in WORD.findall(text or "")]
        size = min(5, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if size else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            parent[root(a)] = root(b)
    members = {}
    for k, row in enumerate(rows):
        members.setdefault(root(k), []).append(row[0])
    least = lambda k: min((x for x in members[root(k)] if x is not None), default=None)
    want = [(row[0], len(sets[k]), least(k)) for k, row in enumerate(rows)]
    found = similar_documents.similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert similar_documents.similar_documents(empty).count() == 0


def test_families_of_near_copies_that_only_chains_connect(spark):
    """Each text differs from the next by one word, and far ones are not similar to the first."""
    chains = [[f"c{c}w{k}" for k in range(120)] for c in range(3)]
    rows = []
    for c, text in enumerate(chains):
        for step in range(40):
            text[(37 * step) % 120] = f"new{c}x{step}"
            rows.append((1000 * c + step, " ".join(text)))
    random.Random(3).shuffle(rows)
    found = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(k, k - k % 1000) for k, _ in rows}


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    pick = np.random.default_rng(1)
    for size in (1, 30, 300, 5000):
        values = pick.integers(0, 1 << 63, size + 40, dtype=np.uint64)
        a, b = similar_documents._sketch(values[:size]), similar_documents._sketch(values[size // 9 :])
        differing = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert differing <= size // 9 + 40


def test_token_counts(docs, rows, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    want = [(row[0], len((row[1] or "").encode()), count(row[1])) for row in rows]
    found = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert token_counts.count_tokens(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_places(docs, rows, empty):
    found = sharding.shard_documents(docs, shards=4).collect()
    assert sorted(r["size"] for r in found) == sorted(len((row[1] or "").encode()) + 8 for row in rows)
    assert {r["text_crc32"] for r in found} == {zlib.crc32((row[1] or "").encode()) for row in rows}
    for shard in range(4):
        places = [r["slot"] for r in found if r["shard"] == shard]
        assert sorted(places) == list(range(len(places)))
    assert sharding.shard_documents(empty).count() == 0


def test_rebalancing_moves_only_what_is_over(spark):
    totals = spark.createDataFrame([(k, 100, 1) for k in range(64)], "virtual_slot int, bytes long, rows long")
    first = sharding.first_map(spark, 64, 4)
    edited = sharding.rebalanced_map(first, totals, 5).collect()
    before, after = ({r["virtual_slot"]: r["shard"] for r in edited if r["version"] == v} for v in (0, 1))
    assert all(after[k] in (before[k], 4) for k in before)
    assert sum(x == 4 for x in after.values()) in (12, 13)


def test_packed_ids_come_back_whole(docs, rows, empty):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = packing.pack(docs, tokenizer("word_bpe_49k.json"), capacity=256).collect()
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        assert [x for x, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) in {1 << k for k in range(9)}
    once = [row for row in rows if row[0] not in (None, 0)]
    for doc_id, text, *_ in once:
        pieces = sorted((r["start"], r["ids"]) for r in found if r["doc_id"] == doc_id)
        ids = np.frombuffer(b"".join(x for _, x in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert packing.pack(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_packed_corpus_holds_the_tokens(spark):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    docs = spark.createDataFrame([(1, "the house and the garden")], "doc_id long, text string")
    pieces = sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: r["start"])
    ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
    assert ids == [*library.encode("the house and the garden", add_special_tokens=False).ids, 2]
    assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) for r in pieces)


def test_quality_measures(docs, rows, empty):
    def measured(row):
        text = row[1] or ""
        found = WORD.findall(text)
        runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        twice = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(5)} if len(found) < 500 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        repeated = len(found) if twice is None else len(twice)
        failed = len(found) < 10 or 100 * repeated > 20 * len(found)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return (row[0], len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), repeated, failed)

    found = quality_rules.measures(docs).drop("text", "source", "lang", "leader").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(measured(row)) for row in rows)
    assert quality_rules.quality_rules(empty).count() == 0


def test_lines_of_a_host_are_removed_from_all_but_the_first(spark):
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(20))
    rows = [(k, f"Home  About 20{k:02}\n{own(k)}", "host") for k in range(30)]
    rows += [(100 + k, "home about 2000\nshort text of this page, with some more words in it", "host") for k in range(1)]
    found = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["kept"] for r in found)
    assert sorted(r["doc_id"] for r in found if not r["removed_words"]) == [0]


def test_a_repeated_line_is_removed_from_large_and_small_hosts(spark):
    pick = random.Random(7)
    own = lambda k: " ".join("".join(pick.choices("abcdefghijklmnop", k=9)) for _ in range(20))
    rows = [(k, f"home about\n{own(k)}" if k < 25 else own(k), "large") for k in range(400)]
    rows += [(1000 + k, f"home about\n{own(k)}", "small") for k in range(5)]
    found = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"] for r in found if r["removed_words"]} == {*range(1, 25), *range(1001, 1005)}


def test_nearest_vectors(spark):
    pick = np.random.default_rng(3)
    vectors = pick.integers(-9, 9, (400, 6)).astype(float)
    vectors[50:120] = vectors[50]
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, vector array<double>")
    found = nearest_vectors.nearest_vectors(table.where("vec_id % 20 = 0"), table, k=7).collect()
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = sorted((-s, k) for k, s in enumerate(scores) if k != q)[:7]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_numbering_the_query_blocks_moves_no_vectors(spark):
    table = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(9)], "vec_id long, vector array<double>")
    plan = nearest_vectors.nearest_vectors(table, table, k=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_byte_pairs_match_the_library_and_come_back(docs, rows):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    library = tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda text: hashlib.sha256(np.array(library.encode_ordinary(text or ""), "<u4").tobytes()).hexdigest()
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).collect()
    assert sorted(hashlib.sha256(r["ids"]).hexdigest() for r in found) == sorted(digest(row[1]) for row in rows)
    assert sorted(bytes(r["data"]) for r in found) == sorted((row[1] or "").encode() for row in rows)


def test_appends_and_edits_equal_a_new_encoding():
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken")))
    pick = random.Random(2)
    for _ in range(60):
        data = bytes(pick.choice(b"the station and in") for _ in range(200))
        text = byte_pairs.Prefixes(pairs, data[:90])
        text.append(data[90:])
        start = pick.randrange(150)
        text.edit(start, start + pick.randrange(9), bytes(pick.choice(b"tion") for _ in range(pick.randrange(9))))
        assert text.ids() == pairs.encode_bytes(text.data)


def test_languages_are_told_apart(spark):
    texts = {
        "en": "the house and the garden were quiet when they came back from the market with bread",
        "de": "das haus und der garten waren still als sie mit dem brot vom markt nach hause kamen",
    }
    pick = random.Random(4)
    shuffled = lambda x: " ".join(pick.sample(x.split(), 9))
    rows = [(k, shuffled(texts[lang]), lang) for k in range(40) for lang in texts] + [(99, "12 !", "en"), (98, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.training_samples(docs)
    found = language.recognise(docs.drop("lang"), samples).collect()
    assert all(r["lang_pred"] == "und" for r in found if r["doc_id"] > 90)
    want = sorted((row[0], row[2]) for row in rows if row[0] < 90)
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found if r["doc_id"] < 90) == want
    assert {r["lang_pred"] for r in language.recognise(docs, {}).collect()} == {"und"}


def test_a_sample_is_the_rows_with_the_smallest_hashes(spark):
    ids = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    docs = ids.withColumn("lang", F.when(F.col("doc_id") < 5, "rare").when(F.col("doc_id") % 9 > 0, "common"))
    docs = docs.unionByName(docs.where("doc_id < 3")).repartition(40).cache()
    found = {(r["lang"], r["word"]): r["n"] for r in language.word_counts(docs).collect()}
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    assert counts["rare"] == 8 and counts["common"] > 26_000
    assert found == {(lang, word): n for lang, n in counts.items() for word in ("some", "text")}
    assert language.word_counts(docs.where("lang is null")).collect() == []


def test_every_labelled_text_is_learned(spark):
    """Invented words: each text has one of its own, and one word is frequent in the last texts only."""
    letters = lambda k: "".join("abcdefghij"[int(x)] for x in f"{k:04}")
    rows = [(k, f"{letters(k)} " + "xyz " * (k >= 900) + "q" * 4000 * (k == 5) + " end", "aa") for k in range(1000)]
    learned = language.training_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["aa"].split()
    assert learned[:3] == ["end", "q" * 40, "xyz"] or learned[:3] == ["end", "xyz", "q" * 40]
    assert sorted(learned[3:]) == [letters(k) for k in range(1000)]


def test_languages_of_held_out_documents_are_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", F.size(F.split("text", " ")).alias("n"))
    found = language.document_languages(spark, folder).where("held_out").join(labels, "doc_id")
    right, rows = found.where("lang is not null and n >= 20").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 50 and right >= 0.95, (right, rows)


def test_languages_of_many_scripts_are_told_apart():
    """Invented words in blocks of letters of their own, far more letters than one script has."""
    pick = random.Random(8)
    scripts = {"en": (97, 26), "ru": (0x430, 32), "el": (0x3B1, 17), "ar": (0x628, 19), "ka": (0x10D0, 33), "zh": (0x4E00, 2000)}
    word = lambda lang: "".join(chr(scripts[lang][0] + pick.randrange(scripts[lang][1])) for _ in range(4))
    texts = {lang: [word(lang) for _ in range(900)] for lang in scripts}
    found = language.Recogniser({lang: language.folded(" ".join(x)) for lang, x in texts.items()})
    counts = found.phrases([language.folded(" ".join(pick.sample(x, 9))) for x in texts.values()])
    assert np.argmin(counts, axis=1).tolist() == list(range(len(scripts)))
    assert (np.sort(counts, axis=1)[:, 0] < np.sort(counts, axis=1)[:, 1]).all()


def test_texts_in_no_known_language_are_left_out(spark):
    """The words, and the meaningless text made of their letters, are invented."""
    pick = random.Random(9)
    letters = {"en": "abcdefghij", "de": "fghijklmno"}
    words = {lang: ["".join(pick.choices(x, k=6)) for _ in range(60)] for lang, x in letters.items()}
    text = lambda lang: " ".join(pick.choices(words[lang], k=50))
    good = [(k, text(lang), lang) for k, lang in enumerate(["en", "de"] * 60)]
    noise = [(500 + k, "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), None) for k in range(3)]
    rows = [*good, *noise, (600, "12 !", "en"), (601, None, "en"), (602, " ".join(words["en"][:2]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda x: {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, x, "").collect()}
    assert kept(docs) == {*range(120), 602}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert kept(unlabelled) == {*range(120), 500, 501, 502, 602}


def test_recurring_templates_are_dropped_but_once(spark):
    line = lambda k: f"Posted on day {k} by user{k} in the news section of today"
    rows = [(k, f"own words {k} " * 3 + f"\n{line(k)}\nlast{k}a last{k}b", "kept") for k in range(12)]
    docs = spark.createDataFrame([*rows, (50, None, "kept"), (51, "", "kept")], "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert line(0) in found[0]["text"]
    assert all(line(k) not in found[k]["text"] and f"last{k}a" in found[k]["text"] for k in range(1, 12))
    assert found[50]["text"] is None and found[51]["text"] == ""


def test_fields_of_a_template_stay_variable_when_each_value_is_frequent(spark):
    """20 names and 20 sections occur 20 times each, but every pair of them only once."""
    line = lambda k: f"This article was written by {'abcdefghijklmnopqrst'[k % 20]}na for {'abcdefghijklmnopqrst'[k // 20]}ews readers"
    rows = [(k, f"own{k}\n{line(k)}") for k in range(400)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {k: f"own{k}" if k else rows[0][1] for k in range(400)}


def test_common_words_that_meet_by_chance_are_no_template(spark):
    pick = random.Random(6)
    rows = [(k, "one of the " + " ".join(pick.choice("abcdefgh") for _ in range(9))) for k in range(600)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(r["dropped_lines"] for r in found)


def test_a_long_line_is_dropped_from_the_second_document_on(spark):
    long, short = " ".join(f"word{k}" for k in range(60)), "a short line that two documents have"
    rows = [(k, f"own{k}\n{long}\n{short}") for k in (1, 2)] + [(3, long.replace("word30", "word31"))]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: f"own2\n{short}", 3: rows[2][1]}


def test_license_notices(spark):
    notice = " ".join(licenses.NOTICES["mit"].split())
    changed = notice.replace("free of charge", "at no charge").replace("persons", "people")
    rows = [(1, f"Some code.\n{changed}\nMore."), (2, "Nothing here"), (3, None), (4, "x Released under the MIT License.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "mit"), (4, "mit-line")]
    match = next(r for r in found if r["doc_id"] == 1)
    assert 0.9 < match["coverage"] < 1 and rows[0][1][match["start"] : match["stop"]] == changed


def test_licenses_are_told_apart_by_name_and_version(spark):
    lines = {
        "Released under the BSD License.": "bsd-line",
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0-line",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0-line",
        "# Licensed under the GNU Lesser General Public License, version 2.1": "lgpl-2.1-line",
        "Released under the GNU Affero General Public License, version 3": "agpl-3.0-line",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd-4.0-line",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0-line",
        "Licensed under CC0 1.0": "cc0-1.0-line",
        "Released under the Unlicense.": "unlicense-line",
        "Released under the Example License.": None,
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991": "gpl-2.0-text",
        " ".join(licenses.NOTICES["gpl-3.0"].split()).replace("version 3", "version 2"): "gpl-2.0",
    }
    docs = spark.createDataFrame([(k, f"Some words. {x}") for k, x in enumerate(lines)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect())
    assert found == [(k, x) for k, x in enumerate(lines.values()) if x]


def test_a_family_of_near_copies_that_are_not_all_similar(spark):
    """Copies with up to seven changed words: the little changed ones link, many of the others stand alone."""
    pick = random.Random(9)
    base = [f"b{k}" for k in range(150)]
    texts = []
    for k in range(250):
        text = list(base)
        for _ in range(pick.randrange(8)):
            text[pick.randrange(150)] = f"e{k}x{pick.randrange(1000)}"
        texts.append(text)
    sets = [{tuple(text[i : i + 5]) for i in range(146)} for text in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    found = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 20 < len(set(root)) < 240
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))

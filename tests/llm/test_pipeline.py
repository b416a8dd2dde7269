"""Every stage on texts with known faults and clashing column names, and all stages in a row."""

import random

import pytest

import corpus_pipeline
from claimflow.llm import quality_rules

CLASHING = ["host", "text_hash", "removed", "_words", "n_words", "kept", "_key", "dropped_lines", "_hash", "component", "n.x"]
SCHEMA = ", ".join(["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"`{c}` string" for c in CLASHING)])


@pytest.fixture(scope="module")
def texts():
    """Invented prose of two invented languages."""
    pick = random.Random(1)
    words = {lang: ["".join(pick.choices(letters, k=pick.randrange(2, 8))) for _ in range(400)] for lang, letters in
             {"aa": "abdeghilmnorstu", "bb": "äbcëfghïjklmöpqürz"}.items()}
    return {k: (" ".join(pick.choices(words[lang], k=80)), lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]}


def table(spark, rows):
    full = [(k, text, lang, source, len(text or ""), *CLASHING) for k, text, lang, source in rows]
    return spark.createDataFrame(full, SCHEMA)


def rows_of(texts):
    return [(k, text, lang, f"s{k % 3}") for k, (text, lang) in texts.items()]


def untouched(df):
    return all(tuple(row[c] for c in CLASHING) == tuple(CLASHING) and row["n_chars"] == len(row["text"] or "") for row in df.collect())


def test_quality_stage(spark, texts):
    menu = "home news contact about this page"
    rows = [(k, f"{text}\n{menu}" if k < 30 else text, lang, "s0") for k, (text, lang) in texts.items()]
    rows += [(100, None, None, None), (101, "", None, "s0"), (102, "too few words", None, "s0"), (103, "again and again " * 30, None, "s0")]
    found = corpus_pipeline.keep_good_documents(spark, table(spark, rows), "")
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {k: f"{t}\n{menu}" if k == 0 else t for k, (t, _) in texts.items()}
    assert untouched(found)


def test_a_document_stored_often_is_one_document(spark, texts):
    """A line of two documents is no furniture of their host, though one of them has thirty rows."""
    rows = [(k, text, "aa", "s0") for k, (text, _) in texts.items()]
    rows += [(200, f"{texts[0][0]}x\nthe same line", "aa", "s0")] * 30 + [(201, f"{texts[1][0]}y\nthe same line", "aa", "s0")]
    found = quality_rules.quality_rules(table(spark, rows).select("doc_id", "text", "source"))
    assert found.where("doc_id = 201").first()["removed_words"] == 0


def test_repeated_lines_stage(spark, texts):
    notice = "this article was written for all of our {} readers"
    rows = [(k, f"{text}\n{notice.format(k)}", lang, "s0") for k, (text, lang) in texts.items()]
    rows += [(100, None, None, None), (101, " ", None, None)]
    found = corpus_pipeline.drop_repeated_lines(spark, table(spark, rows), "")
    want = {k: f"{t}\n{notice.format(k)}" if k == 0 else t for k, (t, _) in texts.items()}
    assert {r["doc_id"]: r["text"].strip() for r in found.collect()} == want
    assert untouched(found)


def test_near_duplicates_stage(spark, texts):
    rows = rows_of(texts)
    near = [(100 + k, texts[k][0] + " one more", "aa", "s1") for k in range(5)]
    found = corpus_pipeline.keep_one_of_similar(spark, table(spark, [*rows, *near, rows[7], rows[7], (300, None, None, None)]), "")
    assert sorted(r["doc_id"] for r in found.collect()) == [*texts, 300]
    assert untouched(found)


def test_language_stage_keeps_columns(spark, texts):
    found = corpus_pipeline.keep_known_languages(spark, table(spark, [*rows_of(texts), (100, "123 456", None, None), (101, None, None, None)]), "")
    assert {r["doc_id"] for r in found.collect()} == set(texts)
    assert untouched(found)


def test_stages_take_empty_tables(spark):
    docs = table(spark, [(1, "x", "aa", "s0")]).where("doc_id > 1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_all_stages(spark, texts, tmp_path):
    rows = [*rows_of(texts), (100, texts[3][0] + " again", "bb", "s1"), (101, "short", "aa", "s1"), (102, None, None, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(texts)

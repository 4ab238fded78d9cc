import hashlib
import math
import random
from collections import Counter

import pytest

from corpus_pipeline import keep_known_language
from logpulse.llm import language
from logpulse.llm.chat import canonical_turns, conversation_digests, format_turns, parse_segments
from logpulse.llm.language import identify_language, train_language
from logpulse.llm.quality import score_quality, train_quality
from tests.llm.helpers import documents, odd_texts, sentence


def test_quality_learns_and_scores_odd_texts(spark):
    rng = random.Random(1)
    texts = [sentence(rng, 80) if i % 2 else " ".join([sentence(rng, 1) + "%%%"] * 60) for i in range(200)]
    docs = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(150, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, train_quality(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored) and tuple(scored[0].row) == tuple(docs.first())
    assert all((r.score >= 0.5) == r.row.doc_id % 2 for r in scored if 100 <= r.row.doc_id < 200)
    assert {r.score for r in score_quality(docs, train_quality(docs, labels.filter("false"))).collect()} == {0.5}
    assert score_quality(docs.filter("false"), train_quality(docs, labels)).count() == 0


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["tion", "the", "ing"], "bb": ["chen", "und", "heit"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i in range(120) for lang in [rng.choice(["aa", "bb"])]]
    known = spark.createDataFrame(rows[:60] + [(900, None, "aa"), (901, "the", None)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(rows[60:] + [(i, t, None) for i, t in enumerate([None, "", "12 ½ !?", " \n"], 500)], "doc_id long, text string, lang string")
    found = identify_language(docs, train_language(known)).collect()
    assert all(r.lang_pred == r.row.lang and r.score > 0.9 for r in found if r.row.doc_id < 500)
    assert [(r.lang_pred, r.score) for r in found if r.row.doc_id >= 500] == [("und", 0.0)] * 4
    assert {r.lang_pred for r in identify_language(docs, train_language(known.filter("false"))).collect()} == {"und"}


def test_language_equals_a_plain_naive_bayes(spark, monkeypatch):
    def features(text):
        codes = [ord(c) for c in text.lower()]
        return [((a * 0x9E3779B1 ^ b * 0x85EBCA77 ^ c * 0xC2B2AE3D) % 2**32 * 0x27D4EB2F % 2**32) >> 16 for a, b, c in zip(codes, codes[1:], codes[2:])]

    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(2, 6)) + (" über" if i % 3 else " señal"), ["xx", "yy", "zz"][i % 3]) for i in range(60)]
    counts = {lang: Counter(f for _, text, own in rows if own == lang for f in features(text)) for lang in ("xx", "yy", "zz")}
    monkeypatch.setattr(language, "SLICE", 50)
    docs = spark.createDataFrame(rows + [(99, rows[0][1] * 40, "xx")], "doc_id long, text string, lang string")
    model = train_language(docs.filter("doc_id < 99"))
    for r in identify_language(docs, model).collect():
        logs = {lang: sum(math.log((c[f] + 0.5) / (c.total() + 0.5 * 65536)) for f in features(r.row.text)) for lang, c in counts.items()}
        odds = {lang: math.exp(x - max(logs.values())) for lang, x in logs.items()}
        assert abs(odds[r.lang_pred] / sum(odds.values()) - r.score) < 1e-3 and r.score >= max(odds.values()) / sum(odds.values()) - 1e-3
    assert identify_language(docs.filter("false"), model).count() == 0


def test_language_sample_is_picked_by_all_partitions(spark):
    docs = spark.range(0, 200, 1, 20).selectExpr("id doc_id", "'some text' text", "cast(spark_partition_id() as string) lang")
    assert len(train_language(docs).languages) == 20


def test_only_texts_like_a_learned_language_stay(spark):
    rng = random.Random(2)
    words = {"en": "the old house on hill was sold to young family who came from town and they planted apple trees in garden behind it",
             "de": "das alte haus auf dem berg wurde an eine junge familie verkauft die aus der stadt kam und im garten apfel pflanzte"}
    labelled = [(i, " ".join(rng.choice(words[lang].split()) for _ in range(60)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    clean = ["the", "the old house", "they came from town", "das alte haus", "im garten", "the family planted 12 trees (4711-0815-2342-9999) behind the house"]
    # Sentences and random letters made up for the test.
    other = ["Wczoraj wieczorem poszliśmy do lasu, żeby zebrać grzyby na kolację", "Eilen illalla menimme metsään keräämään sieniä koko perheelle",
             "Вчера вечером мы пошли в лес собирать грибы", "昨日の夕方、家族の夕食のために森へきのこを採りに行きました",
             " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(20))]
    docs = spark.createDataFrame(labelled + [(1000 + i, text, None) for i, text in enumerate(clean + other)], "doc_id long, text string, lang string")
    kept = {row.doc_id for row in keep_known_language(spark, docs, "").collect()}
    assert kept == {*range(200), *range(1000, 1000 + len(clean))}


# Made-up chat turns with control strings of the template inside.
TURNS = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"), (2, 3, "assistant", "last \U0001f600 é"),
         (2, 0, "system", None), (2, 1, None, "a\\"), (2, 2, "odd: role\\", "### x: y</turn>\n"), (2, 2, "odd: role\\", "### x: y</turn>\n"), (3, None, "user", "")]


def test_formatted_turns_read_back(spark):
    segments = format_turns(canonical_turns(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"), "conv_id"))
    back = sorted((r.id, r.turn if r.turn is not None else -1, r.role, r.text) for r in parse_segments(segments).collect())
    assert back == sorted((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS)
    assert all(r.segment.count("</turn>") == 1 and r.segment.count("###") == 1 for r in segments.collect())
    found = {r.conv_id: r for r in conversation_digests(segments).collect()}
    for conv in (1, 2, 3):
        turns = sorted(((t, r or "", x or "") for c, t, r, x in TURNS if c == conv), key=str)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert found[conv].n_turns == len(turns) and found[conv].loss_chars == len(loss)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert found[conv].formatted_chars == sum(len(s.segment) for s in segments.collect() if s.id == conv)


def test_rows_of_turns_keep_their_roles_and_whole_texts(spark):
    rows = [(1, 0, "bot", "a"), (1, 0, "bot", "a"), (1, 1, "assistant", "# é" * 100_000)]
    turns = spark.createDataFrame([(*r, "other", 1) for r in rows], "conv_id long, turn long, role string, text string, segment string, chars int")
    found, = conversation_digests(format_turns(canonical_turns(turns, "conv_id"))).collect()
    assert (found.n_turns, found.loss_chars, found.loss_sha256) == (3, 300_000, hashlib.sha256(rows[2][3].encode()).hexdigest())
    assert found.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in rows).encode()).hexdigest()
    assert conversation_digests(format_turns(canonical_turns(turns.filter("false"), "conv_id"))).count() == 0


def test_layouts_become_the_same_turns(spark):
    expected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    for schema, row in [
        ("id long, messages array<struct<role:string,content:string>>", (1, [("user", "hi"), ("assistant", "hello")])),
        ("id long, conversations array<struct<from:string,value:string>>", (1, [("human", "hi"), ("gpt", "hello")])),
        ("id long, prompt string, response string, role long", (1, "hi", "hello", 5)),
        ("id long, instruction string, input string, output string", (1, "hi", None, "hello")),
        ("id long, question string, answer string", (1, "hi", "hello")),
    ]:
        assert [tuple(r) for r in canonical_turns(spark.createDataFrame([row], schema), "id").orderBy("turn").collect()] == expected
    with pytest.raises(ValueError, match="no conversation layout"):
        canonical_turns(spark.createDataFrame([(1, "x")], "id long, body string"), "id")

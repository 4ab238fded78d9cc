"""Benchmark passages in texts, against a plain search; all texts are made up for the tests."""

import random
import re

import pytest

from logpulse.llm.decontamination import find_leaks, remove_leaks
from tests.llm.helpers import documents, odd_texts, sentence

SIZE = 10


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    found, hit, names = words(text), set(), set()
    for item, passage in items:
        wanted = words(passage)
        n = min(SIZE, len(wanted))
        windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        at = [i for i in range(len(found) - n + 1) if tuple(found[i : i + n]) in windows]
        hit.update(j for i in at for j in range(i, i + n))
        names |= {str(item)} if at and item is not None else set()
    return len(found), hit, sorted(names)


def tables(spark, short):
    rng = random.Random(3)
    items = [(i, sentence(rng, rng.randint(9, 40))) for i in range(20)] + [(20, None), (21, " .! "), (1000, "Ünï-Cödé; " * 6), (None, sentence(rng, 12))]
    if short:
        items += [(30, "lon"), (31, "lota qumi"), (32, sentence(rng, 3)), (33, sentence(rng, 5)), (34, sentence(rng, 8))]
    texts = odd_texts()
    for item, passage in items * 2:
        found = words(passage)
        cut = rng.randint(0, 4)
        inner = rng.choice([", ", "\n\t", " ~ "]).join(w.upper() if rng.random() < 0.3 and w.isascii() else w for w in found[cut:])
        texts += [f"{sentence(rng, rng.randint(0, 7))} {inner} {sentence(rng, rng.randint(0, 7))}", inner, f"{passage} {passage} {items[5][1]}"]
    return items, texts + [items[3][1]] * 30 + [items[3][1].replace("a", "A"), "ÜNÏ cödé " * 6]


@pytest.mark.parametrize("short", [False, True])
def test_leaks_equal_a_plain_search(spark, short):
    items, texts = tables(spark, short)
    benchmark = spark.createDataFrame([(i, t, "other") for i, t in items], "item_id long, text string, words string")
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_leaks(docs, benchmark).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n, hit, names = expected(text, items)
        spans = [(s.first, s.last) for s in rows[i].spans]
        assert (rows[i].n_words, {w for a, b in spans for w in range(a, b + 1)}, rows[i]["items"]) == (n, hit, names), text
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_removal_leaves_clean_documents_alone(spark):
    items, texts = tables(spark, False)
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), documents(spark, texts)
    docs = docs.unionAll(docs.filter("doc_id < 3")).unionAll(docs.selectExpr("null", "text", "id", "n", "row").filter("n in (40, 60)"))
    dirty = {i for i, text in enumerate(texts) if expected(text, items)[1]}
    cut, whole = remove_leaks(docs, benchmark), remove_leaks(docs, benchmark, whole_documents=True)
    assert cut.columns == whole.columns == docs.columns and cut.count() == docs.count()
    for row in cut.collect():
        text, (_, hit, _) = texts[row.n], expected(texts[row.n], items)
        assert words(row.text) == [w for i, w in enumerate(words(text)) if i not in hit]
        assert row.n in dirty or row.text == text
    assert {r.n for r in whole.collect()} == set(range(len(texts))) - dirty


def test_empty_tables(spark):
    items, texts = tables(spark, False)
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), documents(spark, texts)
    assert find_leaks(docs.filter("false"), benchmark).count() == 0
    clean = find_leaks(docs, benchmark.filter("false")).collect()
    assert len(clean) == len(texts) and not any(r.spans or r["items"] for r in clean)

"""Importance resampling against a plain version; all texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from logpulse.llm.resampling import resample
from tests.llm.helpers import documents, odd_texts, sentence

BUCKETS = 50


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % BUCKETS for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(texts, target, percent, longest):
    found = [features(text, longest) for text in texts]
    s, t = Counter(b for _, f in found for b in f), Counter(b for text in target for b in features(text, longest)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for i, (words, f) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + BUCKETS) / ((s[b] + 1) * (total_t + BUCKETS)))) for b in f)
        u = (int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((i, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(long_enough[: percent * len(long_enough) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest,head", [(1, 20_000), (1, 3), (2, 8), (3, 20_000)])
def test_draw_equals_a_plain_version(spark, longest, head):
    rng = random.Random(9)
    texts = odd_texts() + [sentence(rng, 25) for _ in range(60)] + ["Ünï-cödé\x00A1 b2"] * 20
    target = [sentence(rng, 30), None, "", "lon lota", "Ünï cödé"]
    table = spark.createDataFrame([(t,) for t in target], "passage string")
    got = resample(documents(spark, texts), table, percent=30, max_words=longest, buckets=BUCKETS, seed=5, head_size=head, target_col="passage")
    assert {tuple(r) for r in got.collect()} == expected(texts, target, 30, longest)


def test_empty_tables_repeated_rows_and_null_ids(spark):
    rng = random.Random(4)
    docs = documents(spark, [sentence(rng, 25) for _ in range(10)] + [None])
    target = docs.select("text").limit(2)
    assert resample(docs.filter("false"), target).count() == 0
    assert resample(docs, target.filter("false"), percent=50).filter("rank is not null").count() == 5
    twice = docs.unionAll(docs).unionAll(docs.selectExpr("null", "text", "id", "n", "row"))
    assert sorted(r["rank"] for r in resample(twice, target, percent=100).collect() if r["rank"]) == list(range(1, 31))

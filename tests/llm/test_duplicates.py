import hashlib
import random
import re

import numpy as np
import pytest

from logpulse.llm import ngram_join
from logpulse.llm.components import connected_components
from logpulse.llm.embedding_links import link_vectors
from logpulse.llm.exact_dedup import drop_copies, find_copies
from logpulse.llm.ngram_join import drop_near_duplicates, near_duplicates
from tests.llm.helpers import WORDS, documents, odd_texts, sentence


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("counters", [3, 1000])
def test_exact_copies(spark, counters):
    texts = odd_texts() + ["often  here"] * 40 + ["often\there"] * 20
    plain = [re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    expected = {i: (plain.index(p), plain.count(p), plain.index(p) == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in enumerate(plain)}
    docs = documents(spark, texts)
    assert {r[0]: tuple(r)[1:] for r in find_copies(docs, counters=counters).collect()} == expected
    kept = drop_copies(docs.unionAll(docs), counters=counters)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [i for i, e in expected.items() if e[2]]
    assert find_copies(docs.filter("false")).count() == 0


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_texts():
    """Families of edited copies, a passage that many texts share, and odd texts."""
    rng = random.Random(11)
    texts, passage = odd_texts(), sentence(rng, 40)
    for size in (2, 3, 40):
        base = sentence(rng, 120).split()
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
            texts.append(" ".join(words))
    return texts + [f"{sentence(rng, rng.randint(5, 60))} {passage} {sentence(rng, 20)}" for _ in range(30)] + [passage, passage + " end"]


@pytest.mark.parametrize("limits", [{}, {"FAMILY_BLOCK": 10}, {"FAMILY_GRAMS": 1000, "FRAGMENT_BYTES": 300}, {"CROWD": 3, "FAMILY_BLOCK": 4}, {"CROWD": 12}])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(ngram_join, name, limit)
    texts = near_texts()
    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    label = components(range(len(sets)), linked)
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in label if label[i] == i}
    assert near_duplicates(docs.filter("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    label = components({x for link in links for x in link}, links)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert found == {x: c for x, c in label.items() if x in linked}


@pytest.mark.parametrize("tile_rows", [None, 8192, 60])
def test_vector_links_equal_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = [(centres[i % 30] + rng.normal(size=24) * (0.05 + 0.02 * (i % 20))).tolist() for i in range(400)]
    vectors[50] = [3 * x for x in vectors[49]]
    vectors += [vectors[3]] * 5 + [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], []]
    good = [i for i, v in enumerate(vectors) if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = [(good[i], good[j]) for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.9, 1)))]
    label = components(range(len(vectors)), linked)
    degree = np.bincount([x for link in linked for x in link], minlength=len(vectors))
    df = spark.createDataFrame([(i, v, "other", 1, "other") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, id string, n int, vector string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df, tile_rows=tile_rows).collect()}
    assert found == {i: (degree[i], label[i], label[i] == i) for i in range(len(vectors))}
    assert link_vectors(df.filter("false")).count() == 0 and link_vectors(df.filter("embedding is null")).count() == 1


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [1.0, 0.0], [2.0, 0.1], [0.0, 1.0], [3.0]]
    found = link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7)}

"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

The work is partitioned vertically: the space of all n-grams is cut into fragments, and each task
sees one fragment of many documents. Two documents can only be similar if most n-grams of both occur
elsewhere too, so the first pass counts, fragment by fragment, how many of a document's n-grams are
repeated, and sums the partial counts. That leaves few documents. Among these, n-grams are ordered
from rare to frequent; similar documents share one of their rarest, which gathers candidates into
small families. Inside a family one task counts the overlaps, a slice of a document's n-grams at a time;
large families are cut into blocks, after most members of a large group of copies were linked to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.pandas.types import from_arrow_schema as to_spark

from logpulse.llm.common import saved, small_or_shuffled, without_ids
from logpulse.llm.components import connected_components
from logpulse.llm.wordhash import give_back_memory, mixed, text_slices, windows, word_hashes

WORDS = 5
# Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
# Most documents and n-grams of a family that stay in one block.
FAMILY_BLOCK = 4096
FAMILY_GRAMS = 2_000_000
# Families with more documents are first compared with a few of their own, and those similar to these stay in smaller blocks.
CROWD = 1024
HEADS = 4
FRAGMENTS = 8
# Text bytes that a worker turns into n-grams at a time.
SLICE = 4 << 20
# Text bytes per fragment; a task sorts the n-grams of one fragment, about as many bytes.
FRAGMENT_BYTES = 64 << 20
FRAGMENT = pa.schema({"fragment": pa.int32(), "source": pa.int64(), "grams": pa.binary(), "owners": pa.binary(), "ids": pa.binary(), "sizes": pa.binary(), "repeated": pa.binary()})
PARTIAL = pa.schema({"source": pa.int64(), "owners": pa.binary(), "ids": pa.binary(), "sizes": pa.binary(), "repeated": pa.binary()})


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words has none."""
    hashes, ends = word_hashes(texts)
    grams = windows(hashes, words)
    sets = []
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        if b - a >= words:
            own = np.sort(grams[a : b - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(mixed(windows(hashes[a:b], b - a)[:1] + np.uint64(b - a)) if b > a else hashes[:0])
    return sets


def _pack(ascending: np.ndarray) -> bytes:
    """Ascending numbers as their differences, in as few bytes each as the largest needs; the first byte tells how many."""
    steps = np.diff(ascending, prepend=0)
    kind = np.min_scalar_type(int(steps.max(initial=0)))
    return bytes([kind.itemsize]) + steps.astype(kind).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, f"u{packed[0]}", offset=1), dtype=np.int64)


def _repeats(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which values occur more than once, which of these are the first of their kind)."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    repeated, first = np.zeros(len(grams), bool), np.zeros(len(grams), bool)
    repeated[order[1:][same]] = True
    first[order[:-1][same]] = True
    first &= ~repeated
    return repeated | first, first


def _cut_fragments(words: int, fragments: int):
    """One row per batch and fragment: the n-grams that the batch has here, and the document of each.

    Six bytes of each n-gram and its fragment tell it from others. N-grams that a batch itself repeats
    are counted at once and sent a single time, as those of a document beyond the last; so a passage in
    very many documents costs one n-gram a batch. A batch's first row also brings its documents' ids,
    the sizes of their sets and these counts.
    """

    def fragments_of(batch: pa.RecordBatch, number: int) -> Iterator[pa.RecordBatch]:
        sets = ngram_sets(batch.column("text"), words)
        grams, sizes = np.concatenate(sets), np.fromiter(map(len, sets), np.uint32, len(sets))
        owner = np.repeat(np.arange(len(sets)), sizes)
        repeated, first = _repeats(grams)
        counted = np.bincount(owner[repeated], minlength=len(sets)).astype(np.uint32)
        owner[first] = len(sets)
        sent = np.concatenate([np.flatnonzero(~repeated), np.flatnonzero(first)])
        place = ((grams[sent] >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.min_scalar_type(fragments))
        sent = sent[np.argsort(place, kind="stable")]
        ends = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=fragments))])
        low, owner = grams[sent].view(np.uint8).reshape(-1, 8)[:, :6], owner[sent]
        source = TaskContext.get().partitionId() << 32 | number
        for f in range(fragments):
            of_batch = {} if f else {"ids": batch.column("id").to_numpy().tobytes(), "sizes": sizes.tobytes(), "repeated": counted.tobytes()}
            here = slice(ends[f], ends[f + 1])
            if of_batch or ends[f] < ends[f + 1]:
                yield pa.RecordBatch.from_pylist([{"fragment": f, "source": source, "grams": low[here].tobytes(), "owners": _pack(owner[here])} | of_batch], schema=FRAGMENT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(text_slices(batches, SLICE)):
            yield from fragments_of(batch, number)

    return cut


def _repeated_of(rows: list[dict]) -> pa.RecordBatch:
    """For each source batch, the documents of its n-grams in this fragment that occur in another batch too."""
    lengths = [len(r["grams"]) // 6 for r in rows]
    grams = np.zeros((sum(lengths), 8), np.uint8)
    grams[:, :6] = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8).reshape(-1, 6)
    repeated = np.split(_repeats(grams.view(np.uint64)[:, 0])[0], np.cumsum(lengths)[:-1])
    return pa.RecordBatch.from_pylist([r | {"owners": _pack(_unpack(r["owners"])[here])} for r, here in zip(rows, repeated)], schema=PARTIAL)


def _grouped(key: str, finish):
    """Apply finish to the rows of each value of key; rows arrive sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0][key] != row[key]:
                    yield finish(held)
                    held = []
                held.append(row)
        if held:
            yield finish(held)
        held = []
        give_back_memory()

    return run


def _mostly_repeated(rows: list[dict]) -> pa.RecordBatch:
    """The documents of a batch whose partial counts add up to enough repeated n-grams."""
    first = next(r for r in rows if r["ids"] is not None)
    ids, sizes, repeated = np.frombuffer(first["ids"], np.int64), *(np.frombuffer(first[name], np.uint32).astype(np.int64) for name in ("sizes", "repeated"))
    for row in rows:
        repeated += np.bincount(_unpack(row["owners"]), minlength=len(ids) + 1)[:-1]
    return pa.RecordBatch.from_arrays([pa.array(ids[(sizes > 0) & (100 * repeated >= PERCENT * sizes)])], names=["id"])


def _summarize(words: int):
    """Per document the size of its set and, where it may have a near-duplicate, the set and a digest of it."""

    def summary_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ngram_sets(batch.column("text"), words)
        size = np.fromiter(map(len, sets), np.int64, len(sets))
        maybe = batch.column("maybe").is_valid().to_numpy(zero_copy_only=False)
        total = [int(s.sum(dtype=np.uint64)) ^ len(s) if m else None for s, m in zip(sets, maybe)]
        other = [int(np.bitwise_xor.reduce(mixed(s))) if m else None for s, m in zip(sets, maybe)]
        signed = lambda xs: pa.array([None if x is None else x - (x >> 63 << 64) for x in xs], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size), signed(total), signed(other),
                                           pa.array([s.view(np.int64) if m else None for s, m in zip(sets, maybe)], pa.list_(pa.int64()))],
                                          names=["id", "n", "digest", "digest2", "grams"])

    return lambda batches: map(summary_of, text_slices(batches, SLICE))


def families(sets: DataFrame) -> DataFrame:
    """(id, family) of the documents that share one of their rarest n-grams, directly or through others.

    With t n-grams in order from rare to frequent, a similar document shares one of the first
    t - ceil(0.75 t) + 1. N-grams of one document alone come first and need not be looked at.
    """
    grams = sets.select("id", "n", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("documents")).filter("documents > 1")
    own = Window.partitionBy("id")
    rare = (grams.join(shared, "gram").withColumn("place", F.row_number().over(own.orderBy("documents", "gram")))
            .withColumn("known", F.count("*").over(own))
            .filter(F.col("n") - F.col("known") + F.col("place") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1).select("gram", "id"))
    rare = saved(rare)
    first = rare.groupBy("gram").agg(F.min("id").alias("b"))
    links = rare.join(first, "gram").filter("id != b").select(F.col("id").alias("a"), "b").distinct()
    return connected_components(links).withColumnRenamed("component", "family")


def similar_within(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar documents of a family, by breadth-first search.

    Each document found is compared with those not found yet. Their overlaps are counted one fragment
    of the n-grams after the other; a document is left out once what is missing shows that it can't
    be similar.
    """
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    size = np.array(list(map(len, sets)))
    ends = np.concatenate([[0], np.cumsum(size)])
    mark = np.zeros(int(gram.max()) + 1 if len(gram) else 1, bool)
    left, links, todo = np.argsort(ids), [], []
    while len(left) or todo:
        if not todo:
            todo, left = [left[0]], left[1:]
        at = todo.pop()
        if not len(left):
            break
        # |x & y| >= p / (100 + p) * (|x| + |y|) is the same as the Jaccard bound.
        need = -(-percent * (size[at] + size[left]) // (100 + percent))
        rows = np.flatnonzero(np.minimum(size[at], size[left]) >= need)
        mark[gram[ends[at] : ends[at + 1]]] = True
        overlap = np.zeros(len(rows), np.int64)
        for f in range(FRAGMENTS):
            begin, end = (ends[left[rows]] + size[left[rows]] * k // FRAGMENTS for k in (f, f + 1))
            length = end - begin
            if length.sum():
                before = np.cumsum(length) - length
                hits = np.concatenate([[0], np.cumsum(mark[gram[np.repeat(begin - before, length) + np.arange(length.sum())]])])
                overlap += hits[before + length] - hits[before]
            able = overlap + ends[left[rows] + 1] - end >= need[rows]
            rows, overlap = rows[able], overlap[able]
        mark[gram[ends[at] : ends[at + 1]]] = False
        found = left[rows]
        links += [(int(ids[at]), int(ids[x])) for x in found]
        todo += found.tolist()
        left = np.delete(left, rows)
    return links


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, np.ndarray]] = []
    current, links = None, []

    def finish() -> None:
        if len(held) > 1:
            links.extend(similar_within(np.array([i for i, _ in held]), [s for _, s in held]))
        held.clear()

    for batch in batches:
        for i, key in enumerate(zip(batch.column("family").to_pylist(), batch.column("tile").to_pylist())):
            if key != current:
                finish()
                current = key
            held.append((batch.column("id")[i].as_py(), batch.column("grams")[i].values.to_numpy()))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
            links.clear()
    finish()
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
    give_back_memory()


def _central(sets: DataFrame, members: DataFrame) -> DataFrame:
    """(family, by): of each family over CROWD documents the one whose n-grams most others share, for its length."""
    crowds = saved(members.groupBy("family").agg(F.count("*").alias("documents"), F.sum("n").alias("total")).filter(F.col("documents") > CROWD))
    rows = saved(members.select("family", "id").join(small_or_shuffled(crowds.select("family")), "family"))
    grams = saved(sets.join(small_or_shuffled(rows), "id").select("family", "id", "n", F.explode("grams").alias("gram")))
    shared = grams.join(grams.groupBy("family", "gram").agg(F.count("*").alias("uses")), ["family", "gram"]).groupBy("family", "id", "n").agg(F.sum("uses").alias("uses"))
    # About the mean similarity to the others.
    mean = F.col("uses") / (F.col("n") * F.col("documents") + F.col("total") - F.col("uses"))
    return shared.join(crowds, "family").groupBy("family").agg(F.max_by("id", F.struct(mean, "id")).alias("by"))


def around_heads(sets: DataFrame, members: DataFrame) -> DataFrame:
    """(family, id, n, head): head is a similar document of the family, where one was found.

    A large group of copies would meet itself in every pair of blocks. So up to HEADS times one document of
    each family with over CROWD others left is compared with these, the most central one first. All documents
    with a head are connected, as each later head is one of them, and need no comparison among each other.
    """
    members = saved(members.join(sets.select("id", "n"), "id").select("family", "id", "n", F.lit(None).cast("long").alias("head")))
    left = F.col("head").isNull()
    for turn in range(HEADS):
        crowds = members.groupBy("family").agg(F.min_by("id", F.struct(left, F.xxhash64("id", F.lit(turn)))).alias("by"), F.count_if(left).alias("left")).filter(F.col("left") > CROWD)
        crowds = saved(crowds.select("family", "by") if turn else _central(sets, members))
        if crowds.isEmpty():
            break
        heads = saved(sets.select(F.col("id").alias("by"), F.col("n").alias("by_n"), F.col("grams").alias("by_grams")).join(small_or_shuffled(crowds), "by"))
        grams = heads.agg(F.sum("by_n")).first()[0]
        heads = F.broadcast(heads) if grams <= FAMILY_GRAMS else heads
        rows = saved(members.filter(left).select("family", "id").join(heads.select("family"), "family"))
        found = (sets.join(small_or_shuffled(rows), "id").join(heads, "family").withColumn("shared", F.size(F.array_intersect("grams", "by_grams")))
                 .filter(100 * F.col("shared") >= PERCENT * (F.col("n") + F.col("by_n") - F.col("shared"))).select("id", "by"))
        members = saved(members.join(found, "id", "left").select("family", "id", "n", F.coalesce("head", "by").alias("head")))
    return members


def verified_links(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar documents of every family.

    A family of more than FAMILY_BLOCK documents or FAMILY_GRAMS n-grams is cut into blocks, and every
    two blocks meet in a task of their own. Blocks of documents with a head meet only blocks of others.
    """
    members, near = around_heads(sets, members), F.col("head").isNotNull()
    blocks = lambda rows, most: F.ceil(F.greatest(F.count_if(rows) / most, F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)) / FAMILY_GRAMS)).cast("int")
    sizes = members.groupBy("family").agg(blocks(near, CROWD).alias("near"), blocks(~near, FAMILY_BLOCK).alias("others"))
    numbers = lambda count: F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
    block = F.pmod(F.xxhash64("id"), F.when(near, F.col("near")).otherwise(F.col("others"))).cast("int")
    # Tiles of two blocks of others count from 0 up, those with a block of documents that have a head from -1 down.
    mixed_tile = lambda a, b: -1 - a * F.col("others") - b
    among_others = F.when((F.col("others") == 1) & (F.col("near") > 0), F.array().cast("array<int>")).otherwise(
        F.array_distinct(F.transform(numbers("others"), lambda other: F.least(block, other) * F.col("others") + F.greatest(block, other))))
    tiles = F.when(near, F.transform(numbers("others"), lambda other: mixed_tile(block, other))).otherwise(
        F.concat(among_others, F.transform(numbers("near"), lambda other: mixed_tile(other, block))))
    met = (members.join(sizes, "family").join(sets.select("id", "grams"), "id").select("family", F.explode(tiles).alias("tile"), "id", "grams")
           .repartition("family", "tile").sortWithinPartitions("family", "tile").mapInArrow(_verify, "a long, b long"))
    return met.unionAll(members.filter("head != id").select(F.col("head").alias("a"), F.col("id").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """Per document: id_col, n_shingles, component_id.

    Words are lower-cased (A-Z) and separated by ASCII white space. A document's set holds its
    distinct runs of `words` words, or all its words as one if there are fewer. Documents link when
    100 * intersection >= 75 * union, and component_id is the smallest id that links reach. Null and
    empty texts have no n-grams and link with nothing. Ids are integers; rows whose id is null get a
    null component. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.filter("id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FRAGMENT_BYTES))
    # One fragment a task, whatever the hash of its number.
    parts = known.mapInArrow(_cut_fragments(words, fragments), to_spark(FRAGMENT)).repartitionById(fragments, "fragment").sortWithinPartitions("fragment")
    partial = parts.mapInArrow(_grouped("fragment", _repeated_of), to_spark(PARTIAL)).repartition("source").sortWithinPartitions("source")
    maybe = saved(partial.mapInArrow(_grouped("source", _mostly_repeated), "id long").distinct().withColumn("maybe", F.lit(True)))
    summary = saved(texts.join(small_or_shuffled(maybe), "id", "left")
                    .mapInArrow(_summarize(words), "id long, n long, digest long, digest2 long, grams array<long>"))
    digest = ["n", "digest", "digest2"]
    classes = saved(summary.filter("grams is not null").groupBy(digest).agg(F.min("id").alias("id")))
    sets = saved(summary.select("id", "n", "grams").join(classes.select("id"), "id"))
    found = connected_components(verified_links(sets, families(sets)))
    classes = classes.join(found, "id", "left").select(*digest, F.coalesce("component", "id").alias("component_id"))
    return (summary.drop("grams").join(classes, digest, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """One document of each component, the one with the smallest id; all columns unchanged."""
    found = near_duplicates(docs, id_col, text_col, words)
    return without_ids(docs, found.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id")), id_col)

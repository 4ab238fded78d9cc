"""The tree of beginnings that conversations share, with figures of every subtree.

A node stands for a distinct sequence of first turns, the root for none. Conversations that share a
node need its last turn only once, in a cache or in training; `saved_tokens` sums up what that saves.

Subtrees are summed by the Euler-tour technique. A tour around the tree enters and leaves every node
once, so it is a list of two arcs a node, and what lies below a node is the difference of the sums of
the tour up to its two arcs. The list is ranked in two levels: arcs are dealt to tasks in an order in
which neighbours on the tour mostly lie together, and each task sums the stretches it holds; the
stretches, of which there are few a task, then form a list of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from logpulse.llm.common import saved, small_or_shuffled
from logpulse.operators.sequences import in_total_order, number_placed, previous_row

# Turns of a conversation, and bits of the siblings' numbers, that one task takes in order.
TURN_CHUNK = 1024
SIBLING_BITS = 12
# First turns by which arcs are dealt to tasks.
TOP = 4
# Stretches up to which one task ranks their list.
SHORT_LIST = 1_000_000
ROOT, ABOVE_ROOT = (0, 0), (0, -1)
SUMS = ["leaves", "saved"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: id, depth (from 1), tokens, the number (a, b) of the turns so far and (up_a, up_b) of those before.

    A number is the exclusive or of two 64-bit hashes of every turn's place, role and text.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.filter("id is not null").select("id", "turn", *(c.alias(n) for n, c in zip(("role", "text"), text)))
    rows = rows.withColumns({"tokens": F.octet_length("text").cast("long"), "a": F.xxhash64(F.lit(1), "role", "text"), "b": F.xxhash64(F.lit(2), "role", "text")})
    placed = in_total_order(rows, ["id", "turn", "role", "text"], keep=["id", "tokens", "a", "b"])
    rows = number_placed(placed, ["id"], "depth").withColumn("chunk", F.floor(F.col("depth") / TURN_CHUNK))
    rows = rows.withColumns({c: F.xxhash64(c, "depth") for c in "ab"})

    inside = Window.partitionBy("id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("id", "chunk").agg(*(F.bit_xor(c).alias(c) for c in "ab"))
    chunks = chunks.select("id", "chunk", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"))
    rows = rows.select("*", *(F.bit_xor(c).over(inside).alias(f"so_far_{c}") for c in "ab")).join(chunks, ["id", "chunk"])
    number = {c: F.col(f"so_far_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    return rows.select("id", "depth", "tokens", *(number[c].alias(c) for c in "ab"), *(number[c].bitwiseXOR(F.col(c)).alias(f"up_{c}") for c in "ab"))


def tree_nodes(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """Every node with its smallest member conv, n_convs, depth and tokens, and its place `_at` near its neighbours'."""
    nodes = prefixes.groupBy("a", "b").agg(F.min("id").alias("conv"), F.count(F.lit(1)).alias("n_convs"), *(F.max(c).alias(c) for c in ("depth", "tokens", "up_a", "up_b")))
    root = ids.agg(F.min("id").alias("conv"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        *(F.lit(n).cast("long").alias(c) for c, n in zip("ab", ROOT)), "conv", "n_convs", *(F.lit(0).cast("long").alias(c) for c in ("depth", "tokens")),
        *(F.lit(n).cast("long").alias(c) for c, n in zip(("up_a", "up_b"), ABOVE_ROOT)))
    tops = prefixes.filter(F.col("depth") <= TOP).groupBy("id").agg(*(F.max(F.when(F.col("depth") == d, F.col("a"))).alias(f"top{d}") for d in range(1, TOP + 1)))
    nodes = nodes.unionByName(root).join(tops.withColumnRenamed("id", "conv"), "conv", "left")
    # A node stands before the nodes below it, which agree with it in its own first turns.
    at = [F.when(F.col("depth") >= d, F.col(f"top{d}")).alias(f"top{d}") for d in range(1, TOP + 1)]
    kept = ["a", "b", "conv", "n_convs", "depth", "tokens", "up_a", "up_b"]
    return in_total_order(nodes.select(*kept, *at), [*(f"top{d}" for d in range(1, TOP + 1)), "conv", "depth"], keep=kept)


def with_neighbours(nodes: DataFrame) -> DataFrame:
    """The nodes with up_conv and n_children, and the places of their parent, previous sibling and last child."""
    children = nodes.filter("depth > 0").groupBy("up_a", "up_b").agg(F.count(F.lit(1)).alias("n_children"), F.max_by("_at", F.struct("a", "b")).alias("last_child"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("_at").alias("parent"), F.col("conv").alias("parent_conv"))
    nodes = previous_row(nodes, by=["up_a", "up_b"], order=["a", "b"], chunk=F.shiftright("a", 64 - SIBLING_BITS), carry=["_at"])
    return (nodes.join(parents, ["up_a", "up_b"], "left")
            .join(children.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), "n_children", "last_child"), ["a", "b"], "left"))


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """Two arcs a node, 2 * _at to enter and 2 * _at + 1 to leave it, with the arc before and what entering adds."""
    leaf, place = F.col("n_children").isNull(), F.col("_at") * 2
    enter = F.coalesce(F.col("prev__at") * 2 + 1, F.col("parent") * 2)
    leave = F.when(leaf, place).otherwise(F.col("last_child") * 2 + 1)
    zero = F.lit(0).cast("long")
    return nodes.select(F.inline(F.array(
        F.struct(place.alias("arc"), enter.alias("before"), leaf.cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved")),
        F.struct((place + 1).alias("arc"), leave.alias("before"), zero.alias("leaves"), zero.alias("saved")))))


def _sum_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every arc of a task the first arc of its stretch, the arc before that one, and the sums from there to itself."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    arc, before = (table.column(c).combine_chunks().fill_null(-1).to_numpy() for c in ("arc", "before"))
    sums = [table.column(c).to_numpy().copy() for c in SUMS]
    order = np.argsort(arc)
    at = order[np.minimum(np.searchsorted(arc, before, sorter=order), len(arc) - 1)]
    here = arc[at] == before
    # Each arc points to an earlier one of its stretch, twice as far with every turn; the first points to itself.
    to = np.where(here, at, np.arange(len(arc)))
    first = ~here
    while not first[to].all():
        inner = ~first[to]
        for s in sums:
            s[inner] += s[to[inner]]
        to[inner] = to[to[inner]]
    for s in sums:
        s[here] += s[to[here]]
    outer = np.where(before[to] < 0, -1, before[to])
    yield pa.RecordBatch.from_pydict({"arc": arc, "first": arc[to], "outer": pa.array(outer, mask=outer < 0), **dict(zip(SUMS, sums))})


STRETCHES = "arc long, first long, outer long, leaves long, saved long"


def _sums_by_jumping(links: DataFrame) -> DataFrame:
    """Sums along a list of any length: every element adds what the one before it has, and then looks twice as far back."""
    links = saved(links)
    while not links.filter("before is not null").isEmpty():
        back = links.select(F.col("arc").alias("before"), F.col("before").alias("_before"), *(F.col(c).alias(f"_{c}") for c in SUMS))
        links = saved(links.join(back, "before", "left").select("arc", F.col("_before").alias("before"), *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in SUMS)))
    return links.drop("before")


def tour_sums(arcs: DataFrame) -> DataFrame:
    """Sums of the tour from its start up to every arc."""
    ranked = saved(arcs.repartitionByRange("arc").mapInArrow(_sum_stretches, STRETCHES))
    # A stretch goes on from an arc of another one, whose sum there it adds to its own.
    ends = ranked.select(F.col("arc").alias("outer"), F.col("first").alias("before"), *SUMS)
    links = ranked.filter("arc = first").select("arc", "outer").join(ends, "outer", "left")
    links = saved(links.select("arc", "before", *(F.coalesce(c, F.lit(0)).alias(c) for c in SUMS)))
    if links.count() <= SHORT_LIST:
        before = links.coalesce(1).mapInArrow(_sum_stretches, STRETCHES)
    else:
        before = _sums_by_jumping(links)
    before = saved(before.select(F.col("arc").alias("first"), *(F.col(c).alias(f"_{c}") for c in SUMS)))
    return ranked.join(small_or_shuffled(before), "first").select("arc", *((F.col(c) + F.col(f"_{c}")).alias(c) for c in SUMS))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of node and id: the ids of each node in a batch as one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(c).to_pylist() for c in ("a", "b", "id"))
        starts = [i for i in range(len(a)) if not i or (a[i], b[i]) != (a[i - 1], b[i - 1])]
        parts = [",".join(map(str, ids[s:e])) for s, e in zip(starts, [*starts[1:], len(a)])]
        yield pa.RecordBatch.from_pydict({"a": [a[s] for s in starts], "b": [b[s] for s in starts], "id": batch.column("id").take(pa.array(starts)), "ids": parts})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts in order of node and id: one digest per node, with one part in memory at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("a", "b", "ends_sha256"), zip(*done))))
    if node:
        yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})


def end_digests(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids, ascending and joined by commas."""
    last = prefixes.groupBy("id").agg(F.max_by(F.struct("a", "b"), "depth").alias("node"))
    ends = ids.join(last, "id", "left").select("id", *(F.coalesce(F.col(f"node.{c}"), F.lit(n)).alias(c) for c, n in zip("ab", ROOT)))
    placed = in_total_order(ends, ["a", "b", "id"]).drop("_at")
    parts = placed.mapInArrow(_joined_ids, f"a long, b long, id {ids.schema['id'].dataType.simpleString()}, ids string")
    return parts.repartition("a", "b").sortWithinPartitions("a", "b", "id").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct sequence of first turns (columns turn, role and text), the empty one included.

    Columns: the id, here the smallest of the conversations that begin so; depth; parent_ and the id,
    null for the root; n_convs, how many begin so; n_children; n_leaves and saved_tokens of the
    subtree, the node itself included; ends_sha256, over the ids of the conversations that end here.
    A turn saves its text's UTF-8 bytes for every conversation but the first.

    Turns are ordered by turn, nulls first, then role and text. Null roles and texts count as empty,
    repeated rows as turns of their own. Rows without an id belong to no conversation. `conversations`
    may list ids that have no turns. Without any conversation the result is empty.
    """
    turns = turns.select(F.col(id_col).alias("id"), "turn", "role", "text")
    ids = turns.select("id") if conversations is None else turns.select("id").unionAll(conversations.select(id_col))
    ids = saved(ids.filter("id is not null").distinct())
    prefixes = saved(turn_prefixes(turns))
    nodes = saved(with_neighbours(tree_nodes(prefixes, ids)))
    sums = tour_sums(tour_arcs(nodes))
    # Leaving minus entering a node, plus what entering itself added.
    sign = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    below = sums.groupBy(F.floor(F.col("arc") / 2).alias("_at")).agg(*(F.sum(sign * F.col(c)).alias(c) for c in SUMS))
    return (nodes.join(below, "_at").join(end_digests(prefixes, ids), ["a", "b"], "left").select(
        F.col("conv").alias(id_col), "depth", F.col("parent_conv").alias(f"parent_{id_col}"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("leaves") + F.col("n_children").isNull().cast("long")).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))

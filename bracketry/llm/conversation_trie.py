"""The prefix trie of conversations: which turns conversations share, and what sharing them saves.

Conversations become paths of turn digests and are sorted into ranges. The
paths at which the ranges were split form a skeleton, a small trie that every
task knows: only its nodes can have members in more than one range. Each task
walks its sorted range and finishes all other nodes on its own. Of skeleton
nodes it passes on what its range adds to them; these parts are added up over
all ranges and then along the skeleton. Conversations with equal turns are
split like any others, since their ids are part of the order.

Defined results: turns are put in order by ``turn``, null first, then by role
and by the digest of role and text; a null role or text is empty; rows without a conv_id are left out;
repeated rows are turns like any others; an empty table gives an empty result;
other columns play no part. One conversation's digests (24 bytes a turn) and
one range have to fit in a task's memory.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, whole_text, words

#: Turns after which a range is split in any case.
RANGE_TURNS = 1_000_000
#: Turns that are worth a task of their own.
TASK_TURNS = 2_000
#: Paths drawn for each range to find out where to split.
DRAWN_PATHS = 20
#: Bytes of a turn's digest.
STEP = 16

_COUNTS = {"n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64()}
_NODE = {"skeleton": pa.int32(), "part": pa.int32(), "above": pa.int32(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), **_COUNTS, "words": pa.int64(), "ends": pa.string()}
_NODE_SQL = "skeleton int, part int, above int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, words bigint, ends string"


class Skeleton:
    """The trie of the splitters' paths; nodes are numbered from the root (0), parents first."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents: list[int | None] = [None]
        for path, _ in splitters:
            node = 0
            for k in range(0, len(path), STEP):
                step = (node, path[k : k + STEP])
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                node = self.children[step]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (the digests of its turns in order), words (of each turn)."""
    role, text = whole_text("role"), whole_text("text")
    digest = F.md5(F.concat_ws(":", F.char_length(role), role, text))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), digest.alias("digest"), F.size(words(text)).alias("words")).alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("words"))


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Where to split the sorted conversations into ranges of about equal size."""
    rows, turns = paths.agg(F.count(F.lit(1)), F.sum(F.size("words"))).first()
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max((turns or 0) // RANGE_TURNS, min(tasks, (turns or 0) // TASK_TURNS)) + 1
    every = max(1, rows // (ranges * DRAWN_PATHS))
    drawn = sorted((bytes(r.path), r.conv_id) for r in paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id").collect())
    return sorted({drawn[k * len(drawn) // ranges] for k in range(1, ranges)}) if drawn else []


def _deal(splitters: list[tuple[bytes, int]]):
    """Task step: the range of each conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([bisect_right(splitters, k) for k in keys], pa.int32()), *batch.columns], ["part", *batch.schema.names])

    return run


class Node:
    """An open node: its skeleton number or None, what is known of its members, and finished children that wait for its id."""

    __slots__ = ("skeleton", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "waiting")

    def __init__(self, skeleton: int | None, words: int):
        self.skeleton, self.words = skeleton, words
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[str] = []
        self.waiting: list[tuple] = []


def _walk(skeleton: Skeleton):
    """Task step over a sorted range: finished nodes, and this range's part of skeleton nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_, path, out = None, [], b"", []

        def close() -> None:
            node, depth = open_.pop(), len(open_)
            ends = ",".join(node.ends)
            if node.skeleton is not None:
                out.append((node.skeleton, part, None, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.words, ends if node.ends else None))
                return
            above = open_[-1]
            leaves = node.n_leaves or 1
            saved = node.saved + (node.n_convs - 1) * node.words
            out.extend((*row[:5], node.conv_id, *row[6:]) for row in node.waiting)
            row = (None, part, above.skeleton, node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, node.words, hashlib.sha256(ends.encode()).hexdigest())
            (out if above.skeleton is not None else above.waiting).append(row)
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            above.n_convs += node.n_convs
            above.n_children += 1
            above.n_leaves += leaves
            above.saved += saved

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _NODE.values())], list(_NODE))
            out.clear()
            return batch

        for batch in batches:
            for number, conv_id, new, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "conv_id", "path", "words"))):
                if number != part:
                    while open_:
                        close()
                    part, path = number, b""
                    open_.append(Node(0, 0))
                common, most = 0, min(len(path), len(new))
                if path[:most] == new[:most]:
                    common = most // STEP
                else:
                    while path[common * STEP : (common + 1) * STEP] == new[common * STEP : (common + 1) * STEP]:
                        common += 1
                while len(open_) > common + 1:
                    close()
                for k in range(common, len(new) // STEP):
                    above = open_[-1].skeleton
                    open_.append(Node(None if above is None else skeleton.children.get((above, new[k * STEP : (k + 1) * STEP])), counts[k]))
                end, path = open_[-1], new
                end.n_convs += 1
                end.conv_id = conv_id if end.conv_id is None else min(end.conv_id, conv_id)
                end.ends.append(str(conv_id))
                if len(out) > 10_000:
                    yield rows()
        while open_:
            close()
        if out:
            yield rows()

    return run


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task step over the parts of skeleton nodes, by node and range: one row for each node.

    Ids of conversations that end at a node are hashed part after part, so many of them take no memory.
    """
    total, digest, out = None, None, []
    names = ["skeleton", "conv_id", "depth", *_COUNTS, "words", "ends"]
    for batch in batches:
        for row in batch.select(names).to_pylist():
            if total is None or total["skeleton"] != row["skeleton"]:
                if total:
                    out.append({**total, "ends": digest.hexdigest()})
                total, digest = {**row, "ends": None}, hashlib.sha256()
                started = False
            else:
                ids = [i for i in (total["conv_id"], row["conv_id"]) if i is not None]
                total.update({c: total[c] + row[c] for c in _COUNTS}, conv_id=min(ids, default=None))
            if row["ends"] is not None:
                digest.update(("," if started else "").encode() + row["ends"].encode())
                started = True
    if total:
        out.append({**total, "ends": digest.hexdigest()})
    yield pa.RecordBatch.from_pylist(out, pa.schema([(n, _NODE[n]) for n in names]))


def _finish(skeleton: Skeleton, parts: list) -> list[tuple]:
    """The skeleton's nodes, with what their skeleton children hold added from the bottom up."""
    nodes = {r.skeleton: r.asDict() for r in parts}
    for number in sorted(nodes, reverse=True):
        node, parent = nodes[number], nodes.get(skeleton.parents[number]) if number else None
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"] if number else 0
        if parent:
            for c in ("n_convs", "n_leaves", "saved_tokens"):
                parent[c] += node[c]
            parent["n_children"] += 1
            parent["conv_id"] = node["conv_id"] if parent["conv_id"] is None else min(parent["conv_id"], node["conv_id"])
    return [(k, n["conv_id"], n["depth"], nodes[skeleton.parents[k]]["conv_id"] if k else None, *(n[c] for c in _COUNTS), n["ends"]) for k, n in nodes.items()]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``turns``: conv_id, turn, role, text. ``conversations`` (conv_id) may name
    conversations without turns. Returns conv_id (the smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words of turns
    that need not be read again, in the node's subtree) and ends_sha256 (of the
    comma-joined ids of the conversations that end at the node).
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    skeleton = Skeleton(_splitters(paths))
    dealt = paths.mapInArrow(_deal(skeleton.splitters), "part int, conv_id bigint, path binary, words array<int>")
    ranges = dealt.repartitionById(len(skeleton.splitters) + 1, F.col("part")).sortWithinPartitions("part", "path", "conv_id")
    nodes = stored(ranges.mapInArrow(_walk(skeleton), _NODE_SQL), "trie-nodes")
    parts = nodes.where("skeleton is not null").repartition("skeleton").sortWithinPartitions("skeleton", "part")
    added = parts.mapInArrow(_add_parts, "skeleton int, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, words bigint, ends string")
    # As many rows as the splitters have turns.
    finished = spark.createDataFrame(_finish(skeleton, added.collect()), "above int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, F.col("ends").alias("ends_sha256")]
    parents = F.broadcast(finished.select("above", F.col("conv_id").alias("parent")))
    others = nodes.where("skeleton is null").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return others.select(*columns).unionByName(finished.select(*columns))

"""The trie of conversation prefixes: which conversations start alike, and what sharing saves.

Conversations are cut into shards of ascending ids. Within a shard, an index maps each
(position, turn) to the bitset of the conversations that have this turn there. A
depth-first walk intersects a node's bitset with the index entries of the next position,
which gives its children; the number of set bits is the number of conversations.

A prefix found in one shard only is finished there, with all that follows it. Prefixes that
several shards share, such as a system prompt, meet by key with one row per shard, however
many conversations start with them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written

#: A shard that holds so many turns takes no further conversation.
SHARD_TURNS = 20_000

_ROOT = bytes(16)
_NODES = ("shard long, seq int, last int, node binary, parent binary, parent_least long, depth long, words long, "
          "least long, members long, children long, leaves long, saved long, ends string")
_NODE_TYPES = pa.schema([
    ("shard", pa.int64()), ("seq", pa.int32()), ("last", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
    ("parent_least", pa.int64()), ("depth", pa.int64()), ("words", pa.int64()), ("least", pa.int64()),
    ("members", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> list[list]:
    """All prefixes of the shard's conversations, each before those that extend it.

    ``ids`` ascend; ``turns`` has each conversation's turns as (key, words). The fields of a
    node are those of ``_NODES``.
    """
    postings, lengths = defaultdict(int), defaultdict(int)
    for k, own in enumerate(turns):
        lengths[len(own)] |= 1 << k
        for place, (key, _) in enumerate(own):
            postings[place, key] |= 1 << k
    nodes, open_nodes = [], [(_ROOT, None, None, 0, 0, (1 << len(ids)) - 1)]
    while open_nodes:
        node, parent, parent_least, depth, words, members = open_nodes.pop()
        ended = members & lengths[depth] if depth in lengths else 0
        least = ids[(members & -members).bit_length() - 1]
        nodes.append([ids[0], len(nodes), 0, node, parent, parent_least, depth, words, least, members.bit_count(), 0, 0, 0,
                      ",".join(str(ids[k]) for k in _bits(ended))])
        rest = members ^ ended
        while rest:
            key, words = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, key]
            rest &= ~child
            name = hashlib.blake2b(node + key, digest_size=16).digest()
            open_nodes.append((name, node, least, depth + 1, words, child))
            nodes[-1][10] += 1
    _add_up(nodes)
    return nodes


def _bits(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def _add_up(nodes: list[list]) -> None:
    """Set each node's last descendant, leaves and saved words, from the last node to the first."""
    above = []  # nodes on the path to the current one
    parents = []
    for n in nodes:
        del above[n[6]:]
        parents.append(above[-1] if above else None)
        above.append(n[1])
    for n, parent in zip(reversed(nodes), reversed(parents)):
        n[2] = max(n[2], n[1])
        n[11] = n[11] or 1
        n[12] += (n[9] - 1) * n[7]
        if parent is not None:
            up = nodes[parent]
            up[2] = max(up[2], n[2])
            up[11] += n[11]
            up[12] += n[12]


def _walk_shards(conversations: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of all shards of a partition that is sorted by conversation and turn."""
    def nodes(ids, turns):
        columns = zip(*shard_nodes(ids, turns))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODE_TYPES)], schema=_NODE_TYPES)

    def run(batches):
        ids, turns, held = [], [], 0
        for batch in batches:
            for conversation, key, words in zip(*(c.to_pylist() for c in batch.columns)):
                if not ids or ids[-1] != conversation:
                    if len(ids) >= conversations or held >= SHARD_TURNS:
                        yield nodes(ids, turns)
                        ids, turns, held = [], [], 0
                    ids.append(conversation)
                    turns.append([])
                if key is not None:
                    turns[-1].append((key, words))
                    held += 1
        if ids:
            yield nodes(ids, turns)
    return run


def _corrections(nodes: pd.DataFrame) -> pd.DataFrame:
    """What a shard counted in shared prefixes that others count too, for each of them with all that follow."""
    nodes = nodes.sort_values("seq")
    seq = nodes["seq"].to_numpy()
    until = np.searchsorted(seq, nodes["last"].to_numpy(), "right")
    out = {"node": nodes["node"]}
    for name in ("leaves", "saved"):
        sums = np.r_[0, np.cumsum(nodes[name].to_numpy())]
        out[name] = sums[until] - sums[:-1]
    return pd.DataFrame(out)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined lists; rows come sorted by node, and a node is never held whole."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    current, state = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                state.update(b",")
            else:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256()
            state.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], schema.types[k]) for k in (0, 1)], schema=schema)
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], schema=schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard: int = 2048) -> DataFrame:
    """One row for every distinct prefix of a conversation, the empty one included.

    ``turns`` needs conv_id, turn, role and text; ``conversations`` may name (conv_id) more
    conversations, which then have no turns; ``shard`` is the number of conversations in a
    shard and doesn't change the result. Returns conv_id (the prefix's smallest
    conversation), depth (turns), parent_conv_id, n_convs, n_children, n_leaves (childless
    prefixes from here on), saved_tokens (words of last turns that needn't be stored again,
    from here on) and ends_sha256 (of the ids of conversations that end here, ascending and
    joined by commas).

    Turns are ordered by ``turn``, null first; equal numbers by a hash of role and text, and
    repeated rows are turns of their own. Null roles and texts are empty. Rows without a
    conv_id belong to no conversation and are left out. Empty tables give no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").alias("place"),
        F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))).alias("key"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(),
                                allowMissingColumns=True)
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "place", "key")
    nodes = written(ordered.select("conv_id", "key", "words").mapInArrow(_walk_shards(shard), _NODES), "trie-shards")

    totals = written(nodes.groupBy("node", "depth").agg(
        F.count("*").alias("shards"), F.min("least").alias("conv_id"), F.min("parent_least").alias("parent_least"),
        F.first("parent").alias("parent"), F.sum("members").alias("n_convs"), F.sum("children").alias("children"),
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.max("ends").alias("ends")), "trie-nodes")
    shared = totals.where("shards > 1").select("node", "conv_id")
    # A prefix in several shards: its children may be the same ones, and only its first shard counts it.
    below = totals.join(shared.select(F.col("node").alias("parent")), "parent").groupBy("parent").agg(
        F.count("*").alias("n_children"))
    kept = shared.join(below.withColumnRenamed("parent", "node"), "node", "left")
    parts = nodes.join(kept, "node")
    first = F.col("least") == F.col("conv_id")
    leaf = (first & F.col("n_children").isNull()).cast("long") - (F.col("children") == 0).cast("long")
    wrong = parts.select("shard", "seq", "last", "node", leaf.alias("leaves"),
                         F.when(first, 0).otherwise(F.col("words")).cast("long").alias("saved"))
    wrong = wrong.groupBy("shard").applyInPandas(_corrections, "node binary, leaves long, saved long")
    wrong = wrong.groupBy("node").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    lists = parts.where("ends != ''").select("node", "ends", "least", "shard").repartition("node") \
        .sortWithinPartitions("node", "shard").select("node", "ends").mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    fixed = written(kept.join(wrong, "node").join(lists, "node", "left"), "trie-shared")

    parents = fixed.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return totals.join(fixed.drop("conv_id"), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent_least").alias("parent_conv_id"), "n_convs",
        F.when(F.col("shards") == 1, F.col("children")).otherwise(F.coalesce("n_children", F.lit(0))).alias("n_children"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2("ends", 256)).alias("ends_sha256"))

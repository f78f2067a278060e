"""The tree of all beginnings that conversations share, aggregated with ROLLUP.

Turns become digests, and each conversation becomes rows of ``BLOCK_TURNS`` digests side by
side. One ROLLUP over these columns groups all beginnings at once. A longer conversation
goes on in further rows, grouped under the node where its row before ended; that node is
known by a digest of everything before it, so all rows are grouped in the same pass,
however long a conversation is.

Sums over subtrees need no walk through the tree. A node is named after its smallest
conversation, which also names one chain of nodes further down. Every other conversation
of the node leaves the chains of smaller ones at a depth of its own, and what it shares
until there is a fixed amount that a second ROLLUP adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm.common import stored
from kerbstone.operators.relational import assign_keys, sized_broadcast

BLOCK_TURNS = 8
# Blocks of one conversation that a running total is computed over at a time.
STRETCH_BLOCKS = 4096
NODE = ["place_a", "place_b", "depth"]


def _mark(salt: int, nth: Column, digest: Column) -> Column:
    """A number for a turn at a position; those of all turns before a place, XORed, identify it."""
    return F.xxhash64(F.lit(salt), nth.cast("long"), digest)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``nth`` from 0, and a digest and the length of each turn.

    All turns are ordered and numbered together, so a very long conversation is spread
    over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))
    rows = assign_keys(turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars")),
        ["conv_id", "turn", "digest"], -1, "at", kind="long")
    first = rows.groupBy("conv_id").agg(F.min("at").alias("first"))
    return rows.join(sized_broadcast(first), "conv_id").select(
        "conv_id", (F.col("at") - F.col("first")).alias("nth"), "digest", "chars")


def in_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK_TURNS`` turns, each with the place and the characters before it."""
    block = F.floor(F.col("nth") / BLOCK_TURNS).alias("block")
    blocks = turns.groupBy("conv_id", block).agg(
        F.sort_array(F.collect_list(F.struct("nth", "digest", "chars"))).alias("turns"),
        *[F.bit_xor(_mark(i, F.col("nth"), F.col("digest"))).alias(f"own_{n}") for i, n in enumerate("ab")],
        F.sum("chars").alias("own_chars"))
    blocks = blocks.withColumn("stretch", F.floor(F.col("block") / STRETCH_BLOCKS))

    def before(rows: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        totals = {f"{name}_a": F.bit_xor("own_a"), f"{name}_b": F.bit_xor("own_b"),
                  f"{name}_chars": F.sum("own_chars")}
        return rows.withColumns({k: F.coalesce(v.over(w), F.lit(0)) for k, v in totals.items()})

    stretches = blocks.groupBy("conv_id", "stretch").agg(
        F.bit_xor("own_a").alias("own_a"), F.bit_xor("own_b").alias("own_b"),
        F.sum("own_chars").alias("own_chars"))
    far = before(stretches, ["conv_id"], "stretch", "far").where("stretch > 0").drop(
        "own_a", "own_b", "own_chars")
    placed = before(blocks, ["conv_id", "stretch"], "block", "near").join(
        sized_broadcast(far), ["conv_id", "stretch"], "left")

    def both(name: str) -> Column:
        return F.coalesce(F.col(f"far_{name}"), F.lit(0))

    silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(
        blocks.where("block = 0"), "conv_id", "left_anti")
    return placed.select(
        "conv_id", "block", "turns", "own_a", "own_b", "own_chars",
        F.col("near_a").bitwiseXOR(both("a")).alias("before_a"),
        F.col("near_b").bitwiseXOR(both("b")).alias("before_b"),
        (F.col("near_chars") + both("chars")).alias("before_chars")).unionByName(silent.selectExpr(
            "conv_id", "0L AS block", "CAST(array() AS array<struct<nth:long,digest:binary,chars:long>>) AS turns",
            *[f"0L AS {when}_{n}" for when in ("own", "before") for n in ("a", "b", "chars")]))


def rolled_up(blocks: DataFrame, totals: str) -> DataFrame:
    """Aggregate ``totals`` over the conversations of each node.

    Adds the node's key, that of its parent, the characters before its last turn and in it.
    """
    slots = [f"t{i}" for i in range(BLOCK_TURNS)]
    wide = blocks.withColumns({s: F.get("turns", F.lit(i)) for i, s in enumerate(slots)})
    rows = wide.sparkSession.sql(f"""
        SELECT block, before_a, before_b, before_chars, {", ".join(slots)},
               {BLOCK_TURNS} - bit_count(grouping_id()) AS level, {totals}
        FROM {{wide}}
        GROUP BY block, before_a, before_b, before_chars, ROLLUP ({", ".join(slots)})""", wide=wide)
    level, path = F.col("level"), F.array(*slots)
    last = F.get(path, level - 1)
    # Beyond a conversation's end, and above a block's first turn, there is no further node.
    rows = rows.where(F.when(level == 0, F.col("block") == 0).otherwise(last.isNotNull()))

    def place(salt: int, name: str, levels: Column) -> Column:
        value = F.col(f"before_{name}")
        for i, slot in enumerate(slots):
            value = value.bitwiseXOR(F.when(i < levels, _mark(salt, F.col(f"{slot}.nth"), F.col(
                f"{slot}.digest"))).otherwise(0))
        return value

    earlier = sum((F.when(i < level - 1, F.col(f"{s}.chars")).otherwise(0)
                   for i, s in enumerate(slots)), F.col("before_chars"))
    own = [c for c in rows.columns if c not in {*slots, "level", "block", "before_a", "before_b", "before_chars"}]
    return rows.select(
        place(0, "a", level).alias("place_a"), place(1, "b", level).alias("place_b"),
        (F.col("block") * BLOCK_TURNS + level).alias("depth"),
        place(0, "a", level - 1).alias("above_a"), place(1, "b", level - 1).alias("above_b"),
        earlier.alias("chars_above"), *own)


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes of the tree, and the node in which each conversation ends.

    ``turns`` holds ``conv_id, turn, role, text``; turns are ordered by ``turn``, null first,
    and equal numbers by a digest of the content. Null roles and texts are empty, repeated
    rows are turns of their own, and rows without ``conv_id`` belong to no conversation.
    ``conversations`` names conversations that count even without turns.

    A node stands for a sequence of turns that conversations begin with; the root, at depth 0,
    for the empty one. The first table has a row for each, with its key (``NODE``), ``conv_id``,
    the smallest conversation in it, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` below or in it, and ``saved_tokens``: characters of last texts in its subtree,
    counted once for every conversation but the first. The second has ``conv_id`` and ``NODE``.
    Without conversations both are empty.
    """
    blocks = stored(in_blocks(numbered_turns(turns), conversations), "turn-blocks")
    ends = stored(blocks.groupBy("conv_id").agg(
        F.bit_xor("own_a").alias("place_a"), F.bit_xor("own_b").alias("place_b"),
        F.sum(F.size("turns")).alias("depth"), F.sum("own_chars").alias("chars")), "ends")
    named = stored(rolled_up(blocks, "min(conv_id) AS conv_id"), "nodes")

    # Where each conversation leaves the chains named after smaller ones.
    leaves_at = named.groupBy("conv_id").agg(
        F.min(F.struct("depth", "above_a", "above_b", "chars_above")).alias("top")).select("conv_id", "top.*")
    above = named.select(F.col("place_a").alias("above_a"), F.col("place_b").alias("above_b"),
                         (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    chains = stored(leaves_at.join(above, ["above_a", "above_b", "depth"], "left").join(
        ends.select("conv_id", F.col("depth").alias("turns")), "conv_id").select(
        "conv_id", "parent", "turns", F.col("depth").alias("top"), F.col("chars_above").alias("shared")),
        "chains")
    branches = chains.where("parent IS NOT NULL").groupBy(
        F.col("parent").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("branches"))

    tips = chains.join(branches.withColumnRenamed("depth", "turns"), ["conv_id", "turns"], "left").select(
        "conv_id", "shared", F.col("branches").isNull().cast("long").alias("leaf"))
    weighed = ends.select("conv_id", "chars").join(tips, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    summed = rolled_up(blocks.join(weighed, "conv_id"), """
        min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves,
        sum(shared) - min(shared) AS shared""")
    nodes = summed.join(chains.select("conv_id", "parent", "turns", "top"), "conv_id").join(
        branches, ["conv_id", "depth"], "left").select(
        "place_a", "place_b", "conv_id", "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("branches", F.lit(0)) + (F.col("turns") > F.col("depth")).cast("long")).alias("n_children"),
        "n_leaves", (F.col("shared") - (F.col("n_convs") - 1) * F.col("chars_above")).alias("saved_tokens"))
    return nodes, ends.select("conv_id", *NODE)


def with_ends_digest(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``, the digest of the ascending ids, joined by commas, that end in a node.

    Such a digest can only be computed in order. A task streams the ids and holds one batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
                + [pa.array([f[3] for f in found], pa.string())], [*NODE, "ends_sha256"])

        current, digest = None, None
        for batch in batches:
            done = []
            for *node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if node == current:
                    digest.update(b",%d" % conv_id)
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        if current:
            yield rows([(*current, digest.hexdigest())])

    digests = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(
        *NODE, "conv_id").mapInArrow(run, "place_a long, place_b long, depth long, ends_sha256 string")
    return nodes.join(digests, NODE, "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

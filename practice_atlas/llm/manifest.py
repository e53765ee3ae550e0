"""A manifest of a dataset: a hash tree with a proof for every row.

Rows are leaves. In each group (say, a language) they stand in order, and every
``FANOUT`` consecutive nodes are hashed into one, level by level, until one node
is left: the group's root. The groups' roots are hashed into the root of the
dataset in the same way. A row's proof holds the nodes that it needs to get to
the root: who has the root can tell from a row and its proof whether the row is
as it was.

Leaves are cut into aligned blocks. Each block hashes its own subtree. Then blocks
exchange their nodes as in a butterfly: in each round, the ``FANOUT`` blocks whose
numbers differ in one digit only give each other the node that they have reached,
and all of them hash the next one. So every block ends with the root and with all
upper nodes of its proofs, and nothing has to be handed down the tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents
from practice_atlas.session import materialise

FANOUT = 8
#: Levels of a block's own subtree; it has ``FANOUT ** HEIGHT`` leaves.
HEIGHT = 3

#: For each level, the place of the row's own node among its siblings.
_PROOF = "array<struct<place: int, siblings: array<string>>>"
_PROOF_ARROW = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))


def hash_fields(*fields: Column) -> Column:
    """A leaf: the hash of all fields, each with its length, so that no two rows look the same."""
    texts = [field.cast("string") for field in fields]
    marked = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def proof_hash(proof: Column) -> Column:
    """One hash of all siblings of a proof, from leaf to root."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["siblings"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its proof."""

    def up(node: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, F.size(step["siblings"]))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, up)


def _number(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``_at``, the place in its ``_group`` by ``_order`` and ``_leaf``,
    from 0, and ``_size``, the group's number of leaves.

    Leaves are stored before they are range-sorted, as splitters are sampled from
    them in a pass of its own. What stands before each partition follows from one
    row for each partition and group.
    """
    order = ["_group", "_order", "_leaf"]
    leaves = materialise(leaves, "manifest_hashes")
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    rows = materialise(rows.withColumn("_part", F.shiftright("_row", 33)), "manifest_leaves")
    parts = rows.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_group", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("_group")).alias("_size"),
    )
    return rows.join(parts, ["_group", "_part"]).withColumn("_at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _levels(leaves: list[str], height: int, alone: bool, fanout: int) -> list[list[str]]:
    """The nodes of a block by level. A block that is ``alone`` in its group
    ends at a single node, others at the height that all have."""
    levels = [leaves]
    while len(levels) <= height and not (alone and len(levels[-1]) == 1):
        nodes = levels[-1]
        runs = ["".join(nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels


def exchange(blocks: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Take every block to the top of its group.

    ``blocks`` has ``group``, ``block`` (its number from 0), ``blocks`` (how many its
    group has) and ``node``. The result has the group's root as ``node``, and in
    ``proof`` the siblings met on the way.

    The last node of a level may stand for fewer blocks than the others. These
    answer in the place of the missing ones too, so that every block meets it.
    """
    state, span = blocks.withColumn("proof", F.array().cast(_PROOF)), 1
    most = state.agg(F.max("blocks")).first()[0] or 0
    while span < most:
        moving = state.where(F.col("blocks") > span)
        at, low = F.floor(F.col("block") / span), F.col("block") % span
        own = F.col("blocks") - F.floor((F.col("blocks") - 1) / span) * span  # blocks under the level's last node
        short = (at == F.floor((F.col("blocks") - 1) / span)) & (at % fanout > 0)
        places = F.when(short, F.sequence(low, F.lit(span - 1), own)).otherwise(F.array(low))
        sent = moving.select(
            "group", "blocks", F.floor(at / fanout).alias("_run"), (at % fanout).cast("int").alias("_digit"), "node",
            low.alias("_low"), F.struct("block", "proof").alias("_block"), F.explode(places).alias("_place"),
        )
        here = F.when(F.col("_place") == F.col("_low"), F.col("_block"))
        met = sent.groupBy("group", "blocks", "_run", "_place").agg(
            F.sort_array(F.collect_list(F.struct("_digit", "node", here.alias("block")))).alias("_met")
        )
        nodes = F.transform("_met", lambda m: m["node"])
        raised = met.select(
            "group", "blocks", F.sha2(F.array_join(nodes, ""), 256).alias("node"), nodes.alias("_nodes"), F.explode("_met").alias("_own")
        ).where(F.col("_own.block").isNotNull())
        digit = F.col("_own._digit")
        others = F.concat(F.slice("_nodes", F.lit(1), digit), F.slice("_nodes", digit + 2, F.size("_nodes")))
        step = F.array(F.struct(digit.alias("place"), others.alias("siblings")))
        raised = raised.select(
            "group", F.col("_own.block.block").alias("block"), "blocks", "node", F.concat("_own.block.proof", step).cast(_PROOF).alias("proof")
        )
        state = materialise(raised.unionByName(state.where(F.col("blocks") <= span)), "manifest_exchange")
        span *= fanout
    return state


def prove_rows(rows: DataFrame, leaf: Column, group: str, order: str, fanout: int = FANOUT, height: int = HEIGHT) -> DataFrame:
    """``row``, the whole row as it came; its ``leaf``; ``subroot``, the root of its
    group; ``root``, that of the dataset; and its ``proof``.

    Groups stand in the order of their names as text, null first; rows in that of
    ``order``, nulls first, and rows that tie in that of their leaves, so the
    root doesn't depend on how the table is stored. No rows give no rows.
    ``rows`` should be narrow: hash long texts into ``leaf`` and leave them out.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [f.name for f in rows.schema.fields]
    leaves = _number(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), name.alias("_group"), F.col(order).alias("_order"), leaf.alias("_leaf")))
    size = fanout**height
    leaves = leaves.drop("_order").withColumn("_block", F.floor(F.col("_at") / size))

    def root(key: tuple, block: pa.Table) -> pa.Table:
        nodes = block.sort_by("_at").column("_leaf").to_pylist()
        total = block.column("_size")[0].as_py()
        top = _levels(nodes, height, total <= size, fanout)[-1][0]
        return pa.table({"group": [key[0].as_py()], "block": [key[1].as_py()], "blocks": [-(-total // size)], "node": [top]})

    narrow = leaves.select("_group", "_block", "_at", "_size", "_leaf")
    blocks = narrow.groupBy("_group", "_block").applyInArrow(root, "group string, block long, blocks long, node string")
    tops = exchange(materialise(blocks, "manifest_blocks"), fanout)

    # One row for each group: its root is a leaf of the upper tree.
    groups = tops.where("block = 0").select(F.col("group").alias("name"), "node")
    places = groups.withColumn("block", (F.row_number().over(Window.orderBy("name")) - 1).cast("long"))
    places = materialise(places.withColumn("group", F.lit("")).withColumn("blocks", F.lit(groups.count())), "manifest_groups")
    roots = exchange(places.select("group", "block", "blocks", "node"), fanout)
    above = places.select("block", F.col("name").alias("_group"), F.col("node").alias("subroot")).join(
        roots.select("block", F.col("node").alias("root"), F.col("proof").alias("_last")), "block"
    )
    upper = tops.select(F.col("group").alias("_group"), F.col("block").alias("_block"), "proof").join(above.drop("block"), "_group")
    upper = materialise(upper.withColumn("_upper", F.concat("proof", "_last")).drop("proof", "_last"), "manifest_upper")

    def prove(block: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        levels = _levels(block.column("_leaf").to_pylist(), height, block.column("_size")[0].as_py() <= size, fanout)[:-1]
        proofs = []
        for i in range(block.num_rows):
            proof = []
            for nodes in levels:
                i, place = divmod(i, fanout)
                run = nodes[i * fanout : (i + 1) * fanout]
                proof.append({"place": place, "siblings": run[:place] + run[place + 1 :]})
            proofs.append(proof)
        kept = block.select(["row", "_group", "_block", "_leaf"])
        return kept.append_column("_lower", pa.array(proofs, _PROOF_ARROW))

    schema = leaves.select("row", "_group", "_block", "_leaf", F.array().cast(_PROOF).alias("_lower")).schema
    proven = leaves.groupBy("_group", "_block").applyInArrow(prove, schema)
    return proven.join(upper, ["_group", "_block"]).select(
        "row", F.col("_leaf").alias("leaf"), "subroot", "root", F.concat("_lower", "_upper").alias("proof")
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the stored documents, put to the test: in a third of the
    documents the text's case is changed, and each document is checked by its proof."""
    docs = documents(spark, folder)
    text = F.col("text")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(text)
    leaf = lambda words: hash_fields(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), words)
    hashed = docs.select("doc_id", "lang", leaf(text).alias("as_stored"), leaf(changed).alias("as_found"))
    proven = prove_rows(hashed, F.col("as_stored"), "lang", "doc_id")
    found = proven.withColumn("folded_root", fold(F.col("row.as_found"), F.col("proof")))
    return found.select(
        "row.doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

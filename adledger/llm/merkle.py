"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each row is a leaf. A source's leaves, in order of their ids, form a tree whose
nodes have up to 16 children; the sources' subroots, in order of their names, form
the tree of the root. A leaf's coordinate is its rank among the ids of its source.
It comes from bitmaps of ids instead of a sort: per source, 64 ids make one word,
words without ids aren't kept, and directories hold how many rows lie before each
word. Nodes then meet in blocks of 256 coordinates, where each takes the slot that
its coordinate names; a block gives one node of two levels up.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.running import running_total
from adledger.llm.staging import Staging

WIDTH_BITS = 4  # 16 children
LEVELS = 2  # tree levels within one block
BLOCK_BITS = WIDTH_BITS * LEVELS
WORD_BITS = 6  # ids of a bitmap word
DIRECTORY_BITS = 15  # entries that one directory adds up
DIRECTORIES = 4  # enough for any 64-bit id
NO_ID = -(1 << (63 - WORD_BITS)) - 1  # the word of null ids, before all others
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over all fields, each with its length, so that no two rows read alike."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)).cast("binary"), 256)


def id_words(rows: DataFrame) -> DataFrame:
    """Per tree and word of 64 ids: a bitmap, its rows, the rows before it and those of the whole tree."""
    words = rows.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count(F.lit(1)).alias("n"))
    levels = [words.withColumn("up_0", F.col("word"))]
    for k in range(1, DIRECTORIES):
        levels.append(levels[-1].groupBy("tree", F.shiftright(f"up_{k - 1}", DIRECTORY_BITS).alias(f"up_{k}")).agg(F.sum("n").alias("n")))
    # The topmost directory holds all of a tree, and each one below adds up its own part.
    whole = levels[-1].groupBy("tree").agg(F.sum("n").alias("total"))
    above = None
    for k in reversed(range(DIRECTORIES)):
        part = F.lit(0) if above is None else F.shiftright(f"up_{k}", DIRECTORY_BITS)
        earlier = Window.partitionBy("tree", part).orderBy(f"up_{k}").rowsBetween(Window.unboundedPreceding, -1)
        level = levels[k].withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        if above is None:
            level = level.join(whole, "tree").withColumn("before", F.col("inside"))
        else:
            level = level.withColumn(f"up_{k + 1}", part).join(above, ["tree", f"up_{k + 1}"]).withColumn("before", F.col("above") + F.col("inside"))
        above = level.select("tree", f"up_{k}", F.col("before").alias("above"), "total")
    return level.select("tree", "word", "bits", "n", "before", "total")


def ranked(rows: DataFrame, staging: Staging) -> DataFrame:
    """Add each row's ``rank`` in its tree, from 0, and the tree's ``total`` rows.

    Rows of one id are ordered by their digest. Equal rows can stand for each
    other, so they are counted and then written out again.
    """
    words = staging.keep(id_words(rows), "words")
    single = F.col("n") == F.bit_count("bits")
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    placed = rows.join(words, ["tree", "word"])
    columns = ["tree", "id", "digest", "changed"]
    out = placed.where(single).select(*columns, (F.col("before") + lower).alias("rank"), "total")
    if words.where(~single).isEmpty():
        return out
    kinds = placed.where(~single).groupBy(*columns, "word", "bit", "before", "total").agg(F.count(F.lit(1)).alias("copies"))
    place = F.shiftleft(F.conv(F.substring("digest", 1, 15), 16, 10).cast("long"), 2)
    kinds = staging.keep(kinds.withColumn("place", place), "repeated")
    earlier = Window.partitionBy("tree", "word").orderBy("bit").rowsBetween(Window.unboundedPreceding, -1)
    ids = kinds.groupBy("tree", "word", "bit").agg(F.sum("copies").alias("copies"))
    ids = ids.select("tree", "word", "bit", F.coalesce(F.sum("copies").over(earlier), F.lit(0)).alias("lower"))
    kinds = running_total(kinds, ["tree", "word", "bit"], "place", ["digest"], "copies", kinds.count(), "inside").join(ids, ["tree", "word", "bit"])
    first = F.col("before") + F.col("lower") + F.col("inside")
    return out.unionByName(kinds.select(*columns, F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("rank"), "total"))


def block_levels(table: pa.Table) -> list[list[str]]:
    """The digests of a block by slot, and those of the levels above them within the block."""
    total = table["total"][0].as_py()
    level = [""] * len(table)
    for rank, digest in zip(table["rank"].to_pylist(), table["digest"].to_pylist()):
        level[rank & ((1 << BLOCK_BITS) - 1)] = digest
    levels = [level]
    while len(levels) <= LEVELS and total > 1:
        level = [sha256("".join(level[k : k + 16]).encode()).hexdigest() for k in range(0, len(level), 16)]
        levels.append(level)
        total = -(-total >> WIDTH_BITS)
    return levels


def _block_node(table: pa.Table) -> pa.Table:
    total = table["total"][0].as_py()
    node = {"tree": table["tree"][0].as_py(), "rank": table["rank"][0].as_py() >> BLOCK_BITS, "digest": block_levels(table)[-1][0], "total": -(-total >> BLOCK_BITS)}
    return pa.Table.from_pylist([node], NODE)


NODE = pa.schema([("tree", pa.string()), ("rank", pa.int64()), ("digest", pa.string()), ("total", pa.int64())])
NODE_COLUMNS = "tree string, rank long, digest string, total long"


def _block() -> Column:
    return F.shiftright("rank", BLOCK_BITS).alias("block")


def climbed(nodes: DataFrame, staging: Staging) -> list[DataFrame]:
    """The nodes of every second level, up to one node for each tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        up = levels[-1].select("tree", "rank", "digest", "total", _block()).groupBy("tree", "block").applyInArrow(_block_node, NODE_COLUMNS)
        levels.append(staging.keep(up, f"level-{len(levels)}"))
    return levels


def _siblings(levels: list[list[str]], slot: int) -> list[str]:
    """What stands left and right of a node in its run, level by level."""
    beside = []
    for level in levels[:-1]:
        run, at = slot & ~15, slot & 15
        beside += ["".join(level[run : run + at]), "".join(level[run + at + 1 : run + 16])]
        slot >>= WIDTH_BITS
    return beside


def _paths(nodes: pa.Table, parents: pa.Table) -> pa.Table:
    above, levels = parents["path"][0].as_py(), block_levels(nodes)
    paths = [_siblings(levels, rank & ((1 << BLOCK_BITS) - 1)) + above for rank in nodes["rank"].to_pylist()]
    same = lambda name: pa.array([parents[name][0].as_py()] * len(nodes), pa.string())
    return pa.table({"tree": nodes["tree"], "rank": nodes["rank"], "path": pa.array(paths, pa.list_(pa.string())), "subroot": same("subroot"), "root": same("root")})


def _proofs(leaves: pa.Table, parents: pa.Table) -> pa.Table:
    found, proofs, folded = _paths(leaves, parents), [], []
    for path, leaf, changed in zip(found["path"].to_pylist(), leaves["digest"].to_pylist(), leaves["changed"].to_pylist()):
        proofs.append(sha256("".join(path).encode()).hexdigest())
        node = changed or leaf
        for left, right in zip(path[::2], path[1::2]):
            node = sha256(f"{left}{node}{right}".encode()).hexdigest()
        folded.append(node)
    columns = {"id": leaves["id"], "leaf": leaves["digest"], "subroot": found["subroot"], "root": found["root"]}
    return pa.table(columns | {"proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


PATH_COLUMNS = "tree string, rank long, path array<string>, subroot string, root string"


def _descended(levels: list[DataFrame], top: DataFrame, last, columns: str) -> DataFrame:
    """Hand the paths of the topmost nodes down, block by block; ``last`` makes the rows of the lowest level."""
    for k in reversed(range(len(levels))):
        parents = top.withColumn("block", F.col("rank")).groupBy("tree", "block")
        step, made = (_paths, PATH_COLUMNS) if k else (last, columns)
        top = levels[k].withColumn("block", _block()).groupBy("tree", "block").cogroup(parents).applyInArrow(step, made)
    return top


def numbered(sources: DataFrame, staging: Staging) -> DataFrame:
    """Add ``rank``, the place of each tree in the order of their names; parts of the order are numbered apart."""
    sources = staging.keep(sources.repartitionByRange("tree").withColumn("part", F.spark_partition_id()), "sources")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sources.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), total.alias("total"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy("tree")) - 1
    return sources.withColumn("inside", inside).join(parts, "part").select("tree", "digest", (F.col("before") + F.col("inside")).alias("rank"), "total")


def manifest(docs: DataFrame, tampered: Column, changes: dict[str, Column]) -> DataFrame:
    """Proofs of all rows, and whether each still holds after ``changes`` to the ``tampered`` rows.

    ``docs`` has the columns in FIELDS; others are ignored. Returns doc_id, leaf,
    subroot, root and proof_sha256 (a digest of the siblings from the leaf to the
    root) of the rows as they are, folded_root as the changed rows give it, and
    verified. Null ids come first in their source, and null sources before all
    others; rows that share an id are ordered by their digest, and each repeated
    row is a leaf of its own. An empty table has no rows and no root.
    """
    staging = Staging(docs.sparkSession, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    word = F.coalesce(F.shiftright(F.col("doc_id").cast("long"), WORD_BITS), F.lit(NO_ID))
    bit = F.coalesce(F.col("doc_id").cast("long").bitwiseAND(F.lit((1 << WORD_BITS) - 1)), F.lit(0)).cast("int")
    changed = F.when(tampered, leaf_digest(**changes))
    rows = docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), word.alias("word"), bit.alias("bit"), leaf_digest().alias("digest"), changed.alias("changed"))
    leaves = staging.keep(ranked(staging.keep(rows, "rows"), staging), "leaves")
    levels = climbed(leaves, staging)
    subroots = levels[-1].select("tree", "digest")
    sources = staging.keep(numbered(subroots, staging), "subroots")
    nodes = sources.select(F.lit("").alias("tree"), "rank", "digest", "total")
    upper = climbed(nodes, staging)
    root = upper[-1].select("tree", "rank", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    paths = _descended(upper[:-1], root, _paths, PATH_COLUMNS)
    tops = sources.join(paths.drop("tree"), "rank").select("tree", F.lit(0).cast("long").alias("rank"), "path", F.col("digest").alias("subroot"), "root")
    tops = staging.keep(tops, "tops")
    # Trees of one leaf have no level above it, and still pass through a block.
    found = _descended(levels[:-1] or levels, tops, _proofs, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def tamper_check(docs: DataFrame) -> DataFrame:
    """The manifest, and which rows it still proves after a fifth of all texts lost their capitals."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return manifest(docs, fifth, {"text": F.translate("text", UPPER, LOWER)})

"""Mixing the sources of a corpus to target weights.

Each source is dealt into blocks by a hash of its documents, several for every
output shard.  A splitting tree divides the number of blocks of each source
among the shards: at every node a source's number is split in proportion to the
shards on either side, so every shard gets its share of every source to within
a block or two.  A source's blocks are then dealt to the shards in a permuted
order by these numbers, and documents are shuffled within their shard alone.
As documents fall into blocks at random, the words of a source vary from shard
to shard as they would if all documents were shuffled together.  All steps are
DataFrame operations, and equal inputs give equal mixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

#: Blocks of a source for each shard, at least.
SHARD_BLOCKS = 32


def word_count(text: str = "text") -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, most: float) -> DataFrame:
    """How many words the mix takes of each source (source, source_size).

    The sources in order of name, null last, have the given weights, repeated
    as often as needed, and share ``volume`` times the words of all.  A source
    stops at ``most`` times its own words; what it leaves is shared again by
    weight among the others.

    Sources are filled in order of words by weight: with level t, a source
    gets min(most * size, t * weight), and t follows from running totals."""
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("rank") % len(weights)).cast("int")]
    limit = F.col("source_size") * float(most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    everything = Window.partitionBy(F.lit(1))
    filled = (
        ranked.withColumns({"weight": weight, "limit": limit})
        .withColumn("total", F.sum("source_size").over(everything) * float(volume))
        .withColumn("before", F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("before")) / F.col("weights"))
        .withColumn("stops", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("final", F.min(F.when(~F.col("stops"), F.struct(F.col("limit") / F.col("weight"), "rank", "level"))).over(everything))
    )
    return filled.select(
        "source", "source_size",
        F.when(F.col("stops") | F.col("final").isNull(), F.col("limit")).otherwise(F.col("final.level") * F.col("weight")).alias("target"),
    )


def shard_quotas(counts: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """How many blocks of each source every shard gets (source, shard, quota),
    from the sources' numbers of blocks (source, quota).

    A node of the splitting tree holds a number of shards and a quota of each
    source.  Its sources are laid end to end in a permuted order, and the left
    half takes its part of every stretch; what does not divide goes over to the
    next source, so that the halves' totals are exact too."""
    quotas = counts.withColumns({"shard": F.lit(0), "width": F.lit(n_shards)})
    for depth in range((n_shards - 1).bit_length()):
        node = Window.partitionBy("shard", "width").orderBy(F.xxhash64(F.lit(seed), F.lit(depth), "source"), "source")
        quotas = (
            quotas.withColumns({"end": F.sum("quota").over(node), "half": F.expr("cast(width div 2 as int)")})
            .withColumn("left", F.expr("end * half div width - (end - quota) * half div width"))
            .selectExpr(
                "source",
                """inline(array(
                    named_struct('quota', left, 'shard', shard, 'width', half),
                    named_struct('quota', quota - left, 'shard', shard + half, 'width', width - half)))""",
            )
            .where("quota > 0")
        )
    return quotas.select("source", "shard", "quota")


def deal_blocks(blocks: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """``blocks`` (source, block, copy) with the ``shard`` each goes to: a
    source's blocks in a permuted order fill its quotas one after another."""
    quotas = shard_quotas(blocks.groupBy("source").agg(F.count("*").alias("quota")), n_shards, seed)
    filled = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    places = quotas.withColumn("end", filled).select(
        F.col("source").alias("of"), "shard", F.explode(F.expr("sequence(end - quota + 1, end)")).alias("place")
    )
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block", "copy"), "block", "copy")
    return (
        blocks.withColumn("drawn", F.row_number().over(permuted).cast("long"))
        .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("drawn") == F.col("place")))
        .select("source", "block", "copy", "shard")
    )


def mixing_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    volume: float = 1.5,
    most: int = 2,
    n_shards: int = 16,
    block_docs: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """What the mix takes of every document (see ``targets`` for the weights).

    Returns doc_id, size and source_size (words), target (of its source),
    copies (how often the document is taken, at most ``most``) and ``shards``
    (one for each copy).  A source's words taken differ from its target by
    half a document at most.  A null source is a source of its own.  Repeated
    rows are planned one by one; columns besides doc_id, text and source are
    not read.  Blocks hold about ``block_docs`` documents, or fewer where a
    source would have less than SHARD_BLOCKS blocks for each shard."""
    sizes = saved(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    totals = saved(
        sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.ceil(F.count("*") / block_docs), F.lit(SHARD_BLOCKS * n_shards)).cast("int").alias("n_blocks"),
        ),
        "sources",
    )
    planned = saved(
        targets(totals.select("source", "source_size"), weights, volume, most)
        .withColumnRenamed("source", "of")
        .join(totals.select(F.col("source").alias("name"), "n_blocks"), F.col("of").eqNullSafe(F.col("name")))
        .drop("name"),
        "targets",
    )
    permuted = F.xxhash64(F.lit(seed), "doc_id")
    placed = sizes.join(planned, F.col("source").eqNullSafe(F.col("of"))).withColumns({
        "order": permuted,
        "block": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("n_blocks")),
        "whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    }).drop("of", "n_blocks")
    in_source = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 2), "block"), "block")
    blocks = saved(
        placed.groupBy("source", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_source) - F.col("words"))
        .select(F.col("source").alias("of"), F.col("block").alias("number"), "before"),
        "blocks",
    )
    in_block = Window.partitionBy("source", "block").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.col("before") + F.coalesce(F.sum("size").over(in_block), F.lit(0))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    taken = saved(
        placed.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
        .withColumn("copies", (F.col("whole") + (passed + F.col("size") / 2 < rest).cast("int")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "block", "copies"),
        "taken",
    )
    used = saved(taken.groupBy("source", "block").agg(F.max("copies").alias("copies")).where("copies > 0"), "used")
    dealt = deal_blocks(
        used.select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")), n_shards, seed
    )
    shards = saved(
        dealt.groupBy(F.col("source").alias("of"), F.col("block").alias("number"))
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda x: x.shard).alias("shards")),
        "shards",
    )
    return taken.join(
        shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")), "left"
    ).select(
        "doc_id", "size", "source_size", "target", "copies",
        F.when(F.col("copies") > 0, F.slice("shards", F.lit(1), F.col("copies"))).otherwise(F.array().cast("array<int>")).alias("shards"),
    )


def mixed(docs: DataFrame, n_shards: int = 16, seed: int = 42, **options) -> DataFrame:
    """The documents that the mix takes, a row for each copy, in shuffled
    order within their ``shard`` (added; a column of that name is replaced).

    Takes the options of ``mixing_plan``.  Rows that repeat a doc_id are taken
    alike; a document without an id is left out."""
    plan = mixing_plan(docs, n_shards=n_shards, seed=seed, **options)
    taken = plan.where("copies > 0").groupBy("doc_id").agg(F.first("shards").alias("__shards"))
    return (
        docs.drop("shard")
        .join(taken, "doc_id")
        .select(*docs.drop("shard").columns, F.posexplode("__shards").alias("__copy", "shard"))
        .repartition("shard", "doc_id")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "__copy"))
        .drop("__copy")
    )

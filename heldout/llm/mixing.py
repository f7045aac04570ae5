"""Mixing sources to target weights, dealt evenly to output shards.

Each source's documents are permuted and cut into blocks; a very long document
is a block of its own.  A source gives all its blocks as often as its target
holds its size, then blocks up to the rest: very long documents only as they
fit, and of the first other block that does not, the documents that still fit.
Which shard gets how many of a source's blocks comes from a splitting tree: the
block quotas of all sources are halved again and again, each time by a random
draw without replacement (multivariate hypergeometric).  Each shard then takes
its quota of every source's permuted blocks and shuffles the documents.

All choices depend on the seed and the documents only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.session import RunFolder
from heldout.sources.tables import read_table

SEED = 42


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_size`` in words, ``_bytes``, and ``_draw``, a number that permutes the documents."""
    return docs.withColumns({"_size": word_count(F.col("text")), "_bytes": F.octet_length("text").cast("long"), "_draw": F.xxhash64(F.lit(SEED), "doc_id", "text")})


def source_targets(sizes: DataFrame, weights: int = 3, most: int = 3) -> DataFrame:
    """A row per source: its number, ``source_size``, document count and ``target`` in words.

    In order of name (null last), sources weigh 1 to ``weights``, repeating, and
    share the size of all.  No target exceeds ``most`` times its source's size;
    the others share what is over by weight.  With sources in order of the share
    at which they reach their limit, the common share is the largest that any
    source sees when all before it are at their limits.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = F.coalesce(F.sum("limit").over(limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(limit.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("documents"))
            .withColumn("number", F.row_number().over(name))
            .withColumns({"weight": (F.col("number") - 1) % weights + 1, "limit": most * F.col("source_size")})
            .withColumn("share", (F.sum("source_size").over(every) - before) / rest)
            .withColumn("share", F.max("share").over(every))
            .select("source", "number", "source_size", "documents",
                    F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def shard_levels(sizes: DataFrame, shard_bytes: int = 1 << 27) -> int:
    """How often to halve the mix so that a shard holds about ``shard_bytes`` at most: 4 times or more."""
    total = sizes.agg(F.sum("_bytes")).first()[0] or 0
    return max(4, (-(-total // shard_bytes) - 1).bit_length())


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """``shard, number, quota`` for 2^levels shards, from each source's ``quota`` of blocks."""
    nodes = quotas.select(F.lit(0).alias("shard"), "number", "quota")
    for level in range(levels):
        units = nodes.withColumn("unit", F.explode(F.sequence(F.lit(1), F.col("quota").cast("int"))))
        order = F.xxhash64(F.lit(SEED + level), "shard", "number", "unit")
        drawn = F.row_number().over(Window.partitionBy("shard").orderBy(order, "number", "unit"))
        half = F.count("*").over(Window.partitionBy("shard")) / 2
        nodes = (units.select((2 * F.col("shard") + (drawn > half).cast("int")).alias("shard"), "number")
                 .groupBy("shard", "number").agg(F.count("*").alias("quota")))
    return nodes


def fitting(items: Column, room: Column, divide: bool = False) -> Column:
    """Which ``items`` (``key``, ``size``), in order, still fit into ``room``: their keys ``taken`` and the room ``left``.

    With ``divide``, the first item without a negative key that does not fit is ``part``, and none behind it is taken.
    """
    def state(left: Column, taken: Column, part: Column) -> Column:
        return F.struct(left.cast("double").alias("left"), taken.cast("array<long>").alias("taken"), part.cast("long").alias("part"))

    def take(now: Column, item: Column) -> Column:
        return (F.when(now["part"].isNotNull(), now)
                .when(item["size"] <= now["left"], state(now["left"] - item["size"], F.concat(now["taken"], F.array(item["key"])), now["part"]))
                .when(F.lit(divide) & (item["key"] >= 0), state(now["left"], now["taken"], item["key"])).otherwise(now))

    return F.aggregate(items, state(room, F.array(), F.lit(None)), take)


def plan_blocks(sizes: DataFrame, folder: RunFolder, levels: int = 4, block_documents: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The sources and the blocks of a mix; ``sizes`` is a stored table with ``source``, ``_size`` and ``_draw``.

    Both results are stored and small: a row per source, and one per block of
    about ``block_documents``.  ``shards`` has the shard of each whole copy of a
    block.  ``part_shard`` is that of the copy with only the documents whose
    order is in ``some``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = folder.table(source_targets(sizes).withColumns({
        "blocks": F.ceil(F.col("documents") / block_documents), "whole": whole.cast("int"),
        "rest": F.col("target") - whole * F.col("source_size")}), "sources")
    rows = in_blocks(sizes, sources)
    sized = folder.table(rows.groupBy("number", "block", "whole", "rest").agg(F.sum("_size").alias("size")), "sized")
    by_source = (sized.where("rest >= 0.5").groupBy("number", "rest").agg(F.array_sort(F.collect_list(F.struct(
        F.xxhash64(F.lit(SEED), "block").alias("draw"), F.col("block").alias("key"), "size"))).alias("items"))
        .withColumn("fit", fitting(F.col("items"), F.col("rest"), divide=True)))

    # The one block of each source that gives only a part: documents in order as they fit, then the one that fits best.
    # If all other blocks fit, that is the shortest of the very long documents left.
    over = F.filter("items", lambda x: ~F.array_contains("fit.taken", x["key"]))
    shortest = F.array_min(F.transform(over, lambda x: F.struct(x["size"], x["key"].alias("key"))))["key"]
    fits = folder.table(by_source.select("number", "fit.taken", "fit.left", F.coalesce("fit.part", shortest).alias("block")), "fits")
    some = (rows.join(fits.where("left >= 0.5").select("number", "block", "left"), ["number", "block"])
            .groupBy("number", "block", "left", F.col("order").alias("key")).agg(F.sum("_size").alias("size"))
            .groupBy("number", "block", "left").agg(F.array_sort(F.collect_list(F.struct("key", "size"))).alias("items"))
            .withColumn("fit", fitting(F.col("items"), F.col("left"))))
    missing = F.col("fit.left")
    others = F.filter("items", lambda x: ~F.array_contains("fit.taken", x["key"]) & (F.abs(x["size"] - missing) < missing))
    extra = F.array_min(F.transform(others, lambda x: F.struct(F.abs(x["size"] - missing), x["key"].alias("key"))))["key"]
    # Filtered once stored: a filter on the way would search the documents again for each of them.
    parts = folder.table(some.select("number", "block", F.concat("fit.taken", F.array_compact(F.array(extra))).alias("some")), "parts")
    parts = parts.where(F.size("some") > 0).withColumn("part", F.lit(True))
    taken = fits.select("number", F.explode("taken").alias("block"), F.lit(1).alias("more"))
    taken = taken.unionByName(parts.select("number", "block", F.lit(1).alias("more")))
    blocks = folder.table(sized.join(taken, ["number", "block"], "left").select(
        "number", "block", (F.col("whole") + F.coalesce("more", F.lit(0))).alias("copies")), "blocks")

    draws = blocks.where("copies > 0").select("number", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    shuffled = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(SEED), "block", "copy"), "block", "copy")
    quotas = split_quotas(draws.groupBy("number").agg(F.count("*").alias("quota")), levels)
    places = quotas.select("number", "shard", F.explode(F.sequence(F.lit(1), F.col("quota").cast("int"))).alias("unit"))
    places = places.select("number", "shard", F.row_number().over(Window.partitionBy("number").orderBy("shard", "unit")).alias("at"))
    dealt = (draws.withColumn("at", F.row_number().over(shuffled)).join(places, ["number", "at"]).groupBy("number", "block")
             .agg(F.array_sort(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards")))  # 3 copies at most
    return sources, folder.table(dealt.join(parts, ["number", "block"], "left").select(
        "number", "block", F.when(F.col("part"), F.slice("shards", F.lit(1), F.size("shards") - 1)).otherwise(F.col("shards"))
        .alias("shards"), F.when(F.col("part"), F.element_at("shards", -1)).alias("part_shard"), "some"), "dealt")


def in_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with their source's columns, their ``block`` and their ``order`` in it.

    A document longer than a quarter of its source's average block has a block of its own, with a negative number.
    """
    long_ = F.col("_size") * F.col("blocks") * 4 > F.col("source_size")
    return (rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("order", F.xxhash64("_draw"))
            .withColumn("block", F.when(long_, -1 - F.shiftrightunsigned("order", 1)).otherwise(F.pmod("_draw", F.col("blocks")))))


def with_shards(rows: DataFrame, sources: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` with the shard of each copy that the mix takes, in ``_shards``: an empty array for none."""
    part = F.when(F.coalesce(F.array_contains("some", F.col("order")), F.lit(False)), F.array("part_shard")).otherwise(F.array().cast("array<int>"))
    return in_blocks(rows, sources).join(blocks, ["number", "block"], "left").withColumn(
        "_shards", F.coalesce(F.concat("shards", part), F.array().cast("array<int>")))


def mix_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: some rows up to three times, some not at all, dealt to shuffled shards.

    There are 16 shards, or more for a large table, and each is a partition.

    Needs the columns ``doc_id``, ``text`` and ``source`` and keeps all others
    as they are.  Null sources are one source, null texts have size 0 and a
    source of size 0 gives nothing; repeated rows share their fate; an empty
    table stays empty.
    """
    folder = RunFolder(spark, "mixing")
    sizes = folder.table(measured(docs.select("doc_id", "text", "source")).select("source", "_size", "_bytes", "_draw"), "sizes")
    levels = shard_levels(sizes)
    plan = plan_blocks(sizes, folder, levels)
    kept = measured(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")).select("_row", "source", "_size", "_draw")
    copies = with_shards(kept, *plan).select("_row", "order", F.posexplode("_shards").alias("_copy", "_shard"))
    return (copies.repartitionById(2 ** levels, "_shard").sortWithinPartitions("_shard", F.xxhash64("order", "_copy")).select("_row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes: ``doc_id, size, source_size, target, taken, shards``."""
    folder = RunFolder(spark, "mixing")
    docs = read_table(spark, data_dir, "documents")
    sizes = folder.table(measured(docs).select("doc_id", "source", "_size", "_bytes", "_draw"), "sizes")
    return with_shards(sizes, *plan_blocks(sizes, folder, shard_levels(sizes))).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.size("_shards")).alias("taken"),
        F.col("_shards").alias("shards"))

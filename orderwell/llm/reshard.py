"""Even shards from an existing layout, moving as few bytes as possible.

The files a table has now are its old shards; the first of them live on as the
new shards of the same number.  How many bytes go from each old shard to each
new one is a minimum-cost flow: bytes that stay are free, bytes that move cost
one each, and every new shard takes its even share.

The flow is over bytes, but documents move whole.  Those larger than a hundredth
of a shard could upset the balance, so they come first, and there are at most a
hundred for each new shard.  They fill what the flow leaves in place, the largest
first, and only what does not fit there moves.  A second flow then spreads all
others over the room that is left.  So no shard moves more than the least number
of bytes and about one document.

Within an old shard documents lie one after the other in blocks, and the flow
cuts that line into intervals.  A larger shard has more blocks, not larger ones,
as each block is sorted in one task.  A document goes where its first byte lies.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.llm.flows import Network
from orderwell.llm.tables import read_table, stored, text_key
from orderwell.session import work_dir

SHARDS = 24
# Blocks of an old shard at least, and bytes of a block on average at most.
BLOCKS = 16
BLOCK_BYTES = 1 << 24
HEAVY_SHARE = 100
ROW_BYTES = 8


def moves(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old shard to each new one that move the fewest bytes.

    Old shard i stays in place where it goes to new shard i.  Capacities must
    add up to the sizes.
    """
    old, new = len(sizes), len(capacities)
    source, hub, sink = old + new, old + new + 1, old + new + 2
    net = Network(sink + 1)
    stay = {i: net.link(i, old + i, sizes[i]) for i in range(min(old, new))}
    leave = [net.link(i, hub, size, 1) for i, size in enumerate(sizes)]
    enter = [net.link(hub, old + j, capacity) for j, capacity in enumerate(capacities)]
    for i, size in enumerate(sizes):
        net.link(source, i, size)
    for j, capacity in enumerate(capacities):
        net.link(old + j, sink, capacity)
    net.send(source, sink)

    found = {(i, i): net.flow(link) for i, link in stay.items()}
    entering = [[j, net.flow(link)] for j, link in enumerate(enter) if net.flow(link)]
    for i, link in enumerate(leave):
        left = net.flow(link)
        while left:
            amount = min(left, entering[-1][1])
            found[i, entering[-1][0]] = found.get((i, entering[-1][0]), 0) + amount
            left -= amount
            entering[-1][1] -= amount
            if not entering[-1][1]:
                entering.pop()
    return {pair: amount for pair, amount in found.items() if amount}


def even_capacities(loads: list[int], total: int) -> list[int]:
    """Share ``total`` more bytes so that the fullest shard is as small as can be."""
    order = sorted(range(len(loads)), key=loads.__getitem__)
    count, filled = 0, 0
    while count < len(order) and loads[order[count]] * count - filled <= total:
        filled += loads[order[count]]
        count += 1
    level, rest = divmod(total + filled, count)
    capacities = [0] * len(loads)
    for place, j in enumerate(order[:count]):
        capacities[j] = level + (place < rest) - loads[j]
    return capacities


def place_large(documents: list[tuple[int, int]], sizes: list[int], shards: int) -> list[int]:
    """The new shard of each large document, given as (old shard, size), the largest first.

    ``sizes`` are the bytes of the old shards, these documents included.
    """
    flows = moves(sizes, even_capacities([0] * shards, sum(sizes)))
    staying = [flows.get((i, i), 0) for i in range(shards)]
    small = [*sizes, *[0] * shards]
    for old, size in documents:
        small[old] -= size
    loads, found = [0] * shards, []
    for old, size in documents:
        stays = old < shards and loads[old] + size <= staying[old]
        found.append(old if stays else None)
        if stays:
            loads[old] += size
    # Smaller documents that can stay keep their room.
    loads = [load + min(small[i], staying[i] - load) for i, load in enumerate(loads)]
    emptiest = [(load, i) for i, load in enumerate(loads)]
    heapify(emptiest)
    for nth, (old, size) in enumerate(documents):
        if found[nth] is None:
            load, found[nth] = emptiest[0]
            heapreplace(emptiest, (load + size, found[nth]))
    return found


def _lined_up(rows: DataFrame, heavy: int) -> DataFrame:
    """Number the rows of each block and add how many lighter bytes lie before them in it."""
    line = Window.partitionBy("old", "block").orderBy(F.desc("size"), "doc_id", "text_key")
    light = F.when(F.col("size") <= heavy, F.col("size")).otherwise(0)
    before = F.sum(light).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - light
    return rows.withColumn("nth", F.row_number().over(line)).withColumn("before", before)


def _size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def reshard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rewrite ``docs``, a table read from files, as ``shards`` shards of near equal bytes.

    A document's size is that of its text in UTF-8 and ``ROW_BYTES``.  Returns the
    rows of the new shards: doc_id, text, size, shard and slot (its place in the
    shard, without gaps).  Old files that become a new shard as they are are not
    written again; all others are, under the shared folder.

    A null text has no bytes.  Rows that repeat, or have no doc_id, are placed
    each on their own.  An empty table gives no rows.  Further columns are left
    out.  The number of files, not of rows, bounds what the driver solves.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.input_file_name().alias("old"), "doc_id", "text", text_key().alias("text_key"), _size(F.col("text")).alias("size")
    )
    narrow = stored(rows.drop("text"), "sizes")
    files = sorted((r["old"], r["bytes"]) for r in narrow.groupBy("old").agg(F.sum("size").alias("bytes")).collect())
    names, sizes = [name for name, _ in files], [size for _, size in files]
    number, total = {name: i for i, name in enumerate(names)}, sum(sizes)
    split = sized_broadcast(
        spark.createDataFrame([(name, max(BLOCKS, -(-size // BLOCK_BYTES))) for name, size in files], "old string, blocks long"), len(files)
    )

    def in_blocks(rows: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id", "text_key"), "blocks").cast("int")
        return rows.join(split, "old").withColumn("block", block).drop("blocks")

    narrow = in_blocks(narrow)
    heavy = total // shards // HEAVY_SHARE
    lined = _lined_up(narrow, heavy)

    # At most shards * HEAVY_SHARE rows.
    large = lined.filter(F.col("size") > heavy).orderBy(F.desc("size"), "old", "block", "nth").collect()
    homes = place_large([(number[r["old"]], r["size"]) for r in large], sizes, shards)
    single = F.broadcast(
        spark.createDataFrame([(r["old"], r["block"], r["nth"], home) for r, home in zip(large, homes, strict=True)], "old string, block int, nth int, alone int")
    )
    loads = [0] * shards
    for r, home in zip(large, homes, strict=True):
        loads[home] += r["size"]
        sizes[number[r["old"]]] -= r["size"]

    # Intervals of each file's line; a file has one more than it has cuts.
    intervals, at = [], [0] * len(names)
    for (old, new), amount in sorted(moves(sizes, even_capacities(loads, sum(sizes))).items()):
        intervals.append((names[old], at[old], at[old] + amount, new))
        at[old] += amount
    cut = sized_broadcast(spark.createDataFrame(intervals, "old string, first long, end long, to int"), len(intervals))

    # Where each block begins in its file's line.
    light = F.sum(F.when(F.col("size") <= heavy, F.col("size")).otherwise(0))
    above = Window.partitionBy("old").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(narrow.groupBy("old", "block").agg(light.alias("light")), "blocks")
    blocks = sized_broadcast(blocks.select("old", "block", F.coalesce(F.sum("light").over(above), F.lit(0)).alias("begins")), blocks.count())

    def placed(lined: DataFrame) -> DataFrame:
        found = lined.join(single, ["old", "block", "nth"], "left").join(blocks, ["old", "block"])
        place = found["begins"] + found["before"]
        inside = (found["old"] == cut["old"]) & found["alone"].isNull() & (place >= cut["first"]) & (place < cut["end"])
        return found.join(cut, inside, "left").select(
            *[found[c] for c in lined.columns], F.coalesce("alone", "to").alias("shard")
        )

    part = ["shard", "old", "block"]
    counts = stored(placed(lined).groupBy(*part).agg(F.count(F.lit(1)).alias("n")), "counts")
    earlier = Window.partitionBy("shard").orderBy("old", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized_broadcast(counts.select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")), counts.count())
    within = F.row_number().over(Window.partitionBy("old", "block", "shard").orderBy("nth")) - 1
    result = placed(_lined_up(in_blocks(rows), heavy)).withColumn("within", within).join(offsets, part)
    result = result.select("old", "doc_id", "text", "size", "shard", (F.col("offset") + F.col("within")).alias("slot"))

    spread = counts.groupBy("shard").agg(F.collect_set("old").alias("olds")).collect()
    homes = counts.groupBy("old").agg(F.count_distinct("shard").alias("n")).filter("n = 1").collect()
    whole = {r["old"] for r in homes}
    untouched = [r["olds"][0] for r in spread if len(r["olds"]) == 1 and r["olds"][0] in whole]
    path = f"{work_dir(spark, 'shards')}/shards"
    result.filter(~F.col("old").isin(untouched)).drop("old").write.partitionBy("shard").parquet(path)
    columns = ["doc_id", "text", "size", "shard", "slot"]
    written = spark.read.schema(result.select(*columns).schema).parquet(path).select(*columns)
    return written.union(result.filter(F.col("old").isin(untouched)).select(*columns)) if untouched else written


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored documents as even shards and list what lies where."""
    return reshard(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

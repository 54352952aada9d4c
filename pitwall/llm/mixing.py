"""Mixing sources to target weights.

Every source gets a target number of words from its weight. Its documents are packed
end to end, in hash order, into blocks of equal length. The number of blocks of each
source is set for the whole mix, so that small sources meet their targets too. The mix
is dealt out in shards; every shard takes an equal whole number of a source's blocks, and
a multinomial draw decides which shards take the remaining ones. The n-th slot of a source maps through a pseudorandom permutation
of its block numbers, and the blocks are joined by number. All of it is hash based: a
second run gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored

BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
#: No source gives more than this many times its size.
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Running sums over a source are made per slice of this many, then over slices.
SLICES = 4096
#: Steps after which a permutation's walk has surely come back, but for a chance of 2^-64.
WALK_STEPS = 64


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source_key, source_size, target) from one row (source_key, source, source_size)
    per source.

    The sources, by code point with null last, weigh 1, 2, 3, 1, ... and share the
    words of all by weight. A target stops at three times the source's size, and the
    others share what is left. Filling sources in the order in which they stop, the
    words per unit of weight rise until the first that doesn't stop; that is the level
    for all.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          (F.row_number().over(in_order) - 1) % len(WEIGHTS) + 1)
    limit = MAX_REPEATS * F.col("source_size")
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level).withColumn("level", F.max("level").over(whole))
            .select("source_key", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))
                    .alias("target")))


def with_start(rows: DataFrame, slice_of: Column, order: list[str], value: str) -> DataFrame:
    """Add ``start``, the sum of ``value`` over the earlier rows of the same source_key.
    Rows come in order of their slice, then of ``order``."""
    rows = rows.withColumn("slice", slice_of)
    by_slice = Window.partitionBy("source_key").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = (rows.groupBy("source_key", "slice").agg(F.sum(value).alias("sum"))
              .select("source_key", "slice",
                      F.coalesce(F.sum("sum").over(by_slice), F.lit(0)).alias("slice_start")))
    within = (Window.partitionBy("source_key", "slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(slices, ["source_key", "slice"])
            .withColumn("start", F.col("slice_start") + F.col("within"))
            .drop("slice", "slice_start", "within"))


def pack(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per different (doc_id, source, size), with its number of copies and the
    place of its words in the source (start, words)."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = (docs.select("doc_id", "source", size.cast("long").alias("size"))
            .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("words", F.col("size") * F.col("copies"))
            .withColumn("mixed", F.xxhash64("doc_id", "size", F.lit(seed))))
    packed = with_start(rows, F.pmod("mixed", F.lit(SLICES)), ["mixed", "doc_id", "size"], "words")
    return stored(packed.drop("mixed"), "mix-packed")


def permuted(number: Column, count: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to count - 1, chosen by the key, sends a number.

    A Feistel network of hashes permutes the cells of a table with about as many rows as columns
    and at most one row more than the count needs. Where it leads beyond the count, which is
    rare, it is applied again until it comes back.
    """
    width = F.ceil(F.sqrt(count.cast("double")))
    height = F.ceil(count / width)

    def mixed(x: Column) -> Column:
        row, column = F.floor(x / width), x % width
        column = (column + F.pmod(F.xxhash64(row, key, F.lit(0)), width)) % width
        row = (row + F.pmod(F.xxhash64(column, key, F.lit(1)), height)) % height
        column = (column + F.pmod(F.xxhash64(row, key, F.lit(2)), width)) % width
        return row * width + column

    first = mixed(number)
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), first,
                       lambda x, _: F.when(x < count, x).otherwise(mixed(x)))
    return F.when(first < count, first).otherwise(walk)


def numbered(rows: DataFrame, count: Column, name: str) -> DataFrame:
    """The rows once for each number from 0 to count - 1, in two steps, so that no array grows
    with the count beyond its root."""
    part = F.explode(F.expr(f"sequence(0L, (__count - 1) div {SLICES})"))
    return (rows.withColumn("__count", count.cast("long")).where("__count > 0").withColumn("__part", part)
            .withColumn(name, F.explode(F.expr(
                f"sequence(__part * {SLICES}, least((__part + 1) * {SLICES}, __count) - 1)")))
            .drop("__count", "__part"))


def draw_slots(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as rows (shard, slot, source_key, block): which block of which source
    fills each place. A source fills as many places as its target has blocks of its mean
    length, and one at least."""
    total = targets.agg(F.sum("target")).first()[0] or 0
    shards = max(1, math.ceil(total / block_words / SHARD_BLOCKS))
    blocks = F.ceil(F.col("source_size") / block_words)
    places = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    shares = (targets.where("source_size > 0").withColumn("blocks", blocks)
              .withColumn("places", F.greatest(places, F.lit(1)))
              .withColumn("whole", F.expr(f"places div {shards}"))
              .withColumn("left", F.expr(f"places % {shards}")))
    base = numbered(shares.where("whole > 0"), F.lit(shards), "shard").select(
        "source_key", "shard", F.col("whole").alias("taken"))
    drawn = (numbered(shares, F.col("left"), "draw")
             .select("source_key", F.pmod(F.xxhash64("source_key", "draw", F.lit(seed)), F.lit(shards))
                     .alias("shard"), F.lit(1).cast("long").alias("taken")))
    counts = base.unionByName(drawn).groupBy("source_key", "shard").agg(F.sum("taken").alias("taken"))
    counts = with_start(counts, F.expr(f"shard div {SLICES}"), ["shard"], "taken")
    # Once all blocks of a source are used, they come again in another order.
    order = F.struct("source_key", F.expr("slot div blocks"), F.lit(seed))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (counts.join(shares.select("source_key", "blocks"), "source_key")
            .repartition(tasks, "source_key", "shard")  # few rows, but each becomes many
            .select("source_key", "shard", "blocks",
                    F.explode(F.expr("sequence(start, start + taken - 1)")).alias("slot"))
            .select("shard", "slot", "source_key",
                    permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), order).alias("block")))


def mix_spans(packed: DataFrame, targets: DataFrame, seed: int = 0,
              block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as spans of documents: (shard, slot, source_key, start, first_word,
    n_words), where (source_key, start) names a row of ``packed``."""
    ends = F.col("start") + F.col("words")
    pieces = (packed.where("words > 0").withColumn("end", ends)
              .select("source_key", "start", "end", F.explode(F.expr(
                  f"sequence(start div {block_words}, (end - 1) div {block_words})")).alias("block"))
              .withColumn("from", F.greatest("start", F.col("block") * block_words)))
    # Both sides grow with the number of words, though the tables they are unfolded from are
    # small; without the hint one of them may be sent whole to the driver as a broadcast.
    return draw_slots(targets, seed, block_words).join(pieces.hint("merge"), ["source_key", "block"]).select(
        "shard", "slot", "source_key", "start", (F.col("from") - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - F.col("from")).alias("n_words"))


def mix(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns one row (doc_id, source, size, source_size, target, taken) per document.
    Words are separated by ASCII white space. Null and empty texts have size 0 and
    nothing taken from them; documents without a source form a source of their own.
    Rows that repeat doc_id, source and size share their words evenly. Other columns
    are not read.
    """
    packed = pack(docs, seed)
    sizes = packed.groupBy("source_key", "source").agg(F.sum("words").alias("source_size"))
    targets = stored(source_targets(sizes), "mix-targets")
    taken = (mix_spans(packed, targets, seed, block_words).groupBy("source_key", "start")
             .agg(F.sum("n_words").alias("all_taken")))
    each = F.expr("all_taken div copies + if(copy < all_taken % copies, 1, 0)")
    return (packed.join(taken, ["source_key", "start"], "left").join(targets, "source_key")
            .withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)")))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce(each, F.lit(0))).otherwise(0)
                    .alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns: a share of
    2.3 keeps two rows, or three with probability 0.3. Documents without words stay once."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    key = "__mix_row"
    chance = F.pmod(F.xxhash64(key, F.lit(seed + 1)), F.lit(1 << 20)) / (1 << 20)
    times = (mix(docs, seed).groupBy(F.struct("doc_id", "source", "size").alias(key))
             .agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("__share"))
             .select(key, F.coalesce(F.floor(F.col("__share") + chance), F.lit(1)).alias("__times"))
             .where("__times > 0"))
    return (docs.withColumn(key, F.struct("doc_id", "source", size.alias("size")))
            .join(times.hint("merge"), key).withColumn("__times", F.explode(F.expr("sequence(1, __times)")))
            .drop(key, "__times"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes from every document of the documents table."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")

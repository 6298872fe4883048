"""Mix text sources to target weights with a multivariate-hypergeometric splitting tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

BLOCKS = 1024
SHARDS = 16


def share_by_weight(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, size, weight): ``share`` times all sizes, dealt by weight.

    No target exceeds ``most`` times its source's size; what is cut off goes to
    the other sources by weight, until none is above. With sources ordered by
    how soon they fill up, the common level is the largest one that any start
    of the order leaves for the rest.
    """
    limit = most * F.col("size")
    by_level = Window.orderBy(limit / F.col("weight"), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = share * F.sum("size").over(everything)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight")).cast("double")).drop("_level"))


def _draws(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """(source, draws): the blocks each source gives, whole passes first, then a part of one.

    The last part walks the blocks in a random order and takes each that still
    fits; the smallest one left is added if that comes nearer to the target.
    """
    gathered = (blocks.groupBy("source").agg(
        F.sum("words").alias("size"),
        F.sort_array(F.collect_list(F.struct(F.xxhash64("source", "block", F.lit(seed)).alias("place"),
                                             "words", "block"))).alias("blocks"))
        .join(targets.select(F.col("source").alias("_source"), "target"), F.col("source").eqNullSafe(F.col("_source"))))
    return (gathered.withColumn("passes", F.expr("if(size > 0, cast(floor(target / size) as int), 0)"))
            .withColumn("part", F.expr("""aggregate(blocks,
                struct(target - passes * size as gap, cast(array() as array<struct<words: bigint, block: int>>) as taken),
                (a, b) -> if(b.words > 0 and b.words <= a.gap,
                    struct(a.gap - b.words as gap, array_append(a.taken, struct(b.words as words, b.block as block)) as taken), a))"""))
            .withColumn("next", F.expr("""array_min(array_except(
                transform(filter(blocks, b -> b.words > 0), b -> struct(b.words as words, b.block as block)), part.taken))"""))
            .withColumn("taken", F.expr("""if(next.words is not null and next.words < 2 * part.gap,
                array_append(part.taken, next), part.taken)"""))
            .select("source", F.expr(f"""array_sort(concat(
                flatten(transform(if(passes > 0, sequence(1, passes), cast(array() as array<int>)), pass ->
                    transform(blocks, b -> struct(xxhash64(b.place, pass, {seed}) as place, b.block as block, pass as pass)))),
                transform(taken, b -> struct(xxhash64(b.words, b.block, {seed}) as place, b.block as block,
                    passes + 1 as pass))))""").alias("draws")))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source, ends): the place in each source's draws where every shard's own range ends.

    ``quotas`` has (source, draws). All quotas start at the root of a binary
    tree. Each node deals its draws to two halves of equal size by a
    multivariate-hypergeometric sample: one source after the other gives its
    left half as many draws as a random selection without repeats would take.
    Leaves are output shards, so shards are equally large and every source's
    quota is used up exactly. ``shards`` must be a power of two.
    """
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "draws"))).alias("all")).select(
        F.lit(1).cast("long").alias("node"), F.expr("transform(all, q -> cast(q.draws as bigint))").alias("counts"),
        F.expr("transform(all, q -> q.source)").alias("sources"))
    empty = "cast(array() as array<bigint>)"
    for _ in range(shards.bit_length() - 1):
        total = "aggregate(counts, 0L, (s, c) -> s + c)"
        nodes = nodes.withColumn("low", F.expr(f"""aggregate(counts,
            struct({total} as items, {total} div 2 as room, {empty} as low),
            (a, c) -> aggregate(if(c > 0, sequence(1L, c), {empty}),
                struct(a.items as items, a.room as room, 0L as hits),
                (s, i) -> if(pmod(xxhash64({seed}, node, s.items), 1000003) / 1000003D * s.items < s.room,
                    struct(s.items - 1 as items, s.room - 1 as room, s.hits + 1 as hits),
                    struct(s.items - 1 as items, s.room as room, s.hits as hits)),
                s -> struct(s.items as items, s.room as room, array_append(a.low, s.hits) as low)),
            a -> a.low)"""))
        nodes = nodes.select("sources", F.explode(F.expr("""array(
            struct(2 * node as node, low as counts),
            struct(2 * node + 1 as node, zip_with(counts, low, (c, l) -> c - l) as counts))""")).alias("half")).select(
                "half.node", "half.counts", "sources")
    leaves = nodes.select("node", F.explode(F.arrays_zip("sources", "counts")).alias("of")).select(
        "node", F.col("of.sources").alias("source"), F.col("of.counts").alias("draws"))
    ends = leaves.withColumn("end", F.sum("draws").over(Window.partitionBy("source").orderBy("node")))
    return ends.groupBy("source").agg(F.sort_array(F.collect_list("end")).alias("ends"))


def mix_sources(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "size", shards: int = SHARDS, blocks: int = BLOCKS, seed: int = 1) -> DataFrame:
    """Add ``draws`` to every row of ``docs``: one (shard, place) for each time that the mix takes it.

    ``targets`` has (source, target), a target being the size that the source
    shall have in the mix; sources without one are left out. Documents of a
    source are hashed by id to ``blocks`` blocks. Whole blocks are drawn, as
    often as needed, until their size is next to the target, dealt to shards by
    ``split_quotas``, and lie in random order inside a shard (sort by place).

    Runs on equal rows agree. NULL is a source like any other; NULL ids share a
    block; NULL sizes count as 0. Rows that repeat an id are drawn together. An
    empty table stays empty. Only counts per block are gathered, so a source
    with most rows is no larger than others there.
    """
    rows = docs.withColumn("_block", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(blocks)).cast("int"))
    sized = (rows.groupBy(F.col(source_col).alias("source"), F.col("_block").alias("block"))
             .agg(F.coalesce(F.sum(size_col), F.lit(0)).cast("long").alias("words")).checkpoint())
    drawn = _draws(sized, targets, seed).checkpoint()
    ends = split_quotas(drawn.select("source", F.size("draws").alias("draws")), shards, seed)
    dealt = (drawn.join(ends.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
             .select("source", "ends", F.posexplode("draws").alias("rank", "draw"))
             .withColumn("shard", F.expr("size(filter(ends, e -> e <= rank))"))
             .groupBy(F.col("source").alias("_source"), F.col("draw.block").alias("_of_block"))
             .agg(F.sort_array(F.collect_list(F.struct("shard", "draw.pass"))).alias("_draws")))
    return (rows.join(dealt, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of_block")), "left")
            .withColumn("draws", F.transform(
                F.coalesce("_draws", F.expr("cast(array() as array<struct<shard: int, pass: int>>)")),
                lambda d: F.struct(d["shard"].alias("shard"),
                                   F.xxhash64(F.col(id_col), d["pass"], F.lit(seed)).alias("place"))))
            .drop("_block", "_source", "_of_block", "_draws"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: documents from ``mix_sources``, each as often as drawn, in shard and place order."""
    taken = docs.withColumn("_draw", F.explode("draws")).drop("draws")
    return (taken.repartitionByRange("_draw.shard", "_draw.place").sortWithinPartitions("_draw.shard", "_draw.place")
            .drop("_draw"))


def word_count(text: str):
    """Number of longest runs without ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                     most: float = 2.0) -> DataFrame:
    """(source, size, weight, target) with ``weights`` repeating over the sources in code-point order, NULL last."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    return share_by_weight(sizes.withColumn("weight", weight), share, most)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes, next to its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    targets = weighted_targets(docs).select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target").checkpoint()
    mixed = mix_sources(docs, targets.select(F.col("_source").alias("source"), "target"))
    return (mixed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", (F.size("draws") * F.col("size")).alias("taken"),
                    "source", "draws"))

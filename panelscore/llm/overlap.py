"""How the filters of a corpus overlap: what each removes at every place in every order.

One of the filters fails texts that repeat a text of a smaller id. A counting Bloom filter goes first: every
text adds 1 to two of its counters, and a text whose counters are not both above 1 is unique for sure. Only
the other texts are shuffled, whole, for the smallest id of each. The failed filters of a document form a bit
mask; documents are counted once per part and mask, and every figure is a sum over these counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir

#: Counters are kept in groups of 4 KB; at most 64 MB of them are broadcast. A corpus too large for that
#: has more texts shuffled, with the same result.
GROUP_BITS, MOST_GROUPS = 32_768, 16_384


def possible_repeats(hashes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A filter for rows with a ``hash``: those it leaves out have one that is in ``hashes`` once at most."""
    groups = min(MOST_GROUPS, hashes.count() * 8 // GROUP_BITS + 1)
    group = F.pmod("hash", F.lit(groups)).cast("int")
    counters = [F.shiftrightunsigned("hash", bits).bitwiseAND(F.lit(GROUP_BITS - 1)).cast("int") for bits in (49, 34)]
    counts = hashes.select(group.alias("group"), F.explode(F.array_distinct(F.array(*counters))).alias("counter")).groupBy("group", "counter").count()
    often = counts.where(F.col("count") > 1).groupBy("group").agg(F.bitmap_construct_agg("counter").alias("often")).checkpoint()

    def is_set(counter: Column) -> Column:
        byte = F.conv(F.hex(F.substring("often", F.shiftright(counter, 3) + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, counter.bitwiseAND(F.lit(7))) == 1

    return lambda rows: rows.withColumn("group", group).join(F.broadcast(often), "group").where(is_set(counters[0]) & is_set(counters[1])).select(rows.columns)


def orders(names: str) -> list[tuple]:
    """For each order of the filters, step and mask: what a document with this mask counts for."""
    rows, bit = [], {name: 1 << i for i, name in enumerate(names)}
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            for mask in range(1 << len(names)):
                failed, earlier = bool(mask & bit[name]), bool(mask & before)
                # Over all orders, a mask's filters come first equally often.
                first = factorial(len(names)) // mask.bit_count() if failed else 0
                rows.append(("".join(order), step, mask, int(not (failed or earlier)), int(failed and not earlier), int(failed and earlier), int(mask == bit[name]), first))
            before |= bit[name]
    return rows


def filter_overlap(docs: DataFrame, filters: Mapping[str, Column], repeats: str, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Counts for every value of ``part_col``, order of the filters and step.

    ``filters`` maps one letter per filter to the condition under which a document fails it; a null
    condition is no failure. The filter ``repeats`` is added: it fails documents whose text a smaller id
    has anywhere in ``docs``. ``labels`` has ``id_col`` and columns that are true for documents of interest.

    Returns ``part``, ``filter_order``, ``step`` (its filter is that letter) and counts of the part's
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails its filter, but is removed
    earlier), ``unique_fails`` (fails its filter only), ``<label>_lost`` (removed by it, with the label)
    and ``shapley`` (what its filter removes, summed over all orders). All orders are returned, so there
    should be six filters at most.

    Null texts and null parts count as empty. A null id neither repeats a text nor makes another a repeat.
    Rows that repeat an id and its text count each, and do not make each other repeats. Rows of ``labels``
    that repeat an id count once, true before false. Other columns are neither read nor returned.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    names = "".join([*filters, repeats])
    text = F.coalesce(F.col(text_col), F.lit(""))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())), F.lit(0))
    marks = [name for name in labels.columns if name != id_col]
    labels = labels.groupBy(F.col(id_col).alias("id")).agg(*[F.max(F.coalesce(F.col(name), F.lit(False)).cast("long")).alias(name) for name in marks])
    facts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), mask.alias("mask"))
    facts = facts.join(labels, "id", "left").checkpoint()

    known = facts.where("id is not null")
    possible = possible_repeats(known.select("hash"))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    first = possible(texts).groupBy("text").agg(F.min("id").alias("id"), F.min("hash").alias("hash")).select("id", "hash")
    repeated = possible(known).join(first, ["id", "hash"], "left_anti").checkpoint()

    # A repeat moves from the count of its other failures to the count that has this one too.
    moved = [facts.withColumn("n", F.lit(1)), repeated.withColumn("n", F.lit(-1)), repeated.withColumns({"n": F.lit(1), "mask": F.col("mask") + (1 << len(filters))})]
    sums = [F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(F.col(name), F.lit(0))).alias(name) for name in marks]]
    counts = reduce(DataFrame.unionByName, moved).groupBy("part", "mask").agg(*sums)

    steps = spark.createDataFrame(orders(names), "filter_order string, step int, mask int, kept int, removed int, redundant int, unique_fails int, shapley int")
    return counts.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.col("n") * F.col(name)).alias(name) for name in ("kept", "removed", "redundant", "unique_fails")],
        *[F.sum(F.col(name) * F.col("removed")).alias(f"{name}_lost") for name in marks],
        F.sum(F.col("n") * F.col("shapley")).alias("shapley"),
    )

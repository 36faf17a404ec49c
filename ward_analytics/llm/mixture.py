"""Mixing sources to target weights with a curriculum that changes over the training run.

Every source has a weight schedule over training time 0 to 1, a straight line around its mean
weight.  The integral of the schedule is the source's share of all words; what exceeds the
allowed repeats of a small source goes to the others by weight.  The documents of a source,
in a fixed random order and repeated as needed, fill its share.  The training position of
a copy is the time at which the source's cumulative demand reaches it, so sorting by
position yields the curriculum.

All of it is DataFrame functions.  Running totals are taken within small buckets of a source and
over the buckets' sums, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.llm.texts import WORD, whole
from ward_analytics.session import stored

MAX_REPEATS = 3
#: Running totals are taken over parts of each source, so many at least, and so many that one holds few documents.
LEAST_BUCKETS, BUCKET_ROWS = 1024, 10_000


def word_count(text: str) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size, weight, ...) with ``target``, one row per source.

    The targets add up to all sizes, in proportion to the weights, except where a source
    stops at ``max_repeats`` times its size and leaves the excess to the others.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    full_first = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = (full_first.rowsBetween(Window.unboundedPreceding, -1),
                    full_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # Words per weight if the sources before this one are full and it and the later ones are not:
    # right at the first source that this does not fill.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    fits = level * F.col("weight") <= limit * (1 + 1e-12)
    return (sizes.withColumn("_level", F.when(fits, F.struct(F.row_number().over(full_first), level)))
            .withColumn("_level", F.min("_level").over(everything)["col2"])
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight"))).drop("_level"))


def ranked_weights(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), ramp: float = 0.5,
                   ) -> DataFrame:
    """``sizes`` with ``weight`` and ``ramp``: sources by code point, null last, take the weights in turn.

    Every other source grows over the run from ``1 - ramp`` to ``1 + ramp`` times its weight,
    the rest shrink likewise.
    """
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sizes.withColumn("_at", at)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("_at") % len(weights) + 1))
            .withColumn("ramp", F.when(F.col("_at") % 2 == 0, -ramp).otherwise(ramp)).drop("_at"))


def time_of(share: Column, ramp: Column) -> Column:
    """When a source has used ``share`` of its words, if its rate is 1 - ramp + 2 * ramp * time."""
    start = 1 - ramp
    return F.when(ramp == 0, share).otherwise(
        (F.sqrt(start * start + 4 * ramp * share) - start) / (2 * ramp))


def mix(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
        schedule=ranked_weights, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with what the mix takes of it.

    Added: ``source_size`` and ``target`` of its source in words, ``taken`` (words taken, repeats
    counted) and ``positions``, the training time of each copy taken (possibly none).  Whole
    documents only, so a source meets its target to within half a document.  The order
    within a source depends on the key, reruns agree; rows with equal keys and sizes are
    interchangeable.  ``schedule`` adds weight (above zero) and ramp (-1 to 1) to the sources' sizes.
    Documents without words are never taken; a null source is a source of its own.
    """
    buckets_wanted = max(LEAST_BUCKETS, 1 << (docs.count() // BUCKET_ROWS).bit_length())
    # rows without a key are spread by all they hold
    order = F.when(F.col(key).isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(F.col(key), F.lit(7)))
    place = [F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_source"),  # never null
             F.pmod(order, F.lit(buckets_wanted)).alias("_bucket"), F.col(size).alias("size")]
    buckets = stored(docs.select(F.col(source).alias("source"), *place)
                     .groupBy("source", "_source", "_bucket").agg(F.sum("size").alias("words")), "mixture")
    targets = stored(source_targets(schedule(buckets.groupBy("source", "_source").agg(
        F.sum("words").alias("source_size"))), max_repeats), "mixture")
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        buckets.withColumn("_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.drop("source"), "_source")
        .select("_source", "_bucket", "_start", "source_size", "target", "ramp"), "mixture")

    within = (Window.partitionBy("_source", "_bucket").orderBy("_order", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("_start") + F.col("_before") + F.col("size") / 2  # a copy counts if its middle is reached
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), F.ceil(
        (F.col("target") - middle) / F.col("source_size"))))).otherwise(0).cast("int")
    placed = (docs.select(F.struct("*").alias("doc"), order.alias("_order"), *place)
              .withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, ["_source", "_bucket"])
              .select("doc", "size", "source_size", "target", "ramp", middle.alias("_middle"), copies.alias("_copies")))
    positions = F.when(F.col("_copies") > 0, F.transform(
        F.sequence(F.lit(0), F.col("_copies") - 1),
        lambda k: time_of((F.col("_middle") + k * F.col("source_size")) / F.col("target"), F.col("ramp")))
    ).otherwise(F.array().cast("array<double>"))
    return placed.select("doc", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"),
                         positions.alias("positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """What :func:`mix` returns, with ``steps``: how many copies, of all documents, are trained on before each copy.

    Copies of one position follow each other by a hash of their documents.  They are numbered within short spans of time.
    """
    rows = stored(mixed.withColumn("_row", F.monotonically_increasing_id()), "mixture")  # stored, so the numbers stay
    copies = rows.select("_row", F.xxhash64("doc").alias("_tie"), F.explode("positions").alias("_position"))
    spans = 1 + rows.agg(F.coalesce(F.sum(F.size("positions")), F.lit(0))).first()[0] // BUCKET_ROWS
    copies = copies.withColumn("_span", F.floor(F.col("_position") * spans))
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = copies.groupBy("_span").agg(F.count(F.lit(1)).alias("_n")).select(
        "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_span").orderBy("_position", "_tie"))
    steps = (copies.withColumn("_within", within).join(starts, "_span").groupBy("_row")
             .agg(F.sort_array(F.collect_list(F.col("_start") + F.col("_within") - 1)).alias("steps")))
    return rows.join(steps, "_row", "left").select(
        *mixed.columns, F.coalesce("steps", F.array().cast("array<bigint>")).alias("steps"))


def curriculum(docs: DataFrame, text: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` in training order: each as often as the mix takes it, sorted by position."""
    sized = docs.select(F.struct("*").alias("row"), F.col(how.get("source", "source")).alias("source"),
                        F.col(how.get("key", "doc_id")).alias("key"), word_count(text).alias("size"))
    mixed = mix(sized, **(how | {"source": "source", "key": "key"}))
    return (mixed.select("doc.row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))

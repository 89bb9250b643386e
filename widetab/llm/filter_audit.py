"""How document filters interact: what each one removes in every order in which they can be applied.

A document is removed by the first filter it fails, so what a filter removes depends on those before it. Documents
that fail the same filters leave at the same places, and in lexicographic order the permutations that remove them at one
step form a few unbroken ranges. Counts are therefore added at the ends of these ranges and summed up along the
ranks of the permutations; no document is filtered more than once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from widetab.llm.tables import SPACE, read
from widetab.storage import materialize

#: Fewest words; fewest distinct words and most capital letters, both in percent; characters that prose lacks.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 50, 65, 5, "[#$%&*|]"
FILTERS = "ABCDE"


def removal_ranges(failed: frozenset[int], filters: int) -> Iterator[tuple[int, int, int]]:
    """(step, first rank, end rank) of the permutations that remove a document failing ``failed`` at that step.

    Ranks are lexicographic. All permutations that share their first filters lie side by side; a choice at place i
    that passes over s smaller unused filters moves the rank by s times the factorial of the places left.
    """

    def extend(used: tuple[int, ...], rank: int) -> Iterator[tuple[int, int, int]]:
        width = factorial(filters - len(used) - 1)
        for smaller, f in enumerate(f for f in range(filters) if f not in used):
            start = rank + smaller * width
            if f in failed:
                yield len(used) + 1, start, start + width
            elif len(used) + 1 < filters:
                yield from extend((*used, f), start)

    return extend((), 0)


def audit_filters(documents: DataFrame, filters: str, part_col: str = "part", mask_col: str = "mask", marks: tuple[str, ...] = ("good", "toxic")) -> DataFrame:
    """One row for each part, order of ``filters`` and step: documents ``kept`` after it and ``removed`` by it.

    ``documents`` has one row per document: its part, the filters it fails (bit i for the i-th letter of ``filters``) and
    a boolean column for each of ``marks``, where NULL counts as false. Further columns: ``redundant`` (failing this
    step's filter but removed before), ``unique_fails`` (failing no other filter), ``<mark>_lost`` (removed here and
    marked), and ``shapley`` (removed by this filter, summed over all orders). The number of orders is the factorial of
    the number of filters, so the result suits up to seven or so. A table without rows gives a result without rows.
    """
    spark, n = documents.sparkSession, len(filters)
    lost = [f"{m}_lost" for m in marks]
    counts = documents.groupBy(F.col(part_col).alias("part"), F.col(mask_col).alias("mask")).agg(
        F.count("*").alias("removed"), *(F.count_if(F.col(m)).alias(c) for m, c in zip(marks, lost, strict=True)))

    def fails(i: int) -> Column:
        return F.col("mask").bitwiseAND(F.lit(1 << i)) != 0

    def per_filter(of) -> Column:
        return F.array(*[F.sum(F.when(of(i), F.col("removed")).otherwise(0)) for i in range(n)])

    totals = counts.groupBy("part").agg(F.sum("removed").alias("total"), per_filter(fails).alias("failing"), per_filter(lambda i: F.col("mask") == 1 << i).alias("alone"))

    ends = [(mask, step, at, sign) for mask in range(1, 1 << n)
            for step, start, end in removal_ranges(frozenset(i for i in range(n) if mask >> i & 1), n) for at, sign in ((start, 1), (end, -1))]
    changes = counts.join(F.broadcast(spark.createDataFrame(ends, "mask int, step int, rank int, sign int")), "mask")
    every_rank = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"), *(F.lit(0).cast("long").alias(c) for c in ("removed", *lost))).withColumn(
        "rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))))
    differences = (changes.select("part", "step", "rank", *((F.col(c) * F.col("sign")).alias(c) for c in ("removed", *lost)))
                   .unionByName(every_rank).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in ("removed", *lost))))

    orders = spark.createDataFrame([(r, k + 1, "".join(filters[i] for i in p), f + 1) for r, p in enumerate(permutations(range(n))) for k, f in enumerate(p)],
                                   "rank int, step int, filter_order string, filter int")
    along_ranks = W.partitionBy("part", "step").orderBy("rank")
    here = differences.withColumns({c: F.sum(c).over(along_ranks) for c in ("removed", *lost)}).join(F.broadcast(orders), ["rank", "step"]).join(totals, "part")
    return (here.withColumn("kept", F.col("total") - F.sum("removed").over(W.partitionBy("part", "rank").orderBy("step")))
            .withColumn("shapley", F.sum("removed").over(W.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", "kept", "removed", (F.element_at("failing", F.col("filter")) - F.col("removed")).alias("redundant"),
                    F.element_at("alone", F.col("filter")).alias("unique_fails"), *lost, "shapley"))


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id``, ``part`` (NULL: empty) and ``mask`` of the filters that each document fails.

    A: few words. B: few distinct words. C: many capitals. D: symbols. E: the text occurs with a smaller id. A NULL
    text is empty. Rows that repeat an id with the same text are judged alike; a NULL id counts as larger than any other.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, SPACE, " "), " "), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    judged = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
              .select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"),
                      capitals.alias("capitals"), F.length("text").alias("length"), F.col("text").rlike(SYMBOLS).alias("symbols")))
    rules = [F.col("n") < LEAST_WORDS, 100 * F.col("distinct") < LEAST_DISTINCT * F.col("n"), 100 * F.col("capitals") > MOST_CAPITALS * F.col("length"), F.col("symbols")]
    mask = sum((rule.cast("int") * (1 << i) for i, rule in enumerate(rules)), F.lit(0))
    slim = materialize(judged.select("id", "part", "digest", mask.alias("mask")), docs.sparkSession, "filter-audit")
    first = slim.groupBy("digest").agg(F.min("id").alias("first"))
    again = F.when(F.col("first_digest").isNull(), 1 << len(rules)).otherwise(0)
    return (slim.join(first.withColumnRenamed("digest", "first_digest"), (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first")), "left")
            .select("id", "part", (F.col("mask") + again).alias("mask")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five plain filters over every document, by source, with what they cost in good and toxic documents."""
    labels = read(spark, folder, "labels").groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failed_filters(read(spark, folder, "documents")).join(labels, "id", "left"), FILTERS)

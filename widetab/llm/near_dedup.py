"""Near-duplicate documents: consistent weighted samples of word shingles, compared in bands and then in full."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm.components import components
from widetab.llm.tables import SMALL_BATCHES, numbered, read, settings
from widetab.llm.textbytes import mix, slices, utf8, word_hashes
from widetab.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 48
#: A band is a fixed random choice of this many samples. Two documents as similar as 0.8 share one of the bands
#: with a probability over 0.99; at 0.5 it is a third.
BAND_SAMPLES = 6
BANDS = 32
WORD_BUCKETS = 1 << 16
VARIATES = 1 << 12
BUFFER_BYTES = 1 << 18


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many documents each bucket of words occurs, and the number of documents.

    Words are hashed to a fixed number of buckets, so the table is as large for any corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(WORD_BUCKETS, np.int64), 0
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            rows += batch.num_rows
            for a, b in slices(offsets, BUFFER_BYTES):
                words, own = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                keys = np.unique(np.repeat(np.arange(b - a), np.diff(own)) * WORD_BUCKETS + _bucket(words))
                seen += np.bincount(keys % WORD_BUCKETS, minlength=WORD_BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], rows))], ["bucket", "docs"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).collect()
    frequency = np.zeros(WORD_BUCKETS + 1, np.int64)  # the last place has the number of documents
    for r in rows:
        frequency[r["bucket"]] = r["docs"]
    return frequency[:-1], int(frequency[-1])


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)


def rarity(frequency: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency on a logarithmic scale from 1 (in every document) to 2 (in one)."""
    return (1 + np.log((1 + documents) / (1 + frequency)) / np.log(2 + documents)).astype(np.float32)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingles of some rows as ``row << 44 | hash``, ascending, with their weights.

    A weight is the number of times the row has the shingle, times the mean rarity of its words. A row with fewer
    words than a shingle has one of all its words; a row without words has none.
    """
    words, own = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(own) - 1), np.diff(own))
    begin, end = own[:-1][row], own[1:][row]
    at = np.arange(len(words))
    hashes, rare, count = np.zeros(len(words), np.uint64), np.zeros(len(words), np.float32), np.zeros(len(words), np.float32)
    word_weight = weights[_bucket(words)]
    for j in range(SHINGLE_WORDS):
        inside = at + j < end
        then = np.minimum(at + j, len(words) - 1)
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words[then], np.uint64(0))
        rare += np.where(inside, word_weight[then], 0)
        count += inside
    whole = (at + SHINGLE_WORDS <= end) | (at == begin)
    keys = (row[whole].astype(np.uint64) << np.uint64(44)) | (mix(hashes[whole]) >> np.uint64(20))
    keys, first, times = np.unique(keys, return_index=True, return_counts=True)
    return keys, (rare[whole] / count[whole])[first] * times.astype(np.float32)


@lru_cache(maxsize=1)
def _variates():
    """For each sample and class of shingles: r, 1/r, beta and ln c of the sampling scheme; and the bands."""
    draw = np.random.default_rng(7)
    r = draw.gamma(2, 1, (SAMPLES, VARIATES)).astype(np.float32)
    c = np.log(draw.gamma(2, 1, (SAMPLES, VARIATES))).astype(np.float32)
    beta = draw.random((SAMPLES, VARIATES), np.float32)
    bands = np.array([draw.choice(SAMPLES, BAND_SAMPLES, replace=False) for _ in range(BANDS)])
    return r, 1 / r, beta, c, bands


def _samples(keys: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of each row that begins at ``rows``: one integer per sample and row.

    Two rows have the same integer with a probability equal to their weighted Jaccard similarity. It is the smallest
    ``c / (y e^r)`` over the row's shingles, where ``y`` is the weight rounded down on a random logarithmic grid, with
    bits of the shingle's hash below.
    """
    r, inverse, beta, c, _ = _variates()
    kind = (keys & np.uint64(VARIATES - 1)).astype(np.intp)
    low = ((keys >> np.uint64(12)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    log_weight = np.log(weights)
    out = np.empty((SAMPLES, len(rows)), np.int64)
    for k in range(SAMPLES):
        b = beta[k].take(kind)
        level = np.floor(log_weight * inverse[k].take(kind) + b)
        value = (c[k].take(kind) - r[k].take(kind) * (level - b + 1)).view(np.int32)
        value = value ^ ((value >> 31) & 0x7FFFFFFF)  # integers in the order of the numbers
        out[k] = np.minimum.reduceat((value.astype(np.int64) << 32) | low, rows)
    return out


def signatures(docs: DataFrame, id_col: str, text_col: str, weights: np.ndarray) -> DataFrame:
    """``id``, ``content`` (a hash of the weighted shingles), ``total`` weight and ``bands`` of each text with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _variates()[4]
        salt = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets, BUFFER_BYTES):
                keys, weight = weighted_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], weights)
                if not len(keys):
                    continue
                row = (keys >> np.uint64(44)).astype(np.int64)
                begin = np.flatnonzero(np.diff(row, prepend=-1))
                shingle = keys & np.uint64((1 << 44) - 1)
                content = np.add.reduceat(mix(shingle + weight.view(np.uint32).astype(np.uint64) * np.uint64(1 << 44)), begin)
                samples = _samples(shingle, weight, begin).view(np.uint64)
                mixed = np.tile(salt[:, None], len(begin))
                for j in range(BAND_SAMPLES):
                    mixed = mix(mixed + samples[bands[:, j]])
                values = pa.ListArray.from_arrays(np.arange(len(begin) + 1, dtype=np.int32) * BANDS, pa.array(np.ascontiguousarray(mixed.T).ravel().view(np.int64)))
                ids = batch.column(0).take(pa.array(a + row[begin]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(content.view(np.int64)), pa.array(np.add.reduceat(weight.astype(np.float64), begin)), values],
                                                 ["id", "content", "total", "bands"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(sign, "id long, content long, total double, bands array<long>")


def compared(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The ``pairs`` (a, b), the ``distance`` of their texts (1 less their weighted Jaccard similarity) and whether they
    are ``linked`` by a similarity of ``least`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, cut), (right, other) = utf8(batch.column(2)), utf8(batch.column(3))
            distance, linked = [np.zeros(0)], [np.zeros(0, bool)]
            for i, j in slices(cut + other, 2 * BUFFER_BYTES):
                x, wx = weighted_shingles(left[cut[i] : cut[j]], cut[i : j + 1] - cut[i], weights)
                y, wy = weighted_shingles(right[other[i] : other[j]], other[i : j + 1] - other[i], weights)
                _, p, q = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                total = [np.bincount((k >> np.uint64(44)).astype(np.int64), w, j - i) for k, w in ((x, wx), (y, wy), (x[p], np.minimum(wx[p], wy[q])))]
                union = total[0] + total[1] - total[2]
                distance.append(1 - total[2] / np.maximum(union, 1e-9))
                linked.append(total[2] >= least * union - 1e-6)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(distance)), pa.array(np.concatenate(linked))],
                                             ["a", "b", "distance", "linked"])

    first, second = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    both = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long, distance double, linked boolean")


def similar(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts have a weighted Jaccard similarity of ``least`` or more."""
    return compared(pairs, texts, weights, least).filter("linked").select("a", "b")


def lone_weights(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``id`` and ``lone``, the total weight of the shingles that no other of the ``texts`` has, where there are any."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets, BUFFER_BYTES):
                keys, weight = weighted_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], weights)
                ids = batch.column(0).take(pa.array(a + (keys >> np.uint64(44)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, pa.array((keys & np.uint64((1 << 44) - 1)).view(np.int64)), pa.array(weight)], ["id", "shingle", "weight"])

    each = texts.select("id", "text").mapInArrow(shingles, "id long, shingle long, weight float").groupBy("shingle")
    once = each.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.min("weight").alias("weight")).filter("n = 1")
    return once.groupBy("id").agg(F.sum("weight").alias("lone"))


def _can_match(total: str, common: str, other_total: str, other_common: str, least: float) -> Column:
    """Whether two texts can be as similar as ``least``, by their total weights and what they have in common with any text."""
    overlap = least / (1 + least) * (F.col(total) + F.col(other_total))
    return (F.least(total, other_total) >= least * F.greatest(total, other_total) - 1e-6) & (F.least(common, other_common) >= overlap - 1e-6)


def _across_groups(members: DataFrame, least: float) -> DataFrame:
    """Distinct pairs (a < b) of ``members`` that share a bucket but no group and can be as similar as ``least``.

    Each member of a smaller group meets the members of the larger groups in its bucket, if the group's totals and
    distances allow a match at all; members of one group never meet. ``distance`` is that to the bucket's centre, NULL
    if unknown. Distances obey the triangle inequality, so two texts are at least as far apart as their distances to the
    centre differ. A pair that shares several of its ``buckets`` meets in the first one only.
    """
    reach = 1 - least + 1e-5
    groups = members.groupBy("bucket", "group").agg(
        F.count(F.lit(1)).alias("n"), F.max("common").alias("common"), F.min("total").alias("low"), F.max("total").alias("high"),
        F.min(F.coalesce("distance", F.lit(0.0))).alias("near"), F.max(F.coalesce("distance", F.lit(1.0))).alias("far"))
    own = ("id", "total", "common", "group", "n", "distance", "buckets")
    x = members.join(groups.select("bucket", "group", "n"), ["bucket", "group"]).select("bucket", *(F.col(c).alias(f"{c}_x") for c in own))
    larger = F.struct("n_x", "group_x") < F.struct("n", "group")
    nearest = F.least(F.greatest("total_x", "low"), "high")  # the total in the group's range that is closest to that of x
    possible = ((F.least("total_x", nearest) >= least * F.greatest("total_x", nearest) - 1e-6)
                & (F.least("common_x", "common") >= least / (1 + least) * (F.col("total_x") + F.col("low")) - 1e-6)
                & F.coalesce(F.col("distance_x").between(F.col("near") - reach, F.col("far") + reach), F.lit(True)))
    facing = x.join(groups, "bucket").filter(larger & possible).select("bucket", "group", "id_x", "total_x", "common_x", "distance_x", "buckets_x")
    close = F.coalesce(F.abs(F.col("distance_x") - F.col("distance")) <= reach, F.lit(True))
    first = F.array_min(F.array_intersect("buckets_x", "buckets")) == F.col("bucket")
    met = facing.join(members, ["bucket", "group"]).filter(_can_match("total_x", "common_x", "total", "common", least) & close & first)
    return met.select(F.least("id_x", "id").alias("a"), F.greatest("id_x", "id").alias("b"))


def near_groups(docs: DataFrame, id_col: str, text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``id`` and ``group`` (the smallest id in it) of each document that has near copies.

    ``id_col`` holds unique integers. Two texts are linked when their shingles of five words have a weighted Jaccard
    similarity of ``least`` or more; groups are the connected components of all links. Texts of fewer words are
    compared as a whole; texts without words, NULL ones too, have no near copies.

    Documents with the same shingles are one from the start. Each document is compared with the one in each of its
    buckets (same band, same value) that has the least to itself. Where a bucket is left with several groups, its pairs
    from different groups that were not compared yet follow. Pairs within a group add nothing, so a bucket full of
    copies costs one comparison a document. Nor do pairs with a text that has too many shingles to itself: what two
    texts have in common is at most what either shares with any other text, so this bound loses no link.
    """
    with settings(docs.sparkSession, SMALL_BATCHES):
        return _near_groups(docs, id_col, text_col, least)


def _near_groups(docs: DataFrame, id_col: str, text_col: str, least: float) -> DataFrame:
    spark = docs.sparkSession
    frequency, documents = document_frequencies(docs, text_col)
    weights = rarity(frequency, documents)
    signed = materialize(signatures(docs, id_col, text_col, weights), spark, "near-dedup")
    contents = signed.groupBy("content").agg(F.min("id").alias("id"), F.first("total").alias("total"), F.first("bands").alias("bands"))
    buckets = contents.select("id", "total", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = materialize(buckets.join(shared.select("bucket"), "bucket"), spark, "near-dedup")
    texts = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(met.select("id").distinct(), "id", "left_semi"), spark, "near-dedup")
    common = F.col("total") - F.coalesce("lone", F.lit(0.0))
    members = materialize(met.join(lone_weights(texts, weights), "id", "left").select("bucket", "id", "total", common.alias("common"))
                          .filter(F.col("common") >= least * F.col("total") - 1e-6), spark, "near-dedup")

    centres = members.groupBy("bucket").agg(F.max(F.struct(F.col("common") / F.col("total"), "id", "total", "common")).alias("centre"))
    facing = members.join(centres, "bucket").filter((F.col("id") != F.col("centre.id")) & _can_match("total", "common", "centre.total", "centre.common", least))
    tested = materialize(facing.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct(), spark, "near-dedup")
    distances = materialize(compared(tested, texts, weights, least), spark, "near-dedup")
    groups = components(distances.filter("linked").select("a", "b"))

    placed = members.join(groups, F.col("id") == F.col("node"), "left").select("bucket", "id", "total", "common", F.coalesce("component", "id").alias("group"))
    open_buckets = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n")).filter("low < high and n > 2")
    open_centres = centres.join(open_buckets, "bucket", "left_semi").select("bucket", F.col("centre.id").alias("centre"))
    ends = placed.join(open_centres, "bucket").withColumns({"a": F.least("id", "centre"), "b": F.greatest("id", "centre")})
    known = F.when(F.col("id") == F.col("centre"), 0.0).otherwise(F.col("distance"))
    rest = materialize(ends.join(distances.drop("linked"), ["a", "b"], "left").select("bucket", "id", "total", "common", "group", known.alias("distance")), spark, "near-dedup")
    everywhere = rest.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    more = _across_groups(rest.join(everywhere, "id"), least).join(tested, ["a", "b"], "left_anti")
    late = materialize(similar(more, texts, weights, least), spark, "near-dedup")
    between = late.select(*(F.col(c).alias(f"{c}_") for c in ("a", "b")))
    for end in ("a", "b"):
        between = between.join(groups.withColumnRenamed("component", end), F.col(f"{end}_") == F.col("node"), "left").drop("node").withColumn(end, F.coalesce(end, f"{end}_"))
    merged = components(between.select("a", "b")).select(F.col("node").alias("group"), F.col("component").alias("whole"))

    same = signed.join(contents.select("content", F.col("id").alias("first")), "content").select("id", "first")
    found = same.join(groups, F.col("first") == F.col("node"), "left").select("id", F.coalesce("component", "first").alias("group"))
    return found.join(merged, "group", "left").select("id", F.coalesce("whole", "group").alias("group"))


def label_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id of its group), ``class_size`` and ``kept``.

    One row of each group is kept, that with the smallest id. A document without near copies is a group of its own.
    Repeated rows and ids are told apart by row; NULL ids come first.
    """
    stored, row = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "near-dedup")
    groups = near_groups(stored, row, "text", least).withColumnRenamed("id", row)
    found = materialize(stored.select("id", row).join(groups, row, "left").withColumn("group", F.coalesce("group", row)), docs.sparkSession, "near-dedup")
    classes = found.groupBy("group").agg(F.min(F.struct("id", row)).alias("first"), F.count(F.lit(1)).alias("class_size"))
    return found.join(classes, "group").select(F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size",
                                               (F.col(row) == F.col(f"first.{row}")).alias("kept"))


def drop_near_copies(docs: DataFrame, text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``docs`` with the first row of each group of near copies."""
    stored, row = numbered(docs, "near-dedup")
    dropped = near_groups(stored, row, text_col, least).filter("id <> group").select(F.col("id").alias(row))
    return stored.join(dropped, row, "left_anti").drop(row)


def near_copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return label_near_copies(read(spark, folder, "documents"))

"""Groups of near copies, found by MinHash buckets and confirmed on whole sets.

Each text is a set of word shingles. One-permutation hashing cuts the hash range
into BINS bins and keeps a set's smallest hash in each. An empty bin borrows
from a filled one that a fixed random sequence of its own picks (optimal
densification), so equal bins stay as likely as the sets are similar. The bins
make BANDS bands of BAND_BINS bins; sets with an equal band share a bucket. Two
sets of similarity 0.85 miss each other in all bands once in 100 million times.

Within a bucket, sets are not compared with each other but with its centre, the
set that meets the most others in all its buckets. That joins most of a group by
one comparison per set. Afterwards only buckets that still hold several groups
are looked at again, so that no link is lost.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.llm.components import connected_components
from forgepulse.llm.similar_texts import shingle_sets
from forgepulse.llm.tables import small_side, written
from forgepulse.llm.text_arrays import mix, text_blocks

SHINGLE_WORDS = 3
THRESHOLD = 85  # percent
BANDS = 32
BAND_BINS = 5
BINS = BANDS * BAND_BINS
# Comparisons with one centre that a task makes; more are shared out.
CENTRE_PAIRS = 500


def signatures(hashes: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """The smallest hash of each bin for every set, empty bins filled; zero for empty sets.

    ``hashes`` are sorted within each set, as ``owner`` numbers them.
    """
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(hashes), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1])
    least = np.zeros((n_sets, BINS), np.uint64)
    filled = np.zeros((n_sets, BINS), bool)
    least[owner[first], bins[first]] = hashes[first]
    filled[owner[first], bins[first]] = True
    result = least.copy()
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix(column.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, source]
        result[row[found], column[found]] = least[row[found], source[found]]
        row, column = row[~found], column[~found]
    return result


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One key per band; equal only for the same band with equal bins."""
    parts = bins.reshape(len(bins), BANDS, BAND_BINS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def _set_ids(hashes: np.ndarray, ends: np.ndarray) -> list[bytes | None]:
    """16 bytes that name each set; null if empty."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(seed))))) for seed in (0x5BD1E995, 0x1B873593)]
    keys = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1)
    return [keys[i].tobytes() if ends[i + 1] > ends[i] else None for i in range(len(keys))]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


LONGS = T.ArrayType(T.LongType())
MEASURED = T.StructType([T.StructField("n", T.LongType()), T.StructField("set_id", T.BinaryType()), T.StructField("hashes", LONGS)])


def _sets(size: int, bands: bool):
    """Size, id and hashes of each text's set: its bands, or all its shingles."""

    @F.arrow_udf(MEASURED)
    def measured(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            hashes, owner = shingle_sets(block, size)
            ends = np.searchsorted(owner, np.arange(block.n_texts + 1))
            if bands:
                keys = band_keys(signatures(hashes, owner, block.n_texts))[np.diff(ends) > 0]
                lists = _lists(keys.ravel(), np.concatenate(([0], np.cumsum(np.diff(ends) > 0))) * BANDS)
            else:
                lists = _lists(hashes, ends)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(ends), pa.int64()), pa.array(_set_ids(hashes, ends), pa.binary()), lists], MEASURED.names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n", pa.int64()), ("set_id", pa.binary()), ("hashes", pa.list_(pa.int64()))]))

    return measured


def _shared_shingles(shingles: DataFrame) -> DataFrame:
    """How many shingles of each set occur in other sets too: no link can rest on more."""
    rows = shingles.select("set_id", F.explode("hashes").alias("shingle"))
    shared = rows.groupBy("shingle").count().where("count > 1").select("shingle")
    return rows.join(shared, "shingle").groupBy("set_id").agg(F.count(F.lit(1)).alias("n_shared"))


def _possible(a: Column, b: Column, threshold: int) -> Column:
    """Whether two members can be linked, by the sizes of their sets and their shared shingles."""
    common = F.least(a["n_shared"], b["n_shared"])
    return 100 * common >= threshold * (a["n"] + b["n"] - common)


def _with_centres(members: DataFrame) -> DataFrame:
    """Each set of a bucket with the bucket's centre, the set that meets the most others."""
    met = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("met"))
    known = members.join(met, "bucket").groupBy("set_id").agg(F.sum("met").alias("met"))
    ranked = members.join(known, "set_id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("met", "set_id", "size", "group")).alias("centre"))
    return members.join(centres, "bucket")


def _side_by_side(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pairs (a, b) with the whole sets of both.

    The set of a much-compared ``b`` is copied, so that no task compares it with all.
    """
    pairs = written(pairs, "near-pairs")
    slots = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / CENTRE_PAIRS).cast("int").alias("slots"))
    centres = (shingles.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("hashes").alias("hashes_b"))
               .join(slots, "b").withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1))))
    pairs = pairs.join(slots, "b").withColumn("slot", F.pmod(F.xxhash64("a"), F.col("slots")).cast("int")).drop("slots")
    return (pairs.join(shingles.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("hashes").alias("hashes_a")), "a")
            .join(centres, ["b", "slot"]))


def _star_links(members: DataFrame, shingles: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) of sets with the centres of their buckets."""
    pairs = (_with_centres(members).where((F.col("centre.set_id") != F.col("set_id")) & _possible(F.col("size"), F.col("centre.size"), threshold))
             .select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).distinct())
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return _side_by_side(pairs, shingles).where(100 * common >= threshold * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _remaining_links(members: DataFrame, shingles: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) between sets of different groups that share a bucket.

    The largest group of a bucket is only compared with the others. Sets are
    compared by their differences from the bucket's centre, which are short:
    what two sets differ in is what one of them, not both, differs in from it.
    """
    groups = members.groupBy("bucket", "group").count().groupBy("bucket").agg(
        F.max(F.struct("count", "group")).alias("largest"), F.count(F.lit(1)).alias("n_groups")).where("n_groups > 1")
    mixed = written(_with_centres(members.join(groups.select("bucket", F.col("largest.group").alias("largest")), "bucket"))
                    .withColumn("centre", F.col("centre.set_id")), "mixed-buckets")
    pairs = mixed.select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    differences = _side_by_side(pairs, shingles).select(
        F.col("a").alias("set_id"), F.col("b").alias("centre"),
        F.concat(F.array_except("hashes_a", "hashes_b"), F.array_except("hashes_b", "hashes_a")).alias("apart"))
    mixed = mixed.join(written(differences, "near-differences"), ["set_id", "centre"])
    few = mixed.where(F.col("group") != F.col("largest")).select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("set_id", "group", "size", "apart")])
    all_ = mixed.select("bucket", "largest", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "group", "size", "apart")])
    once = (F.col("group_b") == F.col("largest")) | (F.col("set_id_a") < F.col("set_id_b"))
    total = F.col("size_a.n") + F.col("size_b.n")
    linked = lambda apart: 100 * (total - apart) >= threshold * (total + apart)
    a, b = F.size("apart_a"), F.size("apart_b")
    return (few.join(all_, "bucket")
            .where((F.col("group_a") != F.col("group_b")) & once & _possible(F.col("size_a"), F.col("size_b"), threshold)
                   & linked(F.abs(a - b)) & linked(a + b - 2 * F.size(F.array_intersect("apart_a", "apart_b"))))
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct())


def _linked(sets: DataFrame, documents: DataFrame, shingle_words: int, threshold: int) -> DataFrame:
    """Groups of linked sets: ``node`` (a set id) and ``component``."""
    rows = sets.select("set_id", "n", F.explode("hashes").alias("bucket"))
    shared = rows.groupBy("bucket").count().where("count > 1").select("bucket")
    rows = written(rows.join(shared, "bucket"), "near-buckets")
    keys = small_side(written(rows.select("set_id").distinct().join(sets.select("set_id", "key"), "set_id").select("key"), "near-texts"))
    shingles = written(documents.join(keys, "key", "left_semi").select(_sets(shingle_words, bands=False)(F.col("text")).alias("s"))
                       .select("s.*").dropDuplicates(["set_id"]), "near-shingles")
    rows = written(rows.join(_shared_shingles(shingles), "set_id").where(100 * F.col("n_shared") >= threshold * F.col("n"))
                   .select("set_id", "bucket", F.struct("n", "n_shared").alias("size")), "near-buckets")
    links = written(_star_links(rows.withColumn("group", F.col("set_id")), shingles, threshold), "near-links")
    known = small_side(written(connected_components(links), "near-groups"))
    members = (rows.join(known.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("group", F.coalesce("component", "set_id")).drop("component"))
    more = written(_remaining_links(members, shingles, threshold), "near-links")
    return connected_components(reduce(DataFrame.unionAll, [links, more]))


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Groups texts by links between shingle sets of at least ``threshold`` percent similarity.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (whether that is its own).

    Words are separated by ASCII white space and compared with A-Z in lower
    case; a text with fewer words than a shingle is one shingle. Null, empty
    and blank texts have no shingles and no links. Each row gives one row;
    repeated rows are copies of each other and all kept if one is. A null
    doc_id can link others and is not kept unless it stands alone; other
    columns are ignored.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    texts = written(documents.select("doc_id", "key", _sets(shingle_words, bands=True)(F.col("text")).alias("s"))
                    .select("doc_id", "key", "s.*"), "minhash-bands")
    filled = texts.where("set_id is not null")
    sets = written(filled.groupBy("set_id", "n").agg(F.min_by(F.struct("key", "hashes"), "key").alias("s"))
                   .select("set_id", "n", "s.*"), "minhash-sets")
    groups = written(_linked(sets, documents, shingle_words, threshold), "near-groups")

    # The smallest id of every set that has copies or links; others stand alone.
    copies = filled.groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    grouped = (copies.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").where("copies > 1 or component is not null")
               .withColumn("group", F.coalesce("component", "set_id")))
    named = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    members = written(grouped.select("set_id", "group").join(named, "group").select("set_id", "component_id"), "near-members")
    return (texts.join(small_side(members), "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

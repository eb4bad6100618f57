"""Groups of texts with nearly the same word shingles, found by an exact join.

Two texts are linked if the Jaccard similarity of their shingle sets reaches
the threshold. Candidates come from prefix filtering: under any order of all
shingles, two linked sets share one among their first few. Here that has to
hold under several global orders at once, and only pairs that pass them all
are compared in full. No link is missed:

1. Equal sets are one node from the start, however many texts have them.
2. Under a hash order, the first quarter of a set must share more than a third
   of its shingles with other sets. Most texts end here.
3. For the rest, orders by frequency put shingles first that few sets hold.
4. Sets are first compared with the most typical set they share a prefix with,
   which joins most of a group at one comparison per set. Only sets that are
   still in different groups are then paired.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.components import connected_components
from forgepulse.llm.tables import small_side, written
from forgepulse.llm.text_arrays import LOWER, SpanHashes, TextBlock, mix, text_blocks, windows

SHINGLE_WORDS = 4
THRESHOLD = 85  # percent
# Share of a set, in percent, by which the first filter lengthens its prefix.
EXTRA = 10
# Global orders by frequency that differ in how they break ties.
ORDERS = 3
LEADER_ROUNDS = 2


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and the text of each.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    lower = TextBlock(LOWER[block.data], block.bounds)
    starts, ends, owner = lower.words()
    words = SpanHashes(lower.data).of(starts, ends)
    hashes, first = windows(words, owner, size)
    parts, owners = [hashes], [owner[first]]
    counts = np.bincount(owner, minlength=block.n_texts)
    for n in range(1, size):
        whole, at = windows(words, owner, n)
        short = counts[owner[at]] == n
        parts.append(mix(whole[short] + np.uint64(n)))
        owners.append(owner[at][short])
    hashes, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


def _per_text(texts: pa.Array, size: int, keep) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Each text's set size, set id (16 bytes; null if empty) and first ``keep(size)`` hashes."""
    sizes, ids, lists = [], [], []
    for block in text_blocks(texts):
        hashes, owner = shingle_sets(block, size)
        ends = np.searchsorted(owner, np.arange(block.n_texts + 1))
        sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(seed))))) for seed in (0x5BD1E995, 0x1B873593)]
        keys = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1)
        for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            sizes.append(end - start)
            ids.append(keys[i].tobytes() if end > start else None)
            lists.append(hashes[start:start + keep(end - start)].view(np.int64))
    return pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(lists, pa.list_(pa.int64()))


def _sets(text: Column, size: int, keep) -> Column:
    @F.arrow_udf("n bigint, set_id binary, shingles array<bigint>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(_per_text(texts, size, keep)), ["n", "set_id", "shingles"])

    return measured(text)


def _possible(sizes: list[Column], common: Column, threshold: int) -> Column:
    """Whether sets of these sizes can be linked with ``common`` shingles in common."""
    return 100 * common >= threshold * (sizes[0] + sizes[1] - common)


def _nearly_shared(sets: DataFrame, threshold: int) -> DataFrame:
    """Ids of sets that share enough of their hash-order prefix with other sets."""
    rows = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").count().where("count > 1").select("shingle")
    # A partner has at least threshold % of the set's size and so of its extra prefix.
    least = F.greatest(F.lit(1), F.floor(F.floor(threshold * F.col("n") / 100) * EXTRA / 100))
    return (rows.join(shared, "shingle", "left_semi").groupBy("set_id").agg(F.count(F.lit(1)).alias("n_shared"))
            .join(sets.select("set_id", "n"), "set_id").where(F.col("n_shared") >= least).select("set_id"))


def _with_prefixes(sets: DataFrame, threshold: int) -> DataFrame:
    """Sets reduced to shared shingles, with their prefix under each frequency order.

    Shingles of one set alone come first in every order. A set that has more of
    them than a prefix is long has no partner and is dropped.
    """
    rows = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    frequency = rows.groupBy("shingle").count().where("count > 1")
    prefix = F.col("n") - F.ceil(threshold * F.col("n") / 100) + 1 - (F.col("n") - F.size("shared"))
    ordered = [F.transform(F.slice(F.array_sort(F.transform("shared", lambda s: F.struct(
        s["count"], F.xxhash64(s["shingle"], F.lit(k)), s["shingle"].alias("shingle")))), 1, F.col("prefix").cast("int")),
        lambda s: s["shingle"]) for k in range(ORDERS)]
    return (rows.join(frequency, "shingle").groupBy("set_id", "n")
            .agg(F.collect_list(F.struct("count", "shingle")).alias("shared"))
            .withColumn("prefix", prefix).where("prefix > 0")
            .select("set_id", "n", F.col("shared.shingle").alias("shingles"), F.array(*ordered).alias("prefixes")))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets really reach the threshold."""
    own = [sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("shingles").alias(f"shingles_{side}"))
           for side in ("a", "b")]
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(own[0], "a").join(own[1], "b")
            .where(_possible([F.col("n_a"), F.col("n_b")], common, threshold)).select("a", "b"))


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Each set with the set it shares most prefixes with among the typical ones.

    The typical set of a shingle is the one with the fewest shingles of its own.
    Only sets of different groups are paired, and only under all orders.
    """
    typical = members.groupBy("order", "shingle").agg(
        F.min(F.struct(F.col("n") - F.col("n_shared"), "set_id", "group")).alias("leader"))
    met = (members.join(typical, ["order", "shingle"]).where(F.col("leader.group") != F.col("group"))
           .groupBy("set_id", F.col("leader.set_id").alias("leader"))
           .agg(F.count_distinct("order").alias("orders"), F.count(F.lit(1)).alias("times")))
    return (met.where(F.col("orders") == ORDERS).groupBy("set_id")
            .agg(F.max(F.struct("times", "leader")).alias("best")).select(F.col("set_id").alias("a"), F.col("best.leader").alias("b")))


def _open_sets(members: DataFrame) -> DataFrame:
    """Sets that share a prefix shingle with another group under every order.

    ``open`` holds, for each order, only those shingles of the prefix; no other
    one can bring two groups together.
    """
    crossing = (members.groupBy("order", "shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                .where("low < high").select("order", "shingle"))
    of_order = [F.collect_list(F.when(F.col("order") == k, F.col("shingle"))) for k in range(ORDERS)]
    return (members.join(crossing, ["order", "shingle"]).groupBy("set_id", "group", "n", "n_shared")
            .agg(F.array(*of_order).alias("open")).where(F.forall("open", lambda shingles: F.size(shingles) > 0)))


def _remaining_pairs(members: DataFrame, threshold: int) -> DataFrame:
    """Every pair of sets of different groups that shares a prefix under all orders.

    Under each shingle the largest group is only paired with the others, and a
    pair only leaves the join at the first shingle that both prefixes hold.
    """
    sets = written(_open_sets(members), "open-sets")
    members = sets.select("*", F.explode(F.col("open")[0]).alias("shingle"))
    groups = members.groupBy("shingle", "group").count().groupBy("shingle").agg(
        F.max(F.struct("count", "group")).alias("largest"), F.count(F.lit(1)).alias("n_groups")).where("n_groups > 1")
    mixed = members.join(groups.select("shingle", F.col("largest.group").alias("largest")), "shingle")
    fields = ["set_id", "group", "n", "n_shared", "open"]
    few = mixed.where(F.col("group") != F.col("largest")).select("shingle", *[F.col(f).alias(f"{f}_a") for f in fields])
    all_ = mixed.select("shingle", "largest", *[F.col(f).alias(f"{f}_b") for f in fields])
    sizes = [F.col("n_a"), F.col("n_b")]
    once = (F.col("group_b") == F.col("largest")) | (F.col("set_id_a") < F.col("set_id_b"))
    first = F.array_min(F.array_intersect(F.col("open_a")[0], F.col("open_b")[0])) == F.col("shingle")
    everywhere = reduce(Column.__and__, [F.arrays_overlap(F.col("open_a")[k], F.col("open_b")[k]) for k in range(1, ORDERS)])
    return (few.join(all_, "shingle")
            .where((F.col("group_a") != F.col("group_b")) & once
                   & _possible(sizes, F.least("n_shared_a", "n_shared_b"), threshold) & first & everywhere)
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")))


def _groups(sets: DataFrame, threshold: int) -> DataFrame:
    """Groups of linked sets: ``node`` (a set id) and ``component``."""
    rows = sets.select("set_id", "n", F.size("shingles").alias("n_shared"), F.posexplode("prefixes").alias("order", "prefix")).select(
        "set_id", "n", "n_shared", "order", F.explode("prefix").alias("shingle"))
    known = None
    for step in range(LEADER_ROUNDS + 1):
        if known is None:
            members = rows.withColumn("group", F.col("set_id"))
        else:
            members = (rows.join(small_side(known).withColumnRenamed("node", "set_id"), "set_id", "left")
                       .withColumn("group", F.coalesce("component", "set_id")).drop("component"))
        pairs = _leader_pairs(members) if step < LEADER_ROUNDS else _remaining_pairs(members, threshold)
        links = written(_verified(pairs, sets, threshold), "similar-links")
        # The groups so far stand for all earlier links.
        if known is None:
            known = written(connected_components(links), "similar-groups")
        elif not links.isEmpty():
            known = written(connected_components(known.toDF("a", "b").unionAll(links)), "similar-groups")
    return known


def similar_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Groups texts by links of similar shingle sets.

    Columns: doc_id, _row_key, n_shingles, component_id and group_id.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. ``threshold`` is the least Jaccard similarity in percent.
    ``component_id`` is the smallest doc_id that a text reaches by links, its
    own included; ``group_id`` names the same group without relying on ids.
    Null, empty and blank texts have no shingles, no links and no group_id.
    Each row gives one row; repeated rows are copies of each other, and rows
    with a null id can link others. Other columns are ignored.
    """
    key = F.xxhash64("doc_id", "text")
    first = lambda n: int(n - -(-threshold * n // 100) + max(1, n * EXTRA // 100))
    texts = written(documents.select("doc_id", key.alias("_row_key"), _sets(F.col("text"), shingle_words, first).alias("s"))
                    .select("doc_id", "_row_key", "s.*"), "shingle-sets")
    filled = texts.where("set_id is not null")
    distinct = filled.groupBy("set_id", "n").agg(F.any_value("shingles").alias("shingles"))
    near = written(_nearly_shared(distinct, threshold), "near-sets")
    ids = filled.select("set_id", "_row_key").join(small_side(near), "set_id", "left_semi").groupBy("set_id").agg(F.min("_row_key").alias("_row_key"))
    ids = written(ids.select("_row_key"), "near-texts")
    sets = (documents.select(key.alias("_row_key"), "text").join(small_side(ids), "_row_key", "left_semi")
            .select(_sets(F.col("text"), shingle_words, int).alias("s")).select("s.*").dropDuplicates(["set_id"]))
    sets = written(_with_prefixes(written(sets, "near-shingles"), threshold), "near-prefixes")
    groups = _groups(sets, threshold)

    # The smallest id of every set that has copies or links; others stand alone.
    copies = filled.groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    grouped = copies.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").where("copies > 1 or component is not null")
    named = grouped.groupBy(F.coalesce("component", "set_id").alias("group")).agg(F.min("least").alias("component_id"))
    members = grouped.select("set_id", F.coalesce("component", "set_id").alias("group")).join(named, "group")
    members = written(members.select("set_id", "component_id", F.col("group").alias("linked_id")), "similar-members")
    return (texts.join(small_side(members), "set_id", "left")
            .select("doc_id", "_row_key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("linked_id", "set_id").alias("group_id")))


def one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """The documents without near copies, with all their columns.

    ``shingle_words`` and ``threshold`` are those of ``similar_groups``.

    Of each group the row with the smallest doc_id stays; a null id counts as
    the largest. Texts without words stay, but of fully repeated rows one stays.
    """
    groups = written(similar_groups(documents, shingle_words, threshold).select("doc_id", "_row_key", "group_id"), "document-groups")
    first = groups.where("group_id is not null").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key")).alias("first"))
    extra = (groups.join(first.where("rows > 1"), "group_id").where(F.col("_row_key") != F.col("first._row_key"))
             .select("_row_key").distinct())
    repeated = groups.groupBy("_row_key").count().where("count > 1").select("_row_key")
    extra, repeated = small_side(written(extra, "near-copies")), small_side(written(repeated, "repeated-rows"))
    kept = documents.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(extra, "_row_key", "left_anti")
    return kept.join(repeated, "_row_key", "left_anti").unionByName(
        kept.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"])).drop("_row_key")

"""Exact Jaccard join of texts on five-word shingles, and its groups.

Two texts link when their shingle sets have a Jaccard similarity of 0.8 or
more. Equal sets collapse into one node first. Then

1. every node lists the rarest fifth of its shingles; nodes that link share at
   least one of them, so only nodes that meet on a listed shingle are compared;
2. nodes that meet are compared by signatures: bits that differ bound the
   overlap from above and rule out most pairs. A short signature serves where
   many nodes meet; a second one, as long as the set is large, then rules out
   pairs of long texts, which fill the short one;
3. what is left is decided by intersecting the sorted shingle arrays.

A large group of near copies would meet in every pair. So each node is first
tried against a few hubs of its size band, and only nodes that are still in
different groups are compared in full, in tiles of bounded size. Pairs inside
one group need no test, as they can't change the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.bit_filter import bit_filter, bits_for, in_filter
from marketpanel.llm.components import components
from marketpanel.llm.storage import release_shuffles, saved, small_batches
from marketpanel.llm.tokens import mix, text_blocks

SHINGLE_WORDS = 5
#: Bits of a short signature, and the fewest of a long one; a power of two.
SIGNATURE_BITS = 1024
#: Shingles that many texts share come last in the order in which rarity is
#: judged. At most this many are known to every task (8 bytes each); any choice
#: of them leaves the result the same.
COMMON_SHINGLES = 500_000
#: Shingles that a task holds while it looks for those that its texts share.
COUNTED_AT_ONCE = 4_000_000
#: Nodes in one half of a tile.
TILE = 1024
#: Hubs tried for each node, and how many of the likeliest are tested in full.
HUBS, TESTED = 6, 2


def _sets(batch: pa.RecordBatch, text: int) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    """Some rows at a time, with the sorted distinct shingles of each one's text."""
    for block in text_blocks(batch.column(text)):
        shingles, bounds = block.shingles(SHINGLE_WORDS)
        sets = (np.unique(shingles[bounds[i] : bounds[i + 1]]) for i in range(block.rows))
        yield batch.slice(block.first, block.rows), sets


def _node(shingles: np.ndarray) -> int:
    """A digest of the whole set; 0 for an empty one."""
    if len(shingles) == 0:
        return 0
    total = mix(np.array([np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5))) + np.uint64(len(shingles))], dtype=np.uint64))
    return int(total.view(np.int64)[0])


def _signature(shingles: np.ndarray, bits: int = SIGNATURE_BITS) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it."""
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _long_signature(shingles: np.ndarray) -> np.ndarray:
    """A signature with at least one bit for each shingle."""
    return _signature(shingles, max(SIGNATURE_BITS, 1 << len(shingles).bit_length()))


def common_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """The most frequent of the shingles that several different texts of one task share."""

    def count(waiting: dict[int, np.ndarray], held: int) -> pa.RecordBatch:
        """The shingles that more than two of the ``waiting`` sets hold; empties ``waiting`` to save memory."""
        found, end = np.empty(held, np.uint64), 0
        while waiting:
            shingles = waiting.popitem()[1]
            found[end : end + len(shingles)] = shingles
            end += len(shingles)
        found.sort()
        # One held by n sets equals the one two places on n - 2 times.
        often, counts = np.unique(found[2:][found[2:] == found[:-2]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(counts + 2)], ["shingle", "texts"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, np.ndarray] = {}
        held = 0
        for shingles in (s for batch in batches for _, sets in _sets(batch, 0) for s in sets):
            if waiting.setdefault(_node(shingles), shingles) is shingles:
                held += len(shingles)
            if held > COUNTED_AT_ONCE:
                yield count(waiting, held)
                held = 0
        yield count(waiting, held)

    counted = docs.select(text).mapInArrow(repeated, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("n"))
    with small_batches(docs.sparkSession):
        top = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return np.sort(top.column(0).to_numpy().astype(np.int64).view(np.uint64))


def _rarest(shingles: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first fifth, and one more, of a set in the order rare to common, then by digest.

    Returned apart: those that are not known to be common, and those that are.
    """
    length = len(shingles) - (4 * len(shingles) + 4) // 5 + 1 if len(shingles) else 0
    often = np.zeros(len(shingles), dtype=bool)
    if len(common) and length:
        often = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    # Copies, so that the whole set isn't kept for a part of it.
    rare = shingles[~often][:length].copy()
    return rare, shingles[often][: length - len(rare)].copy()


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _nodes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: ``key``, text digest, ``node``, ``n``, signatures and the listed shingles, ``rare`` and ``common``."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in (block for batch in batches for block in _sets(batch, 2)):
            nodes, sizes, signatures, long_signatures, lists = [], [], [], [], []
            for shingles in sets:
                nodes.append(_node(shingles))
                sizes.append(len(shingles))
                signatures.append(_signature(shingles))
                long_signatures.append(_long_signature(shingles))
                lists.append(_rarest(shingles, shared.value))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(signatures, pa.list_(pa.int64())),
                    pa.array(long_signatures, pa.list_(pa.int64())),
                    _lists([rare for rare, _ in lists]),
                    _lists([common for _, common in lists]),
                ],
                ["key", "text_digest", "node", "n", "signature", "long_signature", "rare", "common"],
            )

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_digest"), F.col(text).alias("text"))
    schema = (
        f"key {rows.schema['key'].dataType.simpleString()}, text_digest long, node long, n long, "
        "signature array<long>, long_signature array<long>, rare array<long>, common array<long>"
    )
    return rows.mapInArrow(describe, schema)


def _with_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """``node`` and ``shingles`` of the wanted nodes, each from one of its texts.

    A filter of bounded size tells the tasks which texts may be wanted, so that
    only those are read into sets and shuffled.
    """
    wanted = saved(wanted, "wanted_nodes")
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(wanted, "text_digest", bits_for(wanted.count())))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(shared.value, batch.column(1).to_numpy())))
            for rows, sets in _sets(batch, 2):
                shingles = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], shingles], ["key", "text_digest", "shingles"])

    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_digest"), F.col(text).alias("text"))
    sets = texts.mapInArrow(measure, f"key {texts.schema['key'].dataType.simpleString()}, text_digest long, shingles binary")
    same = sets["key"].eqNullSafe(wanted["key"]) & (sets["text_digest"] == wanted["text_digest"])
    return sets.join(wanted, same).select("node", "shingles").dropDuplicates(["node"])


def _band(n: Column) -> Column:
    """Sets of linked texts lie in the same or in neighbouring size bands."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.25)) + 1e-9).cast("int")


def _shortened(signature: Column, other: Column) -> Column:
    """``signature``, folded in half where it is the longer one: both halves together have the bits of a shorter one."""
    half = F.shiftright(F.size(signature), 1)
    folded = F.zip_with(F.slice(signature, F.lit(1), half), F.slice(signature, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(signature) > F.size(other), folded).otherwise(signature)


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that may link, with the largest possible overlap as a share of both sizes.

    Sets that link have signatures of equal length or one twice the other; any
    other pair has no bound and goes.
    """
    a, b = (nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("long_signature").alias(f"bits_{c}")) for c in "ab")
    bits = F.col("bits_a"), F.col("bits_b")
    differ = F.aggregate(
        F.zip_with(_shortened(*bits), _shortened(*reversed(bits)), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, x: total + x,
    )
    both = F.col("n_a") + F.col("n_b")
    bounded = pairs.join(a, "a").join(b, "b").select("a", "b", F.floor((both - differ) / 2).alias("bound"), both.alias("both"))
    return bounded.where("180 * bound >= 80 * both").select("a", "b", (F.col("bound") / F.col("both")).alias("share"))


def _turned(node: Column, turn: int) -> Column:
    """``node`` or its inverse in another order of all nodes, one for each ``turn``: nodes are digests, so any bits to flip do."""
    return node.bitwiseXOR(F.xxhash64(F.lit(turn)))


def _hub_pairs(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """For every node the likeliest of a few others that share a listed shingle and its size band."""
    banded = met.withColumn("band", _band(F.col("n")))
    hubs = banded.groupBy("shingle", "band").agg(
        *(F.min(_turned(F.col("node"), k)).alias(f"hub{k}") for k in range(HUBS))
    )
    # Over all its shingles, a node takes the first hub of each turn.
    taken = (
        banded.join(hubs, ["shingle", "band"])
        .groupBy(F.col("node").alias("a"))
        .agg(*(_turned(F.min(f"hub{k}"), k).alias(f"hub{k}") for k in range(HUBS)))
        .select("a", F.explode(F.array_distinct(F.array(*(f"hub{k}" for k in range(HUBS))))).alias("b"))
        .where("a != b")
    )
    best = F.slice(F.sort_array(F.collect_list(F.struct("share", "b")), False), 1, TESTED)
    return _likely(taken, nodes).groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets really are 0.8 alike."""
    pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = saved(_with_sets(docs, nodes.join(named, "node").select("node", "key", "text_digest"), key, text), "shingle_sets")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= 80 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return saved(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long"), "links")


def _unsettled(met: DataFrame, pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those rows of ``met`` whose node is in a group that one of ``pairs`` (``a``, ``b``) has with another one."""
    a, b = (groups.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
    roots = F.coalesce("root_a", "a"), F.coalesce("root_b", "b")
    apart = pairs.join(a, "a", "left").join(b, "b", "left").where(roots[0] != roots[1]).select(F.explode(F.array(*roots)).alias("root"))
    placed = met.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return placed.join(apart.distinct(), "root", "left_semi").select(*met.columns)


def _likeliest_links(found: np.ndarray) -> np.ndarray:
    """Of the columns (root, root, share, node, node), the likeliest that connect the same roots: fewer than there are roots."""
    found = found[:, np.lexsort((found[4], found[3], -found[2]))]
    roots, ends = np.unique(found[:2], return_inverse=True)
    ends, tree = ends.reshape(2, -1), np.arange(len(roots))
    kept, left = np.zeros(found.shape[1], dtype=bool), np.arange(found.shape[1])
    while len(left := left[tree[ends[0, left]] != tree[ends[1, left]]]):
        # Every tree takes its likeliest link to another one.
        x, y = tree[ends[:, left]]
        first = np.full(len(roots), found.shape[1])
        np.minimum.at(first, x, left)
        np.minimum.at(first, y, left)
        joined = np.flatnonzero(first < found.shape[1])
        kept[first[joined]] = True
        up = np.arange(len(roots))
        up[joined] = tree[ends[:, first[joined]]].sum(axis=0) - joined
        # Two trees that took the same link point at each other; the smaller one stays.
        both = up[up] == np.arange(len(roots))
        up[both] = np.minimum(up, np.arange(len(roots)))[both]
        while (up[up] != up).any():
            up = up[up]
        tree = up[tree]
    return found[:, kept]


def _distinct(found: np.ndarray) -> np.ndarray:
    """Of the columns (root, root, share, node, node), one for each two nodes."""
    found = found[:, np.lexsort((found[4], found[3]))]
    new = np.ones(found.shape[1], dtype=bool)
    new[1:] = (found[3:, 1:] != found[3:, :-1]).any(axis=0)
    return found[:, new]


def _open(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Those rows of ``met`` whose shingle is listed in different groups."""
    placed = met.join(groups, "node", "left").select("shingle", F.coalesce("root", "node").alias("root"))
    ends = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return met.join(ends.where("low != high").select("shingle"), "shingle", "left_semi")


def _apart(met: DataFrame, nodes: DataFrame, groups: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of nodes in different groups that share a listed shingle and may link.

    With ``nearest``, only the likeliest pairs that connect the same groups, as
    one link joins two groups: their number grows with the groups, not with
    the pairs of groups.
    """
    placed = met.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # A band meets itself and the next larger one: each node takes part in two rows of bands.
    banded = placed.withColumn("band", F.explode(F.array(_band(F.col("n")), _band(F.col("n")) - 1)))
    open_ = (
        banded.groupBy("shingle", "band")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("nodes"))
        .where("low != high")
        .select("shingle", "band", F.ceil(F.col("nodes") / TILE).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = (
        banded.join(open_, ["shingle", "band"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shingle", "band", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"), "node")
    )
    # A passage that the same texts share gives the same tile for each of its shingles; one is enough.
    members = tiles.groupBy("shingle", "band", "row", "column").agg(F.sort_array(F.collect_set("node")).alias("members"))
    named = members.select("members", F.xxhash64("members").alias("id"), F.xxhash64(F.lit(1), "members").alias("id2"))
    once = named.dropDuplicates(["id", "id2"]).select("id", "id2", F.explode("members").alias("node"))
    known = nodes.select("node", "n", "signature").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    gathered = (
        once.join(known, "node")
        .groupBy("id", "id2")
        .agg(F.collect_list(F.struct("node", "root", "n", "signature")).alias("tile"))
        .select("tile")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A pair meets again in other tiles, so what a task found so far is kept to the end and thinned out.
        found, thinned = np.zeros((5, 0), dtype=np.int64), 0
        for batch in batches:
            tiles = batch.column(0)
            node, root, n, signature = tiles.flatten().flatten()
            node, root, n = (np.asarray(x) for x in (node, root, n))
            bits = np.asarray(signature.flatten()).view(np.uint64).reshape(len(node), -1)
            sizes = np.diff(np.asarray(tiles.offsets))
            end = np.repeat(np.cumsum(sizes), sizes)
            # Every node with the next one of its tile, then with the second next, and so on, in all tiles at once.
            at, step = np.arange(len(node)), 1
            while len(at := at[at + step < end[at]]):
                for part in np.array_split(at, len(at) // 100_000 + 1):
                    part = part[root[part] != root[part + step]]
                    differ = np.bitwise_count(bits[part] ^ bits[part + step]).sum(axis=1, dtype=np.int64)
                    both = n[part] + n[part + step]
                    overlap = (both - differ) // 2
                    good = 180 * overlap >= 80 * both
                    if not good.any():
                        continue
                    x, y = part[good], part[good] + step
                    share = (overlap[good] * 1_000_000) // both[good]
                    roots, ends = np.sort([root[x], root[y]], axis=0), np.sort([node[x], node[y]], axis=0)
                    found = np.concatenate((found, [*roots, share, *ends]), axis=1)
                    if found.shape[1] > thinned + 200_000:
                        found = thin(found)
                        thinned = found.shape[1]
                        if thinned > 1_000_000:
                            yield pairs_of(found)
                            found, thinned = found[:, :0], 0
                step += 1
        yield pairs_of(thin(found))

    thin = _likeliest_links if nearest else _distinct
    columns = ["root_a", "root_b", "share", "a", "b"]

    def pairs_of(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], columns)

    found = gathered.mapInArrow(compare, ", ".join(f"{c} long" for c in columns))
    if nearest:
        likeliest = F.max(F.struct("share", "a", "b")).alias("of")
        found = found.groupBy("root_a", "root_b").agg(likeliest).select("of.*")
    return found.select("a", "b").distinct()


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after new ``links`` join some of them."""
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``text_digest``, Spark's xxhash64 of the text.

    ``component_id`` is the smallest key that links reach, the row's own
    included. A text with fewer than five words is one shingle; a null text or
    one without words has none, links with nothing and keeps its own key.
    Repeated keys stay separate rows; a group whose keys are all null gets null.
    """
    rows = saved(_nodes(docs, key, text), "shingle_lists")
    # Common shingles are known to be shared. The others are few to a shingle, so a window holds little.
    same = Window.partitionBy("shingle")
    rare = (
        rows.select(F.explode("rare").alias("shingle"), "node")
        .withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)})
        .where("low != high")
        .select("shingle", "node")
    )
    listed = rare.unionByName(rows.select(F.explode("common").alias("shingle"), "node")).distinct()
    met = saved(listed, "shared_shingles")
    nodes = saved(
        rows.where("n > 0")
        .join(met.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.min(F.struct("key", "text_digest", "n", "signature", "long_signature")).alias("of"))
        .select("node", "of.*"),
        "shingle_nodes",
    )
    met = met.join(nodes.select("node", "n"), "node")
    release_shuffles(docs.sparkSession)
    groups = components(_verified(_hub_pairs(met, nodes), nodes, docs, key, text))
    # One link joins two groups, so the likeliest pair of any two is tried first. Only groups that it leaves apart are compared in full.
    met = saved(_open(met, groups), "open_shingles")
    release_shuffles(docs.sparkSession)
    nearest = saved(_apart(met, nodes, groups, nearest=True), "nearest_pairs")
    groups = _joined(groups, _verified(_likely(nearest, nodes).select("a", "b"), nodes, docs, key, text))
    release_shuffles(docs.sparkSession)
    others = _apart(_unsettled(met, nearest, groups), nodes, groups, nearest=False)
    groups = _joined(groups, _verified(_likely(others, nodes).select("a", "b"), nodes, docs, key, text))
    placed = rows.select("key", "text_digest", "n", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = placed.where("n > 0").groupBy("root").agg(F.min("key").alias("first"))
    return placed.join(first, "root", "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("key")).alias("component_id"),
        "text_digest",
    )

"""Near duplicates by HyperMinHash sketches, confirmed on whole shingle sets.

A sketch has ``REGISTERS`` registers of 16 bits. Each has a hash function of its own and
keeps, of the smallest hash among a text's shingles, the number of leading zeros (6 bits)
and the 10 bits that follow the first one. Four registers make a band, and texts that
agree in a whole band are candidates.

Groups of candidates can be as large as a third of all documents, so their pairs are
never listed. Each group is compared with its most typical member, the one that shares
the most bands with others, which links nearly all of it. Members that this leaves out
are compared with the rest of the group by how each differs from the typical member. In
a large group, only those are compared that share one of their rarer differences; they
form groups of their own, which are treated alike. So no link between two candidates is
lost, and form letters that are all somewhat alike don't meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.texts import shingle_set
from ledgerlink.operators.graph import cut, linked_components

REGISTERS = 96
MANTISSA = 10
BLOCK = 4000  # members that are compared at a time,
BLOCK_SHINGLES = 4_000_000  # and how many differences they may have together
LEVELS = 4
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (2, REGISTERS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The bands of a non-empty shingle set: four 16-bit registers in each 64-bit number."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096] * _FACTORS[0] + _FACTORS[1]).min(axis=1), out=least)
    bits = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 64) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA)) & np.uint64(2**MANTISSA - 1)
    return ((np.minimum(zeros, np.uint64(63)) << np.uint64(MANTISSA)) | mantissa).astype("<u2").view("<i8")


def estimate(bands: Column, other: Column, size: Column, other_size: Column) -> Column:
    """Likeness of two sets from their sketches, without the registers that agree by chance.

    Two unrelated sets of ``n`` and ``m`` shingles agree in a register with a chance of
    about ``nm / (n + m)**2`` times the mean width of a register's cells, relative to
    the smallest hash.
    """
    def equal(x: Column) -> Column:
        return sum((F.shiftrightunsigned(x, 16 * i).bitwiseAND(F.lit(65535)) == 0).cast("int") for i in range(4))

    differing = F.zip_with(bands, other, lambda x, y: x.bitwiseXOR(y))
    share = F.aggregate(differing, F.lit(0), lambda total, x: total + equal(x)) / REGISTERS
    by_chance = 0.7213 * 2.0**-MANTISSA * size * other_size / ((size + other_size) * (size + other_size))
    return (share - by_chance) / (1 - by_chance)


def _similar(common: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + sizes - common)


def _sketches(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(sketch(shingles) if len(shingles) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "digest", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(
        run, "id long, size long, digest binary, bands array<long>"
    )


def _sharing_a_band(sets: DataFrame) -> DataFrame:
    """``key, id, members``: the groups of sets that agree in a band, and their sizes."""
    banded = sets.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("key"))
    return banded.join(banded.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "key")


def _with_typical(shared: DataFrame) -> DataFrame:
    """``hub, id``: the typical member of each group of ``shared`` with every member, itself included."""
    typical = shared.groupBy("id").agg(F.sum("members").alias("links"))
    hubs = shared.join(typical, "id").groupBy("key").agg(F.max(F.struct("links", (-F.col("id")).alias("id"))).alias("hub"))
    return shared.join(hubs, "key").select((-F.col("hub.id")).alias("hub"), "id").distinct()


def _widest(pairs: DataFrame) -> DataFrame:
    """``pairs`` without the groups whose members all stand in one larger group.

    Every pair of such members meets in the larger group, so their texts need not be
    brought together a second time. Of equal groups the one with the smallest hub stays.
    """
    counted = pairs.join(pairs.groupBy("hub").agg(F.count(F.lit(1)).alias("members")), "hub")
    of_member = cut(counted.groupBy("id").agg(
        F.collect_list("hub").alias("hubs"), (-F.max(F.struct("members", (-F.col("hub")).alias("hub")))["hub"]).alias("widest")
    ))
    wider = of_member.where("widest != id").select(F.col("id").alias("hub"), "widest")
    contained = (
        of_member.select("hubs", F.explode("hubs").alias("hub")).join(wider, "hub")
        .groupBy("hub").agg(F.bool_and(F.array_contains("hubs", F.col("widest"))).alias("contained")).where("contained")
    )
    return of_member.select(F.explode("hubs").alias("hub"), "id").join(contained.select("hub"), "hub", "left_anti")


def _candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """``hub, id, members``: typical members of groups that agree in a band, with every member.

    A pair that is alone in its group and far from alike by its sketches is left out:
    five standard deviations below the asked similarity.
    """
    pairs = _widest(_with_typical(cut(_sharing_a_band(sets))))
    pairs = cut(pairs.join(pairs.groupBy("hub").agg(F.count(F.lit(1)).alias("members")), "hub"))
    floor = similarity - 5 * (similarity * (1 - similarity) / REGISTERS) ** 0.5
    member, hub = sets.select("id", "size", "bands"), sets.select(*(F.col(c).alias(f"hub_{c}") for c in ("id", "size", "bands")))
    likely = (
        pairs.where("members = 2 and hub != id").join(member, "id").join(hub, F.col("hub") == F.col("hub_id"))
        .where(estimate(F.col("bands"), F.col("hub_bands"), F.col("size"), F.col("hub_size")) >= floor)
    )
    alone = pairs.where("members = 2").join(likely.select("hub"), "hub", "left_semi")
    return pairs.where("members > 2").unionByName(alone)


def _with_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the columns of their ``members``; large groups are dealt into ``parts``."""
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    dealt = pairs.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return members.join(dealt, "id")


def _in_each_part(hub_rows: DataFrame) -> DataFrame:
    return hub_rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")


def _packed(docs: DataFrame) -> DataFrame:
    """``id, length, packed``: texts compressed for the shuffles; a null counts as empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = [(text.as_py() or "").encode("utf-8") for text in batch.column(1)]
            packed = pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), packed], names=["id", "length", "packed"])

    return docs.select("id", "text").mapInArrow(pack, "id long, length long, packed binary")


def _beside_hub(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``hub, part, id, base, member, length, packed``, sorted so that each part begins with its hub's texts.

    Large groups are dealt into parts. The hub is in all of them, and a ``member`` of one.
    ``base`` tells the hub's texts apart if its id is repeated; other rows have none.
    """
    parts = F.ceil(F.col("members") / BLOCK)
    dealt = pairs.select("hub", "id", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("own"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    placed = dealt.select("hub", "id", "own", F.explode(F.when(F.col("hub") == F.col("id"), every).otherwise(F.array("own"))).alias("part"))
    base = F.when(F.col("hub") == F.col("id"), F.xxhash64("packed"))
    return (
        _packed(docs).join(placed, "id").select("hub", "part", "id", base.alias("base"), (F.col("part") == F.col("own")).alias("member"), "length", "packed")
        .repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("base").isNull())
    )


def _compare_with_hub(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """``hub, base, id, size, linked, differences``: the shingles that only one of the two has.

    Those that the hub lacks come first, as they are the rarer ones in the group. Each
    text is moved to its hub once and not stored on the way.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for *row, length, packed in zip(*batch.columns):
                text = codec.decompress(packed.as_py(), length.as_py(), asbytes=True).decode("utf-8") if length.as_py() else ""
                shingles = shingle_set(text, words)
                if len(shingles):
                    yield *(x.as_py() for x in row), shingles

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hubs: dict[int, np.ndarray] = {}
        for (hub, _, is_hub), group in groupby(rows(batches), lambda row: (row[0], row[1], row[3] is not None)):
            if is_hub:
                group = list(group)
                hubs = {base: shingles for *_, base, _, shingles in group}
            for _, _, id_, _, member, own in group:
                for base, hub_set in hubs.items() if member else ():
                    only = np.setxor1d(own, hub_set, assume_unique=True)
                    common = (len(own) + len(hub_set) - len(only)) // 2
                    of_hub = np.isin(only, hub_set, assume_unique=True)
                    differences = np.concatenate((only[~of_hub], only[of_hub])).view(np.int64)
                    yield hub, base, id_, len(own), bool(_similar(common, len(own), len(hub_set), percent)), differences

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = compare(batches)
        while found := list(islice(compared, 256)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*found), (*[pa.int64()] * 4, pa.bool_(), pa.list_(pa.int64())))],
                names=["hub", "base", "id", "size", "linked", "differences"],
            )

    return _beside_hub(docs, pairs).mapInArrow(
        run, "hub long, base long, id long, size long, linked boolean, differences array<long>"
    )


def _compare_with_new_hub(compared: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The same columns as ``compared`` for new ``pairs`` within its groups.

    Two texts differ in what their differences to a common hub don't share, so no text is
    read again.
    """
    members = compared.select("id", F.xxhash64("hub", "base").alias("group"), "size", "differences")
    rows = cut(_with_members(members, pairs))
    hubs = _in_each_part(rows.where("hub = id").select(
        "hub", "parts", "group", F.xxhash64("group", "differences").alias("base"), F.col("size").alias("hub_size"),
        F.col("differences").alias("of_hub"),
    ))
    only = F.concat(F.array_except("differences", "of_hub"), F.array_except("of_hub", "differences"))
    common = F.floor((F.col("size") + F.col("hub_size") - F.size("differences")) / 2)
    linked = 100 * common >= percent * (F.col("size") + F.col("hub_size") - common)
    return (
        rows.join(hubs, ["hub", "part", "group"]).select("hub", "base", "id", "size", "hub_size", only.alias("differences"))
        .select("hub", "base", "id", "size", linked.alias("linked"), "differences")
    )


def _open_groups(compared: DataFrame) -> DataFrame:
    """Groups with members that are not linked to their hub, and how many ``blocks`` they fill."""
    return compared.groupBy("hub", "base").agg(
        F.count(F.lit(1)).alias("members"), F.sum((~F.col("linked")).cast("int")).alias("open"),
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum(F.size("differences")) / BLOCK_SHINGLES)).alias("blocks"),
    ).where("open > 0 and members > 2").select("hub", "base", "blocks")


def _sharing_a_difference(compared: DataFrame, percent: int) -> DataFrame:
    """``key, id, members``: smaller groups that hold every link which the hubs leave out.

    Linked texts of ``n`` shingles and more differ in at most ``reach = n * (100 - percent)
    / percent`` of them, and so do their differences to a common hub. If both list their
    differences in one order, the first ``reach + 1`` of the longer list and the first
    ``reach / 2 + 1`` of the shorter one therefore have one in common, provided that the
    lists overlap at all; they do if one of the texts is not linked to the hub.
    """
    reach = F.floor(F.col("size") * (100 - percent) / percent).cast("int")
    first = compared.select(
        "id", "hub", "base", "linked", reach.alias("reach"), F.posexplode(F.slice("differences", F.lit(1), reach + 1)).alias("place", "shingle")
    ).select("id", "linked", (F.col("place") <= F.col("reach") / 2).alias("early"), F.xxhash64("hub", "base", "shingle").alias("key"))
    groups = first.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.bool_or("early").alias("early"), F.bool_and("linked").alias("closed")
    ).where("members > 1 and early and not closed")
    return first.select("key", "id").join(groups.select("key", "members"), "key")


def _links_in_blocks(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: links of members that are not linked to their hub.

    Blocks of such members meet all blocks of their group. Two members' common shingles
    follow from their sizes and from how their differences to the hub overlap. Of the
    links found, a block keeps as many as connect the same members.
    """
    member = F.struct("id", "size", "linked", "differences")
    blocks = (
        compared.join(groups, ["hub", "base"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .groupBy("hub", "base", "block").agg(F.collect_list(member).alias("members"))
    )
    rest = blocks.select("hub", "base", F.filter("members", lambda m: ~m["linked"]).alias("rest")).where(F.size("rest") > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [pair for rest, members in zip(*batch.columns) for pair in _block_links(rest.values, members.values, percent)]
            columns = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["src", "dst"])

    return rest.join(blocks, ["hub", "base"]).select("rest", "members").mapInArrow(run, "src long, dst long")


def _links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``src, dst``: enough links between candidates to connect all that are linked.

    Groups of one block are finished at once. Members of larger ones are grouped anew by
    shared differences, up to ``LEVELS`` times; what is still large then is compared
    block by block.
    """
    found = []
    pairs = _candidates(sets, percent / 100)
    compared = cut(_compare_with_hub(docs, pairs, words, percent))
    for level in range(1, LEVELS + 1):
        groups = cut(_open_groups(compared))
        large = groups.where("blocks > 1")
        done = level == LEVELS or large.isEmpty()
        found.append(compared.where("linked and hub != id").select(F.col("hub").alias("src"), F.col("id").alias("dst")))
        found.append(_links_in_blocks(compared, groups if done else groups.where("blocks = 1"), percent))
        if done:
            break
        rest = compared.join(large, ["hub", "base"])
        compared = cut(_compare_with_new_hub(rest, _with_typical(cut(_sharing_a_difference(rest, percent))), percent))
    return reduce(DataFrame.unionByName, found)


def _block_links(rest: pa.StructArray, members: pa.StructArray, percent: int) -> Iterator[tuple[int, int]]:
    def columns(block: pa.StructArray):
        sets = [x.values.to_numpy() for x in block.field("differences")]
        return block.field("id").to_numpy(), block.field("size").to_numpy(), sets

    ids, sizes, sets = columns(members)
    lengths = np.array([len(x) for x in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    joined: dict[int, int] = {}

    def root(i: int) -> int:
        while joined.setdefault(i, i) != i:
            joined[i] = i = joined[joined[i]]
        return i

    linked = members.field("linked").to_numpy(zero_copy_only=False)
    for own, size, own_set in zip(*columns(rest)):
        first, last = np.searchsorted(values, own_set, "left"), np.searchsorted(values, own_set, "right")
        several = last > first
        places = np.concatenate([np.arange(a, b) for a, b in zip(first[several], last[several])] or [np.empty(0, int)])
        overlap = np.bincount(owners[places], minlength=len(ids))
        common = (size + sizes - (len(own_set) + lengths - 2 * overlap)) // 2
        near = np.flatnonzero(_similar(common, size, sizes, percent) & (ids != own))
        to_hub = near[linked[near]][:1]  # all of these are linked through the hub
        for other in ids[np.concatenate((to_hub, near[~linked[near]]))].tolist():
            if root(int(own)) != root(other):
                joined[root(other)] = root(int(own))
                yield int(own), other


def near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that a document
    reaches through links, and the document with that id is kept. Equal sets are one
    member of the search, however many documents have them. Texts without words are
    linked with nothing. Rows that repeat an id count as one document with several
    texts; rows without an id stand alone and are kept.

    A pair at the threshold shares no band with a chance of 3 in a million at 80 percent
    and 2 in a hundred million at 85.
    """
    sketches = cut(_sketches(docs, words, id_col, text_col))
    sets = cut(
        sketches.where("size > 0 and id is not null").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    )
    links = _links(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), sets, words, percent)
    # documents that repeat an id have several sets under it
    first = sketches.where("size > 0 and id is not null").join(sets.select("digest", F.col("id").alias("first")), "digest")
    links = links.unionByName(first.where("id != first").groupBy("id").agg(F.min("first").alias("src"), F.max("first").alias("dst")).where("src != dst").select("src", "dst"))
    components = linked_components(links).withColumnRenamed("id", "first")
    found = sets.select("digest", F.col("id").alias("first")).join(components, "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    grouped = F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return (
        sketches.join(found, "digest", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), grouped.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of :func:`near_copies`."""
    found = near_copies(docs, words, percent, id_col, text_col)
    return docs.join(found.where(~F.col("kept")).select(id_col), id_col, "left_anti").select(*(f"`{c}`" for c in docs.columns))

"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

1. A first pass over the texts gives each document's set size, a digest of its set and its
   prefix: so many shingles that two sets similar enough must share one. Shingles
   that are frequent within a task's documents come last in the order that defines the prefix, so
   common passages rarely bring documents together.
2. Documents with the same set count as one. For every prefix shingle held by several sets, all
   of them join the neighbourhood of its smallest holder. Any two similar sets meet in one.
3. Most sets of a neighbourhood only share a common passage. So short sketches meet first: a set's sketch has a bit for each
   of a few hundred places, which says whether an odd number of its shingles fall there. Two sketches can't differ in more
   places than their sets do in shingles, so sets whose sketches differ too much are never sent on, and no link is lost.
4. The texts of each group of sets that may be similar are searched by T-occurrence: an inverted index is built over
   their shingles, the short lists are merged, the long ones are probed by binary search for
   what is left (DivideSkip), and sets that reach the required overlap are linked. Sets
   already connected aren't compared again, so a group gives at most one link for each set.
5. Links become components.

A large neighbourhood or group is cut into blocks, each pair of which is compared by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplens.llm.graph import connected_components
from shoplens.llm.text_arrays import list_column, shingle_sets, text_slices
from shoplens.session import run_folder

#: Shingles that one search may hold: about 30 MB.
SEARCH_SHINGLES = 1 << 22
#: Shingles whose sketches are compared at once: their sketches take about 8 MB.
SKETCHED_SHINGLES = 1 << 24
#: Most frequent shingles that the prefix order knows of. Leaving one out costs time, not results.
FREQUENT = 1 << 18


def frequent_shingles(docs: DataFrame, length: int, repeats: int = 2) -> np.ndarray:
    """The most frequent shingles of all texts, at most ``FREQUENT``: each occurs in ``repeats`` texts of one slice or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                shingles, number = np.unique(shingle_sets(texts, length)[0], return_counts=True)
                often = number >= repeats
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(number[often])], ["shingle", "n"])

    top = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle")
    return np.sort(np.array([row.shingle for row in top.limit(FREQUENT).collect()], np.int64).view(np.uint64))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of 64 places or more, at least as many as there are ``shingles``: whether an odd number of them fall there."""
    places = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles >> np.uint64(20)) & np.uint64(places - 1), minlength=places) & 1, bitorder="little").tobytes()


def set_prefixes(docs: DataFrame, length: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id, size, digest, sketch, rare, common`` of each document's shingle set; the last two are its prefix."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                shingles, bounds = shingle_sets(texts, length)
                place = np.searchsorted(known.value, shingles)
                often = np.zeros(len(shingles), bool)
                if len(known.value):
                    often = known.value[np.minimum(place, len(known.value) - 1)] == shingles
                rare, common, digests, sketches = [], [], [], []
                for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own, known_own = shingles[low:high], often[low:high]
                    size = high - low
                    needed = size - -(-percent * size // 100) + 1 if size else 0
                    rare.append(own[~known_own][:needed])
                    common.append(own[known_own][:needed - len(rare[-1])])
                    sketches.append(parity_sketch(own) if size else b"")
                    digests.append(int(own.sum()) * 0x9E3779B97F4A7C15 + int(np.bitwise_xor.reduce(own)) & (1 << 64) - 1 if size else 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.first:texts.last], pa.array(np.diff(bounds)), pa.array(np.array(digests, np.uint64).view(np.int64)),
                     pa.array(sketches, pa.binary()), *(list_column(np.concatenate(parts), np.cumsum([0, *map(len, parts)])) for parts in (rare, common))],
                    ["id", "size", "digest", "sketch", "rare", "common"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(prefixes, f"id {id_type}, size long, digest long, sketch binary, rare array<long>, common array<long>")


def neighbourhoods(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``hub, id, size``: sets that hold a prefix shingle of ``hub``, the smallest of the shingle's holders.

    Sets without another of similar size in the neighbourhood are left out. The others are looked for in what ``folder`` holds then.
    """
    # Few sets hold a rare shingle: one pass over its holders in order is enough. Those of a common one may be a good part of all.
    order = Window.partitionBy("shingle").orderBy("id")
    rare = (sets.select("id", "size", F.explode("rare").alias("shingle"))
            .select("id", "size", F.first("id").over(order).alias("hub"), F.first("size").over(order).alias("hub_size")).where("hub != id")
            .select("hub", F.inline(F.array(F.struct("id", "size"), F.struct(F.col("hub").alias("id"), F.col("hub_size").alias("size"))))))
    held = sets.select("id", "size", F.explode("common").alias("shingle"))
    hubs = held.groupBy("shingle").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last").drop("last")
    members = rare.union(held.join(hubs, "shingle").select("hub", "id", "size")).distinct()
    # Sizes of similar sets fall into one class or two neighbouring ones; a set alone in these has nothing to be compared with.
    members = members.withColumn("class", F.floor(F.log("size") / (1.0001 * math.log(100 / percent))) if percent < 100 else F.col("size"))
    members.write.parquet(folder)
    members = sets.sparkSession.read.parquet(folder)
    near = F.explode(F.array(F.col("class") - 1, "class", F.col("class") + 1))
    company = (members.groupBy("hub", "class").agg(F.count("*").alias("n")).select("hub", near.alias("class"), "n")
               .groupBy("hub", "class").agg(F.sum("n").alias("n")).where("n > 1"))
    return members.join(company, ["hub", "class"], "left_semi").select("hub", "id", "size")


def possible_groups(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """A group number for each set: sets that may be similar by their sketches are in one group, and a set without such a partner has -1."""
    order = np.argsort(sizes, kind="stable")
    widths = np.array([len(sketches[i]) for i in order])
    by_width = {int(width): order[widths == width] for width in np.unique(widths)}
    matrices = {width: np.frombuffer(b"".join(sketches[i] for i in rows), np.uint64).reshape(len(rows), -1) for width, rows in by_width.items()}
    group, paired = np.arange(len(sizes)), np.zeros(len(sizes), bool)
    for width, rows in by_width.items():
        own = matrices[width]
        for other in (width // 2, width):  # sizes of similar sets differ by a third at most, so their widths by one step
            if other not in matrices:
                continue
            # Halves laid on each other are the sketch with half as many places.
            compared = own if other == width else own[:, :own.shape[1] // 2] ^ own[:, own.shape[1] // 2:]
            others, other_sizes = by_width[other], sizes[by_width[other]]
            first = np.searchsorted(other_sizes, -(-percent * sizes[rows] // 100))
            for at, row in enumerate(rows.tolist()):
                low, high = first[at], at if other == width else len(others)
                if low >= high:
                    continue
                apart = np.bitwise_count(matrices[other][low:high] ^ compared[at]).sum(axis=1, dtype=np.int64)
                found = others[low:high][(100 + percent) * apart <= (100 - percent) * (sizes[row] + other_sizes[low:high])]
                if len(found):
                    paired[row] = paired[found] = True
                    joined = np.unique(group[found])
                    joined = joined[joined != group[row]]
                    if len(joined):
                        group[np.isin(group, joined)] = group[row]
    return np.where(paired, group, -1)


def possible_partners(members: DataFrame, percent: int) -> DataFrame:
    """``hub, id, size`` of sets that may be similar to another of their search; ``hub`` is the smallest id of those that may be connected.

    ``members`` has ``search, id, size, sketch`` and is dealt out and sorted by search.
    """

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last search, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            keys = table["search"].combine_chunks()
            starts = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)))
            yield from searches(table.slice(0, starts[-1]), starts)
            held = table.slice(starts[-1])
        if held:
            yield from searches(held, np.array([0, len(held)]))

    def searches(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, sizes, sketches = table["id"].to_pylist(), table["size"].to_numpy(), table["sketch"].to_pylist()
        hubs, rows = [], []
        for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
            groups = possible_groups(sizes[low:high], sketches[low:high], percent).tolist()
            smallest = {}
            for group, own in zip(groups, ids[low:high]):
                smallest[group] = min(own, smallest.get(group, own))
            found = [i for i, group in enumerate(groups) if group >= 0]
            hubs += [smallest[groups[i]] for i in found]
            rows += [low + i for i in found]
        id_type = table.schema.field("id").type
        yield pa.RecordBatch.from_arrays([pa.array(hubs, id_type), pa.array([ids[i] for i in rows], id_type), pa.array(sizes[rows])], ["hub", "id", "size"])

    id_type = members.schema["id"].dataType.simpleString()
    return members.mapInArrow(screen, f"hub {id_type}, id {id_type}, size long").distinct()


def in_searches(near: DataFrame, shingles: int) -> DataFrame:
    """``id, search, block, size``: the sets of each ``hub``, or of each pair of its blocks if they hold more ``shingles`` than one task should."""
    weights = near.groupBy("hub").agg(F.sum("size").alias("weight"))
    blocks = F.when(F.col("weight") <= shingles, 1).otherwise(F.ceil(2 * F.col("weight") / shingles).cast("int"))
    return (near.join(weights, "hub").withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", F.struct("hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("search"), "block", "size"))


def search_links(sets: list[np.ndarray], percent: int, apart: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar ``sets`` (sorted distinct shingles), by T-occurrence search with DivideSkip.

    Each set queries an inverted index of all sets. ``apart`` gives each set's block: sets of one block aren't compared, if there are two.
    """
    order = np.argsort([len(own) for own in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = np.argsort(flat, kind="stable")
    flat, owner = flat[by_shingle], owner[by_shingle]  # owners rise within each list
    heads = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    ends = np.append(heads[1:], len(flat))
    lists = np.empty(len(flat), np.int64)
    lists[by_shingle] = np.repeat(np.arange(len(heads)), ends - heads)
    bounds = np.append(0, np.cumsum(sizes))
    group, links = np.arange(len(sets)), []
    blocks = apart[order] if apart is not None and len(set(apart.tolist())) > 1 else None
    for query in range(1, len(sets)):
        own = lists[bounds[query]:bounds[query + 1]]
        own = own[ends[own] - heads[own] > 1]
        size = sizes[query]
        smallest = -(-percent * size // 100)  # of a set that can be similar; larger sets query this one
        if len(own) < smallest:
            continue
        own = own[np.argsort(ends[own] - heads[own], kind="stable")]
        longest = ends[own[-1]] - heads[own[-1]]
        probed = min(smallest - 1, int(smallest / (0.2 * np.log2(longest) + 1)))
        merged = np.concatenate([owner[heads[i]:ends[i]] for i in own[:len(own) - probed].tolist()])
        counts = np.bincount(merged[merged < query], minlength=query)
        # Of set sizes a and b, the overlap must reach p (a + b) / (100 + p).
        required = -(-percent * (size + sizes[:query]) // (100 + percent))
        open_ = (counts >= np.maximum(required - probed, 1)) & (sizes[:query] >= smallest) & (group[:query] != group[query])
        if blocks is not None:
            open_ &= blocks[:query] != blocks[query]
        found = np.flatnonzero(open_)
        for i in own[len(own) - probed:].tolist() if len(found) else ():
            at = heads[i] + np.searchsorted(owner[heads[i]:ends[i]], found)
            counts[found] += owner[np.minimum(at, ends[i] - 1)] == found
        for other in found[counts[found] >= required[found]].tolist():
            if group[other] != group[query]:
                group[group == group[other]] = group[query]
                links.append((int(order[query]), int(order[other])))
    return links


def neighbourhood_links(members: DataFrame, length: int, percent: int) -> DataFrame:
    """``a, b``: links within each search; ``members`` has ``search, block, id, text`` and is dealt out and sorted by search."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, ids, blocks, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            pairs = search_links(sets, percent, np.array(blocks)) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[pair[side]] for pair in pairs], id_type) for side in (0, 1)], ["a", "b"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            searches, own_blocks, own_ids = (batch.column(name).to_pylist() for name in ("search", "block", "id"))
            for texts in text_slices(batch.column("text")):
                shingles, bounds = shingle_sets(texts, length)
                for i, row in enumerate(range(texts.first, texts.last)):
                    if searches[row] != search:
                        if len(sets) > 1:
                            yield links()
                        search, ids, blocks, sets = searches[row], [], [], []
                    ids.append(own_ids[row])
                    blocks.append(own_blocks[row])
                    sets.append(shingles[bounds[i]:bounds[i + 1]].copy())
        if len(sets) > 1:
            yield links()

    id_type = members.schema["id"].dataType.simpleString()
    return members.mapInArrow(link, f"a {id_type}, b {id_type}")


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` of each document: its set's size and the smallest id that links lead to.

    Two documents are linked if their sets of ``length``-word shingles have a Jaccard similarity of ``percent`` / 100 or more. ASCII letters are
    lower-cased and words end at ASCII white space. A text with fewer words has its whole sequence as its only shingle; an empty or
    NULL text has none and is linked with nothing. Rows without an id are left out, and rows that repeat an id give one row, by
    the text with the largest set. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    folder = run_folder(spark, "ngram-join")
    set_prefixes(texts, length, percent, frequent_shingles(texts, length)).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    firsts = sets.where("size > 0").groupBy("digest", "size").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    copies = (sets.select("id", "digest", "size").join(firsts, ["digest", "size"]).where("id != first")
              .select("id", F.col("first")).distinct())
    # These joins shuffle at every size: their small sides grow with the documents.
    distinct = sets.where("size > 0").drop("sketch").join(copies.hint("merge"), "id", "left_anti")
    neighbourhoods(distinct, percent, f"{folder}/members").write.parquet(f"{folder}/neighbourhoods")
    near = in_searches(spark.read.parquet(f"{folder}/neighbourhoods"), SKETCHED_SHINGLES).withColumn("search", F.xxhash64("search"))
    sketched = near.join(sets.select("id", "size", "sketch").distinct(), ["id", "size"]).select("search", "id", "size", "sketch")
    possible_partners(sketched.repartition("search").sortWithinPartitions("search"), percent).write.parquet(f"{folder}/partners")

    cells = in_searches(spark.read.parquet(f"{folder}/partners"), SEARCH_SHINGLES)
    members = cells.hint("merge").join(texts, "id").repartition("search").sortWithinPartitions("search")
    links = neighbourhood_links(members, length, percent)
    components = connected_components(links.union(copies.select("id", "first")))
    sizes = sets.groupBy("id").agg(F.max("size").alias("n_shingles"))
    return (sizes.join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Join documents whose sets of five-word shingles overlap by at least 80 %, and group them.

Two sets so alike must share one of their first shingles, if both are put in the same order: the first fifth is
enough. The order puts shingles of many documents last, so a common passage alone brings nobody together. Documents
that share a first shingle are candidates. They are compared by size, then by how many shingles each has in hashed bins, which
bounds the overlap from above in less than a bit a shingle, and only then by their sorted shingles. In a large corpus most
candidates share a common phrase and nothing else, so what is moved to compare them has to be small.

A group of thousands of near copies would give millions of pairs, so no step returns pairs. Each document is first held
against one leader per shingle, which brings most such groups together in few comparisons. Where a shingle is shared by
documents that are still apart, these are compared in tiles: documents of one size band with those of the same or the next
one. A tile returns only the links that join two groups. The families found so far hold every pair that may be alike. Each
family's sets then meet once and are compared exactly, except where two documents are already linked through others. Large
families are cut into size bands and blocks, so that no task holds more than some million shingles.

Documents with equal sets are one node. With fewer than five words the whole sequence is one shingle. Without words or
text a document has no shingles and links with nothing. Rows with equal id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speaklake.llm.components import Groups, components, merged_components
from speaklake.llm.repeats import NO_ID, Places, identified, matched, part_of, scattered, shares, with_places
from speaklake.llm.words import Texts, mixed, runs_of, split_words, text_chunks
from speaklake.operators.materialize import keep

SHINGLE, PERCENT = 5, 80
FREQUENT, OFTEN = 50_000, 0.002  # shingles to put last: at most so many, each in so large a share of some task's documents
BAND = (100 / PERCENT) ** 4  # largest over smallest size in a band; alike sets differ by the fourth root of it at most
PAIRS = 2_000_000  # looked at together
TILE = 4_000_000  # shingles of a family that are compared in one task, 8 bytes each
MARKS = 2**26


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs of a chunk, sorted."""
    words = split_words(texts, fold=True)
    key, at = runs_of(words, SHINGLE)
    row = words.row[at]
    length = np.bincount(words.row, minlength=len(texts.bounds) - 1)
    begin = np.cumsum(length) - length
    for n in range(1, SHINGLE):
        short = np.flatnonzero(length == n)
        whole = np.full(len(short), n, np.uint64)
        for i in range(n):
            whole = mixed(whole + words.key[begin[short] + i])
        row, key = np.concatenate([row, short]), np.concatenate([key, whole])
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))[: len(row)]
    return row[new], key[new]


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of many documents and their rank by frequency. This only sets an order: any set gives right results."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            key = np.concatenate([np.empty(0, np.uint64), *(shingles(t)[1] for t in text_chunks(b.column("text")))])
            keys, counts = np.unique(key, return_counts=True)
            many = counts >= max(3, OFTEN * b.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys[many].view(np.int64)), pa.array(counts[many])], ["key", "n"])

    found = (docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow())
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], (len(keys) - order).astype(np.uint64)


def first_shingles(row: np.ndarray, key: np.ndarray, n: int, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle and place of the first shingles of each text, of which two alike texts must share one."""
    keys, ranks = frequent
    rank = np.zeros(len(key), np.uint64)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        rank = np.where(keys[at] == key, ranks[at], 0)
    order = np.lexsort((key, rank, row))
    size = np.bincount(row, minlength=n)
    place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
    first = place < (size - (-(-PERCENT * size // 100)) + 1)[row]
    return row[first], key[order][first], place[first]


def nodes_of(row: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint of each text's set; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(key)))
    bounds = np.searchsorted(row, np.arange(n + 1))
    return np.where(np.diff(bounds) > 0, mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)), 0).view(np.int64)


def signatures(row: np.ndarray, key: np.ndarray, n: int) -> list[bytes]:
    """Per text the number of its shingles in each of some hashed bins, modulo 16 and two to a byte. There are 32 bins, or
    the power of two from an eighth to a quarter of the shingles if that is more."""
    size = np.bincount(row, minlength=n)
    bins = 2 ** np.maximum(np.ceil(np.log2(np.maximum(size, 1) / 8)), 5).astype(np.int64)
    start = np.append(0, np.cumsum(bins))
    counts = np.bincount(start[row] + (key % bins[row].astype(np.uint64)).astype(np.int64), minlength=start[-1]).astype(np.uint8) & 15
    packed = (counts[::2] | counts[1::2] << 4).tobytes()
    return [packed[i // 2: j // 2] for i, j in zip(start[:-1], start[1:], strict=True)]


def may_link(n: np.ndarray, m: np.ndarray, a: np.ndarray, b: np.ndarray, signature: list[bytes]) -> np.ndarray:
    """Whether sets of n and m shingles can be alike, given the places of their signatures: where a bin's counts differ, one
    set has as many shingles that the other lacks, or more. Of two lengths, the longer signature is folded to the shorter."""
    length = np.array([len(x) for x in signature], np.int64)
    shorter, out = np.minimum(length[a], length[b]), np.zeros(len(a), bool)
    for size in np.unique(shorter):
        pairs = np.flatnonzero(shorter == size)
        used = np.unique(np.concatenate([a[pairs], b[pairs]]))
        rows = np.empty((len(used), 2 * size), np.uint8)
        for folds in np.unique(length[used]) // size:
            own = length[used] == folds * size
            whole = np.frombuffer(b"".join(signature[i] for i in used[own]), np.uint8).reshape(own.sum(), folds, size)
            rows[own] = np.concatenate([(whole & 15).sum(1, dtype=np.uint8), (whole >> 4).sum(1, dtype=np.uint8)], axis=1)
        for part in np.array_split(pairs, len(pairs) * size // 2_000_000 + 1):
            x, y = (rows[np.searchsorted(used, side[part])] for side in (a, b))
            x -= y
            x &= 15
            apart = np.minimum(x, 16 - x).sum(1, dtype=np.int64)
            most = (n[part] + m[part] - apart) // 2
            out[part] = 100 * most >= PERCENT * (n[part] + m[part] - most)
    return out


def summaries(docs: DataFrame) -> DataFrame:
    """doc, tie, node (fingerprint of the set), n (its size) and signature of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for texts in text_chunks(b.column("text")):
                n = len(texts.bounds) - 1
                row, key = shingles(texts)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc").slice(texts.first, n), b.column("tie").slice(texts.first, n), pa.array(nodes_of(row, key, n)),
                     pa.array(np.bincount(row, minlength=n)), pa.array(signatures(row, key, n), pa.binary())],
                    ["doc", "tie", "node", "n", "signature"])

    return docs.mapInArrow(measure, "doc long, tie int, node long, n long, signature binary")


def shared_firsts(docs: DataFrame, buckets: int, parts: int) -> DataFrame:
    """The first shingles that several documents have: key, doc, tie."""
    frequent = frequent_shingles(docs)

    def find(b: pa.RecordBatch) -> Iterator[Places]:
        for texts in text_chunks(b.column("text")):
            row, key, place = first_shingles(*shingles(texts), len(texts.bounds) - 1, frequent)
            yield Places(mixed(key), b.column("doc").to_numpy()[texts.first + row], b.column("tie").to_numpy()[texts.first + row], np.zeros(len(row), np.int32))

    return matched(scattered(docs, find, buckets, "keys"), parts, "keys")


def within_bounds(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that may be alike by their sizes and signatures."""

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}"))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = np.arange(b.num_rows)
            some = may_link(b.column("n_a").to_numpy(), b.column("n_b").to_numpy(), at, at + b.num_rows, b.column("s_a").to_pylist() + b.column("s_b").to_pylist())
            yield b.select(["a", "b"]).filter(pa.array(some))

    return (pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
            .select("a", "b", "n_a", "n_b", "s_a", "s_b").mapInArrow(bound, "a long, b long"))


def pairs_apart(component: np.ndarray, new: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of one group with different components, in blocks of some million pairs. Rows are sorted by
    group and component; `new` marks the second and later rows that begin a group."""

    def ends(starts: np.ndarray) -> np.ndarray:
        bounds = np.append(np.flatnonzero(np.append(True, starts)), len(component))
        return np.repeat(bounds[1:], np.diff(bounds))

    begin, end = ends(new | (component[1:] != component[:-1])), ends(new)
    total = np.append(0, np.cumsum(end - begin))
    row = 0
    while row < len(component):
        last = max(row + 1, int(np.searchsorted(total, total[row] + PAIRS, "right")) - 1)
        count = (end - begin)[row:last]
        i = np.repeat(np.arange(row, last), count)
        yield i, begin[i] + np.arange(len(i)) - (total[i] - total[row])
        row = last


def across(firsts: DataFrame, nodes: DataFrame, found: DataFrame, tiles: int) -> DataFrame:
    """Links between nodes that share a first shingle and may be alike, but are in different components, as far as they
    join groups within a tile. A node meets those of its size band and, if near enough, of the next one."""
    grouped = firsts.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = (grouped.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y"))
    rows = grouped.join(split.select("shingle"), "shingle").join(nodes.select("node", "n", "signature"), "node")
    tiled = (rows.withColumn("own", size_band()).withColumn("band", F.explode(bands_met()))
             .withColumn("tile", F.pmod(F.xxhash64("shingle", "band"), F.lit(tiles))))

    def compare(table: pa.Table) -> pa.Table:
        nodes, first, node = np.unique(table.column("node").to_numpy(), return_index=True, return_inverse=True)
        size, signature = table.column("n").to_numpy()[first], table.column("signature").take(pa.array(first)).to_pylist()
        component, shingle, band, own = (table.column(c).to_numpy() for c in ("component", "shingle", "band", "own"))
        groups = Groups(component[first])
        order = np.lexsort((component, band, shingle))
        node, component, shingle, band, own = (x[order] for x in (node, component, shingle, band, own))
        links = [np.empty((2, 0), np.int64)]
        for i, j in pairs_apart(component, (shingle[1:] != shingle[:-1]) | (band[1:] != band[:-1])):
            met = (own[i] == band[i]) | (own[j] == band[j])  # two visitors of a band have met in their own
            i, j = node[i[met]], node[j[met]]
            close = (100 * np.minimum(size[i], size[j]) >= PERCENT * np.maximum(size[i], size[j])) & (groups.labels[i] != groups.labels[j])
            i, j = np.divmod(np.unique(np.minimum(i, j)[close] * len(nodes) + np.maximum(i, j)[close]), len(nodes))
            some = may_link(size[i], size[j], i, j, signature)
            i, j = i[some], j[some]
            joining = groups.join(i, j)
            links.append(np.stack([i[joining], j[joining]]))
        i, j = np.concatenate(links, axis=1)
        return pa.table([nodes[i], nodes[j]], ["a", "b"])

    return tiled.groupBy("tile").applyInArrow(compare, "a long, b long")


def size_band(times: float = 1) -> Column:
    """The band of n times a factor."""
    return F.floor(F.log(F.col("n") * times) / float(np.log(BAND))).cast("int")


def bands_met() -> Column:
    """A node's own band and that of the largest sets that may be like it."""
    return F.array_distinct(F.array(size_band(), size_band(100 / PERCENT)))


def among(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents that may be members, by a bitmap of their hashes. It passes every member, and few others as long as
    members are few, so that only their texts are moved. Its size is fixed: 8 MB."""
    at = 1 + F.pmod(F.xxhash64("doc", "tie"), F.lit(MARKS))
    marks = (members.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("marks")))
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.col("marks").substr((F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("bucket", F.bitmap_bucket_number(at)).join(F.broadcast(marks), "bucket")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns))


def tiles_of(members: DataFrame) -> DataFrame:
    """The tiles in which each member (doc, tie, n, family) is compared. The lowest bit of a tile marks visitors.

    A family of more than TILE shingles is cut by size band, where a node also visits the next higher one if near enough, and by hash into
    blocks, of which each two meet. Tiles are known by a hash. If two fall together, their nodes are compared in vain.
    """
    sizes = members.groupBy("family", size_band().alias("own")).agg(F.sum("n").alias("size"))
    sizes = sizes.groupBy("family").agg(F.sum("size").alias("total"), F.max("size").alias("most"))
    large = F.col("total") > TILE
    rows = members.join(sizes, "family").withColumn("own", F.when(large, size_band()).otherwise(0))
    rows = rows.withColumn("band", F.explode(F.when(large, bands_met()).otherwise(F.array("own"))))
    blocks = F.when(large, F.ceil(2 * F.col("most") / TILE)).otherwise(1)
    rows = rows.withColumn("block", F.pmod(F.hash("doc", "tie"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    tile = F.hash("family", "band", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select("doc", "tie", tile.bitwiseAND(-2).bitwiseOR((F.col("own") != F.col("band")).cast("int")).alias("place"))


def exact_links(members: DataFrame, docs: DataFrame, parts: int) -> DataFrame:
    """Links between alike nodes of each family, as far as they join two groups, from the members (doc, tie, n, family).
    Their sets are read from the documents that stand for them and go straight to the tiles."""

    def read(b: pa.Table, tiles: np.ndarray, bounds: np.ndarray) -> pa.Table:
        many = np.diff(bounds)
        wanted = np.flatnonzero(many)
        b, rows = b.take(pa.array(wanted)), {}
        for texts in text_chunks(b.column("text")):
            n = len(texts.bounds) - 1
            row, key = shingles(texts)
            at = np.searchsorted(row, np.arange(n + 1))
            for i, node in enumerate(nodes_of(row, key, n).tolist()):
                doc = wanted[texts.first + i]
                packed = key[at[i]: at[i + 1]].tobytes()
                rows |= {(tile, node): packed for tile in tiles[bounds[doc]: bounds[doc + 1]].tolist()}  # equal rows give equal sets
        tile, node = np.array(list(rows), np.int64).reshape(-1, 2).T
        return pa.table([pa.array(tile & -2, pa.int32()), pa.array(tile & 1 == 1), pa.array(node), pa.array(rows.values(), pa.binary())],
                        ["tile", "visits", "node", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        node, visits = table.column("node").to_numpy(), table.column("visits").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        size = np.array([len(x) for x in sets])
        start = np.append(0, np.cumsum(size))
        keys, flat = np.unique(np.concatenate(sets), return_inverse=True)
        groups, links = Groups(np.arange(len(node))), []
        mark = np.zeros(len(keys), bool)
        for i in range(len(node) - 1):
            j = np.arange(i + 1, len(node))
            j = j[(groups.labels[j] != groups.labels[i]) & (100 * np.minimum(size[i], size[j]) >= PERCENT * np.maximum(size[i], size[j]))
                  & ~(visits[i] & visits[j])]  # two visitors have met in their own band
            if len(j):
                mark[flat[start[i]: start[i + 1]]] = True
                ends = np.cumsum(size[j])
                at = np.arange(ends[-1]) + np.repeat(start[j] - ends + size[j], size[j])
                common = np.add.reduceat(mark[flat[at]], ends - size[j], dtype=np.int64)
                mark[flat[start[i]: start[i + 1]]] = False
                j = j[100 * common >= PERCENT * (size[i] + size[j] - common)]
                joining = groups.join(np.full(len(j), i), j)
                links += [(node[i], x) for x in node[j[joining]]]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    places = tiles_of(members).withColumn("part", part_of(F.col("doc"), F.col("tie"), parts))
    sets = with_places(among(docs, members), places, read, "tile int, visits boolean, node long, shingles binary")
    return sets.groupBy("tile").applyInArrow(compare, "a long, b long")


def drop_old_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of frames that are out of use. It does so when the driver collects garbage,
    which between large joins may be too late for the disks."""
    spark.sparkContext._jvm.System.gc()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc, tie, n_shingles and component_id: the smallest id of all documents that links lead to, its own included."""
    buckets, parts = shares(docs)
    rows = identified(docs, parts)
    known = keep(summaries(rows))
    firsts = keep(shared_firsts(rows, buckets, parts).join(known.select("doc", "tie", "node"), ["doc", "tie"])
                  .select(F.col("key").alias("shingle"), "node").distinct())
    # One document stands for all with its set.
    nodes = keep(known.join(firsts.select("node").distinct(), "node", "left_semi").groupBy("node")
                 .agg(F.min(F.struct("doc", "tie", "n", "signature")).alias("d")).select("node", "d.*"))
    drop_old_shuffles(docs.sparkSession)
    leaders = firsts.groupBy("shingle").agg(F.min("node").alias("b"), F.count("*").alias("size")).where("size > 1")
    pairs = firsts.join(leaders, "shingle").where("node <> b").select(F.col("b").alias("a"), F.col("node").alias("b")).distinct()
    wide = keep(firsts.join(leaders.where("size > 2").select("shingle"), "shingle"))  # of two, one was the leader
    near = components(within_bounds(pairs, nodes))
    drop_old_shuffles(docs.sparkSession)
    families = merged_components(near, across(wide, nodes, near, buckets)).withColumnRenamed("component", "family")
    members = keep(nodes.join(families, "node").select("doc", "tie", "n", "family"))
    drop_old_shuffles(docs.sparkSession)
    whole = components(exact_links(members, rows, parts))
    drop_old_shuffles(docs.sparkSession)
    alone = F.when(F.col("node") == 0, F.xxhash64("doc", "tie")).otherwise(F.coalesce("component", "node"))
    members = keep(known.join(whole, "node", "left").select("doc", "tie", F.col("n").alias("n_shingles"), alone.alias("group")))
    drop_old_shuffles(docs.sparkSession)
    ids = members.groupBy("group").agg(F.min(F.expr(f"nullif(doc, {NO_ID}L)")).alias("component_id"), F.min(F.struct("doc", "tie")).alias("first"))
    return members.join(ids, "group").drop("group")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns. Of equal rows one stays."""
    first = duplicate_groups(docs).where("doc = first.doc and tie = first.tie").select("doc", "tie").distinct()
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(F.coalesce("text", F.lit(""))).alias("tie"),
                       F.struct(*docs.columns).alias("row"))
    one = Window.partitionBy("doc", "tie").orderBy(F.lit(0))
    return rows.join(first, ["doc", "tie"]).withColumn("copy", F.row_number().over(one)).where("copy = 1").select("row.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document of `documents` belongs to."""
    found = duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return found.selectExpr(f"nullif(doc, {NO_ID}L) as doc_id", "n_shingles", "component_id")

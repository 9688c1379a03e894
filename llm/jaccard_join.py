"""Links documents whose word shingles overlap almost entirely, exactly.

The Jaccard distance is a metric, but most documents lie at distance one from
any pivot, so pivots alone can't spread a corpus over tasks.  The join first
brings together what could be near: if two sets differ in few shingles and all
shingles are dealt into more parts than that, one part must be equal in both.
What shares a part forms a region.  A region is joined around pivots: each member
goes to its nearest pivot and, near a boundary, to further ones; these smaller
regions are joined the same way.  Spark spreads regions too large for one task
so, small ones are joined in memory.  Members linked to the same pivot are known
to hang together and aren't compared with each other again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.frames import annotate, column, saved, stored
from llm.graph import components, stars
from llm.words import NON_BLANK, PIECE_BYTES, hash_words, mix, pieces, string_buffers

#: Part signatures that one grouping task handles, and members that one joining task compares.
SIGNATURES_A_TASK = 4_000_000
REGION_MEMBERS = 2_000
#: Pivots that spread a region larger than that.
SPREADING_PIVOTS = 100
#: Parts that a large set is dealt into at least, over all deals, below 90 percent.
DEALT_PARTS = 110
_PIVOTS = 4
_SMALL_REGION = 64


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of so many words.

    A text with fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    data, offsets = string_buffers(texts)
    for a, b in pieces(offsets, PIECE_BYTES):
        hashes, firsts = hash_words(data, offsets[a : b + 1], NON_BLANK)
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for i in range(words):
            runs = mix(runs + hashes[i : i + len(runs)] + np.uint64(i + 1))
        for first, last in zip(firsts, firsts[1:]):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            else:
                whole = np.zeros(min(1, last - first), dtype=np.uint64)
                for i in range(first, last):
                    whole = mix(whole + hashes[i] + np.uint64(i - first + 1))
                yield whole


def _size_classes(percent: int) -> np.ndarray:
    """Class limits such that two linked sets are in the same class or in neighbouring ones."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits)


def part_signatures(shingles: np.ndarray, limits: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set; two sets linked at percent share at least one, unless they are equal.

    From 90 percent up that is certain.  Below, large sets are dealt out anew
    several times into parts twice as large, each of which has a chance of
    e**-2 or more to be equal; all fail together less than once in a million.
    A set in class c is dealt out as for class c, to meet its own and larger
    ones, and as for class c - 1, to meet smaller ones.
    """
    out = []
    own = int(np.searchsorted(limits, len(shingles), side="right")) - 1
    for level in (own, own - 1):
        differ = int(limits[level + 1] - 1) * (100 - percent) // percent if level >= 0 else 0
        if not differ:
            continue  # linked sets of these sizes are equal
        # Fewer than some eight shingles to a part would bring unrelated texts together.
        telling = percent >= 90 or differ < 16
        parts = differ + 2 if telling else differ // 2
        for deal in range(1 if telling else math.ceil(DEALT_PARTS / parts)):
            salt = np.uint64(64 * deal + level)
            spread = mix(shingles + salt)
            part = (spread % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            sizes = np.bincount(part, minlength=parts)
            sums = np.append(np.uint64(0), np.cumsum(spread[order], dtype=np.uint64))
            ends = np.cumsum(sizes)
            signatures = mix(sums[ends] - sums[ends - sizes] + mix(np.arange(parts, dtype=np.uint64) * np.uint64(1 << 20) + salt))
            # With one empty part, a full one is still equal in both; with more, empty ones count too.
            out.append(signatures if telling and (sizes == 0).sum() > 1 else signatures[sizes > 0])
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _set_key(shingles: np.ndarray) -> int | None:
    """A hash of the whole set, null for the empty set."""
    return int(mix(np.atleast_1d(mix(shingles).sum(dtype=np.uint64))).view(np.int64)[0]) if len(shingles) else None


def _first_of_each(signatures: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct signatures, the first member of each, and pairs that tie the other members to it."""
    order = np.lexsort((members, signatures))
    signatures, members = signatures[order], members[order]
    new = np.append(True, signatures[1:] != signatures[:-1])[: len(signatures)]
    first = members[new][np.cumsum(new) - 1]
    other = first != members
    pairs = np.unique(np.column_stack((first[other], members[other])), axis=0)
    return signatures[new], members[new], pairs


def _candidate_pairs(texts: DataFrame, words: int, percent: int, total: int) -> DataFrame:
    """Pairs (a, b) of set keys that tie together all sets with a signature in common.

    Signatures meet in packed arrays, one from each batch and bucket, after
    each batch has reduced every signature to one member.  total is about how
    many there are.
    """
    limits = _size_classes(percent)
    buckets = max(1, math.ceil(total / SIGNATURES_A_TASK)) * 8
    schema = "bucket int, signatures binary, members binary, pairs binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, packed = [], [np.zeros(0, dtype=np.uint64)]
            for shingles in shingle_sets(batch.column("text"), words):
                packed.append(part_signatures(shingles, limits, percent))
                keys.append(_set_key(shingles) or 0)  # the empty set has no signature
            members = np.repeat(np.array(keys, dtype=np.int64), [len(x) for x in packed[1:]])
            signatures, members, pairs = _first_of_each(np.concatenate(packed), members)
            bucket, pair_bucket = signatures % np.uint64(buckets), pairs[:, 0] % buckets
            rows = [
                (i, signatures[bucket == i].tobytes(), members[bucket == i].tobytes(), pairs[pair_bucket == i].tobytes())
                for i in range(buckets)
            ]
            types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), types)], ["bucket", "signatures", "members", "pairs"]
            )

    def meet(group: pa.Table) -> pa.Table:
        signatures, members, pairs = (
            np.frombuffer(b"".join(group[c].to_pylist()), dtype=t)
            for c, t in (("signatures", np.uint64), ("members", np.int64), ("pairs", np.int64))
        )
        found = stars(np.concatenate((_first_of_each(signatures, members)[2], pairs.reshape(-1, 2))))
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return texts.mapInArrow(deal, schema).groupBy("bucket").applyInArrow(meet, "a bigint, b bigint").distinct()


class Region:
    """Sets to be joined in memory, and which of them are known to hang together."""

    def __init__(self, sets: list[np.ndarray], percent: int, known: np.ndarray) -> None:
        """Sets with equal values in known hang together from the start."""
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.flat = flat.ravel()
        self._held = np.zeros(len(distinct), dtype=bool)
        self.percent = percent
        self.radius = 1 - percent / 100 + 1e-9
        _, first, which = np.unique(known, return_index=True, return_inverse=True)
        self.label = first[which]

    def overlaps(self, one: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersection and union of one set with each of rows."""
        own = self.flat[self.starts[one] : self.starts[one] + self.sizes[one]]
        self._held[own] = True
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(ends[-1])
        both = np.diff(np.append(0, np.cumsum(self._held[self.flat[at]])[ends - 1]))
        self._held[own] = False
        return both, sizes + self.sizes[one] - both

    def link(self, one: int, rows: np.ndarray) -> None:
        """Unite one with all of rows that it is linked to."""
        rows = rows[self.label[rows] != self.label[one]]
        if len(rows):
            both, union = self.overlaps(one, rows)
            for label in np.unique(self.label[rows[100 * both >= self.percent * union]]):
                self.label[self.label == label] = self.label[one]

    def join(self, rows: np.ndarray) -> None:
        """Unite everything linked among rows."""
        if len(rows) > _SMALL_REGION:
            pivots = rows[np.linspace(0, len(rows) - 1, _PIVOTS).astype(int)]
            for p in pivots:
                self.link(p, rows)
            distances = np.array([1 - np.divide(*self.overlaps(p, rows)) for p in pivots])
            if (self.label[rows] == self.label[rows[0]]).all():
                return
            reach = distances.min(axis=0) + 2 * self.radius
            regions = [rows[d <= reach] for d in distances]
            if max(map(len, regions)) < 0.8 * len(rows):
                for region in regions:
                    self.join(region)
                return
            order = np.argsort(distances[0], kind="stable")
            rows, d = rows[order], distances[0][order]
            ends = np.searchsorted(d, d + self.radius, side="right")
        else:
            ends = np.full(len(rows), len(rows))
        for i, end in enumerate(ends):  # within the window that the triangle inequality leaves
            self.link(rows[i], rows[i + 1 : end])


def _region_of(group: pa.Table, percent: int) -> Region:
    sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in group["shingles"]]
    return Region(sets, percent, pc.coalesce(group["known"], group["key"]).to_numpy())


def _open_pairs(placed: DataFrame, *by: str) -> DataFrame:
    """members of each region, and open: twice its pairs that aren't known to hang together."""
    alike = placed.groupBy(*by, "known").agg(F.count("*").cast("double").alias("n"))
    settled = F.when(F.col("known").isNull(), F.col("n")).otherwise(F.col("n") * F.col("n"))
    return alike.groupBy(*by).agg(F.sum("n").alias("members"), (F.sum("n") * F.sum("n") - F.sum(settled)).alias("open"))


def _around_pivots(sets: DataFrame, large: DataFrame, percent: int, turn: int) -> DataFrame:
    """Members of large regions with the smaller regions that they go to.

    Returns region, key, known, near (keys of pivots, and 0 for the region far
    from all; empty for the copies of pivots that each task gets) and root, a
    set that the row hangs together with.

    With r the largest distance of a link, the pivot nearest to one linked set is
    at most 2r further from the other than its own.  Only members up to 1 - 3r
    from a pivot go by this rule, as sets that share nothing with any pivot
    would go to all.  Links that reach beyond are between members of the far
    region, which begins r earlier.
    """
    pieces = F.ceil(F.col("members") / REGION_MEMBERS).cast("int")
    drawn = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("key", F.lit(turn)), "key"))
    pivots = large.withColumn("place", drawn).where(F.col("place") <= SPREADING_PIVOTS)
    piece = F.pmod(F.xxhash64("key"), pieces).cast("int")
    rows = large.select("region", "key", "known", F.lit(0).alias("is_pivot"), piece.alias("piece")).unionByName(
        pivots.select("region", "key", "known", F.lit(1).alias("is_pivot"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    )

    def measure(group: pa.Table) -> pa.Table:
        group = group.sort_by([("is_pivot", "descending"), ("key", "ascending")])
        keys, is_pivot = group["key"].to_numpy(), group["is_pivot"].to_numpy() == 1
        region, everyone = _region_of(group, percent), np.arange(len(keys))
        distances = np.array([1 - np.divide(*region.overlaps(p, everyone)) for p in np.flatnonzero(is_pivot)])
        for p in np.flatnonzero(is_pivot):
            region.link(p, everyone)
        nearest, edge = distances.min(axis=0), 1 - 3 * region.radius
        near = (distances <= nearest + 2 * region.radius) & (nearest <= edge)
        near = np.vstack((near, nearest > edge - region.radius)).T & ~is_pivot[:, None]
        # All tasks name what hangs together after the least pivot or older name in it.
        unnamed = np.iinfo(np.int64).max
        names = np.where(is_pivot | group["known"].is_valid().to_numpy(), pc.coalesce(group["known"], group["key"]).to_numpy(), unnamed)
        least = np.full(len(keys), unnamed)
        np.minimum.at(least, region.label, names)
        known = least[region.label]
        ends = np.append(0, np.cumsum(near.sum(axis=1))).astype(np.int32)
        return pa.table(
            {
                "region": group["region"],
                "key": keys,
                "known": pa.array(known, mask=known == unnamed),
                "near": pa.ListArray.from_arrays(ends, np.append(keys[is_pivot], 0)[np.nonzero(near)[1]]),
                "root": keys[region.label],
            }
        )

    schema = "region bigint, key bigint, known bigint, near array<bigint>, root bigint"
    return sets.join(rows, "key").groupBy("region", "piece").applyInArrow(measure, schema)


def _spread(sets: DataFrame, regions: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Split regions until they are small.

    Returns the sets, the regions left to join (region, key, known, members,
    open) and links found on the way.  Two linked sets without the same known
    share a region.  A region stays as it is if pivots would save less than a
    fifth of its open pairs.
    """
    columns = ["region", "key", "known", "members", "open"]
    placed = regions.select(F.col("component").alias("region"), F.col("node").alias("key"), F.lit(None).cast("bigint").alias("known"))
    ready, links = [], []
    for turn in count():
        # Stored rather than checkpointed, as a checkpoint keeps size estimates that multiply with every turn's joins.
        placed = stored(placed.join(_open_pairs(placed, "region"), "region").where("open > 0").select(columns), "regions")
        ready.append(placed.where(F.col("members") <= REGION_MEMBERS))
        large = placed.where(F.col("members") > REGION_MEMBERS)
        if large.isEmpty():
            return sets, reduce(DataFrame.unionByName, ready), links
        if not turn:
            sets = sets.transform(saved)  # read in every turn
        around = stored(_around_pivots(sets, large, percent, turn), "regions")
        links.append(around.where("root <> key").select(F.col("root").alias("a"), F.col("key").alias("b")))
        members = around.where(F.size("near") > 0).select("region", "key", "known", "near")
        parts = members.select("region", "key", "known", F.explode("near").alias("pivot"))
        left = _open_pairs(parts, "region", "pivot").groupBy("region").agg(F.sum("open").alias("left"))
        judged = stored(_open_pairs(members, "region").join(left, "region"), "regions")
        ready.append(members.join(judged.where("5 * left > 4 * open"), "region").select(columns))
        placed = parts.join(judged.where("5 * left <= 4 * open"), "region").select(
            F.xxhash64("region", "pivot").alias("region"), "key", "known"
        )


def _links(candidates: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that tie together linked sets; candidates has key and shingles, regions node and component.

    Regions that stay larger than REGION_MEMBERS are cut into blocks, and every
    two blocks meet in a task, but for those whose members all hang together.
    """
    sets, placed, links = _spread(candidates, regions, percent)
    placed = placed.withColumn("kind", F.when(F.col("members") > REGION_MEMBERS, F.col("known")))
    kinds = placed.groupBy("region", "kind").agg(F.ceil(F.count("*") / REGION_MEMBERS).cast("int").alias("blocks"))
    in_region = Window.partitionBy("region")
    kinds = kinds.select(
        F.col("region").alias("of"),
        F.col("kind").alias("like"),
        "blocks",
        F.sum("blocks").over(in_region).cast("int").alias("all"),
        (F.sum("blocks").over(in_region.orderBy("kind").rowsBetween(Window.unboundedPreceding, 0)) - F.col("blocks")).cast("int").alias("first"),
    )
    met = F.filter(
        F.sequence(F.lit(0), F.col("all") - 1),
        lambda other: F.col("kind").isNull() | (other < F.col("first")) | (other >= F.col("first") + F.col("blocks")),
    )
    own = F.col("first") + F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    tasks = placed.join(kinds, (F.col("region") == F.col("of")) & F.col("kind").eqNullSafe(F.col("like")))
    tasks = tasks.select("key", "known", "region", own.alias("own"), F.explode(met).alias("other")).select(
        "key", "known", "region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )

    def join(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy()
        region = _region_of(group, percent)
        region.join(np.argsort(keys))
        roots = keys[region.label]
        return pa.table({"a": keys, "b": roots}).filter(pa.array(keys != roots))

    found = sets.join(tasks, "key").groupBy("region", "i", "j").applyInArrow(join, "a bigint, b bigint")
    return reduce(DataFrame.unionByName, links, found)


def _labelled(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """id, copy (a hash of the text), n_shingles and component of every row; without shingles, component is null."""

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [(len(s), _set_key(s)) for s in shingle_sets(batch.column("text"), words)]
        return [pa.array(x, pa.int64()) for x in zip(*rows)]

    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), F.xxhash64(column(text_col)).alias("copy"))
    described = annotate(texts, "n_shingles bigint, key bigint", describe, ["id", "copy"]).transform(saved)
    shingles = described.agg(F.sum("n_shingles")).first()[0] or 0
    signatures = 2 * max(shingles * (100 - percent) // percent, DEALT_PARTS)
    regions = components(_candidate_pairs(texts.select("text"), words, percent, signatures))

    def sets(batch: pa.RecordBatch) -> list[pa.Array]:
        found = list(shingle_sets(batch.column("text"), words))
        return [pa.array([_set_key(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]

    distinct = described.where("key is not null").groupBy("key").agg(F.min("copy").alias("copy"))
    wanted = distinct.join(regions, F.col("key") == F.col("node"), "left_semi").select("copy")
    again = texts.select("text", "copy").join(wanted, "copy", "left_semi").dropDuplicates(["copy"])
    candidates = annotate(again, "key bigint, shingles binary", sets, []).dropDuplicates(["key"])
    groups = components(_links(candidates, regions, percent)).withColumnRenamed("node", "key")

    labelled = described.join(groups, "key", "left")
    return labelled.select("id", "copy", "n_shingles", F.coalesce("component", "key").alias("component"))


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """Shingle count and group of every document: the id column, n_shingles, component_id.

    Two documents are linked when at least percent of all their distinct
    shingles of `words` words are in both.  component_id is the smallest id
    that links lead to.  Null, empty and blank texts have no shingles and are
    linked with nothing; repeated rows are linked like any other copies.
    """
    labelled = _labelled(docs, id_col, text_col, words, percent)
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def keep_first_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document, with all its columns, of each group of near copies: that with the smallest doc_id.

    Rows are told apart by doc_id and text, so another text under the same id
    stays.  Of rows equal in both, one stays.  Texts without words all stay.
    """
    rows = _labelled(docs, "doc_id", "text", words, percent).where("component is not null")
    rows = rows.groupBy("component", F.struct("id", "copy").alias("row")).count()
    first = rows.groupBy("component").agg(F.min("row").alias("first"))
    # Besides later rows, the first ones that occur several times; of those, one comes back below.
    marked = rows.join(first, "component").where("row <> first or count > 1")
    marked = marked.select("row.id", "row.copy", (F.col("row") == F.col("first")).alias("is_first")).transform(saved)
    same = docs["doc_id"].eqNullSafe(marked["id"]) & (F.xxhash64(docs["text"]) == marked["copy"])
    kept = docs.join(marked, same, "left_anti")
    repeated = marked.where("is_first")
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated, same, "left_semi").withColumn("text_hash", F.xxhash64("text"))
    return kept.unionByName(again.dropDuplicates(["doc_id", "text_hash"]).drop("text_hash"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))

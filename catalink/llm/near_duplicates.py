"""Near-duplicate documents by an inverted join over MinHash coordinates.

Every distinct shingle set gets a signature of ``COORDINATES`` minima.  It is
posted under its (coordinate, value) pairs, and sets that meet in a posting are
compared by how many coordinates collide.  The collisions asked for follow from
the share of shingles that near copies have in common.  A pair with ``matches``
collisions misses at most ``COORDINATES - matches`` of them, so one of the first
``COORDINATES - matches + 1`` coordinates agrees and only these are posted.

Pairs are counted inside tasks and leave them as spanning forests, so rows
grow with the documents and not with the square of a group: tasks link sets
that pass the match threshold, each component of these links is then compared
on the full shingle sets, and confirmed links make the result.  Postings and
components over a fixed size are split into tiles that compare two parts each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.groups import components, group_bounds, some_groups, whole_groups
from catalink.llm.words import min_hashes, mix, permutations, shingle_sets
from catalink.operators.graph import connected_components
from catalink.session import cut_lineage

#: Minima of a signature, and the chance that a pair just similar enough is missed.
COORDINATES, MISSED = 48, 1 / 30_000
#: Rows of a posting, and documents of a component, that one tile part holds.
POSTING_TILE, DOCUMENT_TILE = 4096, 768
_ROWS = 500  # texts taken out of a batch at once
_LINKS = "src long, dst long"


def least_matches(share: int) -> int:
    """Collisions that a pair of ``share`` percent similarity has but for a chance of ``MISSED``."""
    p, fewer = share / 100, 0.0
    for matches in range(COORDINATES):
        fewer += comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if fewer > MISSED:
            return max(matches, 1)
    return COORDINATES


def signatures(documents: DataFrame, width: int, posted: int) -> DataFrame:
    """``doc_id``, the size and a hash of its shingle set, its first ``posted``
    minima in full (``minima``) and all of them one byte each (``low``)."""
    functions = permutations(COORDINATES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, _ROWS) for whole in batches for start in range(0, whole.num_rows, _ROWS)):
            sizes, sums, minima = [], [], np.full((batch.num_rows, COORDINATES), 0, np.uint32)
            for i, shingles in enumerate(shingle_sets(batch.column(1).to_pylist(), width)):
                sizes.append(len(shingles))
                sums.append(int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
                if len(shingles):
                    minima[i] = min_hashes(shingles, *functions)
            flat = pa.array(minima[:, :posted].astype(np.int32).ravel())
            bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * posted)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.ListArray.from_arrays(bounds, flat), pa.array([m.tobytes() for m in minima.astype(np.uint8)], pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "minima", "low"],
            )

    return documents.mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash long, minima array<int>, low binary"
    )


def _tiles(rows: DataFrame, key: list[str], member: str, part_rows: int) -> DataFrame:
    """Deal rows of keys with over ``part_rows`` rows out to tiles of two parts.

    Adds ``part`` and the tile ``one, two``; every two rows of a key meet in a
    tile, and other keys are one tile as they are.
    """
    large = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_rows)
    parts: Column = F.coalesce(F.ceil(F.col("_n") / part_rows), F.lit(1)).cast("int")
    dealt = rows.join(large, key, "left").withColumn("_parts", parts).drop("_n")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return dealt.select(
        *rows.columns, "part", F.least("part", "_other").alias("one"), F.greatest("part", "_other").alias("two")
    )


def _sorted_by(rows: DataFrame, key: list[str]) -> DataFrame:
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *key).sortWithinPartitions(*key)


def _forest(ids: np.ndarray, a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if a and sum(map(len, a)):
        node, root = components(ids[np.concatenate(a)], ids[np.concatenate(b)])
        linked = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(root[linked])], ["src", "dst"])


def _count_collisions(matches: int):
    """Links between sets of one posting with ``matches`` collisions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 4):
            at, value, one, two, part, ids = (table.column(i).to_numpy() for i in range(6))
            bounds = group_bounds(at, value, one, two)
            size = np.diff(bounds)
            # Postings of a single set, which are most, are skipped.
            keep = np.repeat(size > 1, size)
            if not keep.any():
                continue
            low = np.frombuffer(b"".join(table.column(6).filter(pa.array(keep)).to_pylist()), np.uint8).reshape(-1, COORDINATES)
            ids, part, split = ids[keep], part[keep], (one != two)[keep]
            size = size[size > 1]
            group = np.repeat(np.arange(len(size)), size)
            small = np.repeat(size <= 48, size)
            a, b = [], []
            rows = np.flatnonzero(small)
            for step in range(1, 48):
                rows = rows[rows + step < len(ids)]
                rows = rows[group[rows] == group[rows + step]]
                if not len(rows):
                    break
                for some in np.array_split(rows, len(rows) // 100_000 + 1):
                    other = some + step
                    hit = ((low[some] == low[other]).sum(1) >= matches) & (~split[some] | (part[some] != part[other]))
                    a.append(some[hit])
                    b.append(other[hit])
            starts = np.cumsum(size) - size
            for g in np.flatnonzero(size > 48).tolist():
                start, stop = int(starts[g]), int(starts[g] + size[g])
                columns = np.ascontiguousarray(low[start:stop].T)
                found_a, found_b = [], []
                for first in range(start, stop, 256):
                    last = min(first + 256, stop)
                    count = np.zeros((last - first, stop - first), np.uint8)
                    for c in columns:
                        count += c[first - start : last - start, None] == c[None, first - start :]
                    hit = count >= matches
                    if split[start]:
                        hit &= part[first:last, None] != part[None, first:stop]
                    x, y = np.nonzero(np.triu(hit, 1))
                    found_a.append(x + first)
                    found_b.append(y + first)
                # One group's links become a forest at once, so they never pile up.
                node, root = components(np.concatenate(found_a), np.concatenate(found_b))
                a.append(node)
                b.append(root)
            yield from _forest(ids, a, b)

    return count


def _sets_by_group(texts: pa.ChunkedArray, bounds: np.ndarray, width: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Start, stop and shingle sets of each group of texts."""
    for some in some_groups(bounds, _ROWS):
        sets = shingle_sets(texts.slice(some[0], some[-1] - some[0]).to_pylist(), width)
        for start, stop in zip(some[:-1].tolist(), some[1:].tolist()):
            yield start, stop, list(islice(sets, stop - start))


def _confirm(share: int, width: int):
    """Links between documents of a component whose full shingle sets agree."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            keys = [table.column(i).to_numpy() for i in range(3)]
            part, ids = table.column(3).to_numpy(), table.column(4).to_numpy()
            a, b = [], []
            for start, stop, inside in _sets_by_group(table.column(5), group_bounds(*keys), width):
                shared = shared_shingles(inside)
                size = np.array([len(s) for s in inside])
                union = size[:, None] + size[None] - shared
                hit = 100 * shared >= share * union
                if keys[1][start] != keys[2][start]:
                    hit &= part[start:stop, None] != part[None, start:stop]
                x, y = np.nonzero(np.triu(hit, 1))
                if len(x):
                    node, root = components(x + start, y + start)
                    a.append(node)
                    b.append(root)
            yield from _forest(ids, a, b)

    return confirm


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of sorted sets."""
    m = len(sets)
    if m <= 6:
        out = np.zeros((m, m), np.int64)
        for i in range(m):
            for j in range(i):
                both = np.sort(np.concatenate([sets[i], sets[j]]))
                out[i, j] = out[j, i] = (both[1:] == both[:-1]).sum()
        return out
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two sets or more count; they are taken some thousand at a time.
    order = np.cumsum(count > 1) - 1
    owner, column = owner[count[column] > 1], order[column[count[column] > 1]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    out = np.zeros((m, m), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        slab = np.zeros((m, 4096), np.float32)
        slab[owner[a:b], column[a:b] - low] = 1
        out += slab @ slab.T
    return out.astype(np.int64)


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 85, width: int = 5
) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``share`` percent.

    A set holds the distinct runs of ``width`` lower-cased words of the whole
    text, or all words if there are fewer.  Returns for each row ``doc_id,
    n_shingles, component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own).  NULL and empty texts
    have no shingles and no links.  Rows with a NULL id are returned unlinked
    and kept; rows that repeat an id share its component.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matches = least_matches(share)
    signed = cut_lineage(signatures(docs, width, COORDINATES - matches + 1), "signatures")
    linkable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    set_key = ["n_shingles", "set_hash"]
    # Equal sets are linked without comparing them; their smallest id stands for all.
    classes = cut_lineage(
        linkable.groupBy(*set_key).agg(F.min(F.struct("doc_id", "minima", "low")).alias("r"))
        .select(*set_key, F.col("r.doc_id").alias("first_id"), "r.minima", "r.low"),
        "classes",
    )
    posting = ["at", "value"]
    postings = classes.select(F.posexplode("minima").alias(*posting), F.col("first_id").alias("id"), "low")
    tiles = _tiles(postings, posting, "id", POSTING_TILE).select(*posting, "one", "two", "part", "id", "low")
    alike = _sorted_by(tiles, [*posting, "one", "two"]).mapInArrow(_count_collisions(matches), _LINKS)
    groups = cut_lineage(connected_components(alike).select(F.col("node").alias("id"), "label"), "alike")

    members = _tiles(groups, ["label"], "id", DOCUMENT_TILE)
    texts = docs.dropna(subset=["doc_id"]).join(groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    compared = members.join(texts, F.col("id") == F.col("doc_id")).select("label", "one", "two", "part", "id", "text")
    links = _sorted_by(compared, ["label", "one", "two"]).mapInArrow(_confirm(share, width), _LINKS)
    labels = connected_components(links)

    linked = classes.join(labels, F.col("first_id") == F.col("node"), "left").select(
        *set_key, F.coalesce("label", "first_id").alias("component_id")
    )
    found = signed.select("doc_id", *set_key).join(linked, set_key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
    )

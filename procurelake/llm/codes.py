"""Compress vectors to short codes, one byte per part, with trained codebooks.

Each vector is cut into parts, and every part position has a codebook that
Lloyd's rounds improve: parts go to their nearest entry, entries move to the
mean of their parts.  Blocks of vectors are indexed once, by one metric tree
per part position, and every round walks the trees instead of the vectors.

A tree is an anchors hierarchy, built from the middle out: anchors far from
each other take the points nearest to them, are paired into larger balls up to
the root, and are split the same way down to the leaves.  Balls cache the sum
and the number of their points.  A ball inherits the entries that can still
own one of its points; when a single one is left, the ball joins it whole.

All values are integers, so sums, means and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from procurelake.session import ensure_checkpoint_dir, ship_package

LEAF = 48                        # most points of a ball that is not split further
LARGEST = 1 << 26                # bound of scaled components, so that squares and sums fit 64 bits
BALLS = ["first", "last", "left", "right"]
TREE = pa.struct([(name, pa.list_(kind)) for name, kind in [
    *((name, pa.int32()) for name in [*BALLS, "order"]), ("sums", pa.int64()), ("radii", pa.float64())]])


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(axis=-1))


def anchor_groups(points: np.ndarray, wanted: int) -> list[np.ndarray]:
    """Split points among up to ``wanted`` anchors, each point to a nearest one.

    Every new anchor is the point farthest from its own anchor.  It can only
    take points that lie more than half the anchors' distance from theirs, and
    these stand at the front of each group, sorted farthest first.
    """
    far = _distances(points, points[0])
    order = np.argsort(-far, kind="stable")
    groups, reach, places = [order], [far[order]], points[:1]
    widths = np.array([far[order[0]]])
    while len(groups) < wanted and widths.max() > 0:
        new = points[groups[int(widths.argmax())][0]]
        gap = _distances(places, new) / 2
        taken, taken_far = [], []
        for g in np.flatnonzero(widths > gap):
            near = int(np.searchsorted(-reach[g], -gap[g]))
            far = _distances(points[groups[g][:near]], new)
            moves = far < reach[g][:near]
            taken.append(groups[g][:near][moves])
            taken_far.append(far[moves])
            stays = np.concatenate([~moves, np.ones(len(groups[g]) - near, bool)])
            groups[g], reach[g] = groups[g][stays], reach[g][stays]
            widths[g] = reach[g][0] if len(reach[g]) else 0.0
        members, far = np.concatenate(taken), np.concatenate(taken_far)
        order = np.argsort(-far, kind="stable")
        groups.append(members[order])
        reach.append(far[order])
        widths = np.append(widths, far[order[0]])
        places = np.vstack([places, new])
    return [g for g in groups if len(g)]


def _pair_up(points: np.ndarray, groups: list[np.ndarray]) -> list:
    """Join the two balls with the smallest common ball until one is left: nested pairs of group numbers."""
    centers = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([_distances(points[g], c).max() for g, c in zip(groups, centers)])
    sizes, nodes = np.array([len(g) for g in groups], float), list(range(len(groups)))
    width = _distances(centers[:, None], centers) + radii[:, None] + radii
    np.fill_diagonal(width, np.inf)
    a = 0
    for _ in range(len(groups) - 1):
        a, b = divmod(int(width.argmin()), len(groups))
        center = (centers[a] * sizes[a] + centers[b] * sizes[b]) / (sizes[a] + sizes[b])
        radii[a] = max(_distances(centers[a], center) + radii[a], _distances(centers[b], center) + radii[b])
        centers[a], sizes[a], nodes[a] = center, sizes[a] + sizes[b], [nodes[a], nodes[b]]
        width[b], width[:, b] = np.inf, np.inf
        open_ = np.isfinite(width[a])
        width[a, open_] = width[open_, a] = (_distances(centers[open_], center) + radii[open_] + radii[a])
    return nodes[a]


def build_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """The balls of a block's points, root first, and the points' order in the tree.

    A ball holds the points ``order[first:last]``; ``left`` and ``right`` are
    its halves, -1 in a leaf.
    """
    order, balls = [], []         # the leaves' points, and all balls

    def add(shape, groups: list[np.ndarray]) -> int:
        """Append a ball and all below it; returns its number."""
        if isinstance(shape, int):
            members = groups[shape]
            if len(members) > LEAF:
                inner = anchor_groups(points[members], int(len(members) ** 0.5))
                if len(inner) > 1:
                    return add(_pair_up(points[members], inner), [members[g] for g in inner])
            order.append(members)
            ends.append(ends[-1] + len(members))
            balls.append([*ends[-2:], -1, -1])
            return len(balls) - 1
        here = len(balls)
        balls.append([0, 0, 0, 0])
        left, right = add(shape[0], groups), add(shape[1], groups)
        balls[here] = [balls[left][0], balls[right][1], left, right]
        return here

    ends = [0]
    add(0, [np.arange(len(points))])
    tree = dict(zip(BALLS, np.array(balls, np.int32).T.copy()))
    tree["order"] = np.concatenate(order).astype(np.int32)
    inside = points[tree["order"]]
    before = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(inside, axis=0)])
    sums = before[tree["last"]] - before[tree["first"]]
    centers = sums / (tree["last"] - tree["first"])[:, None]
    tree["sums"] = sums.ravel()
    tree["radii"] = np.array([_distances(inside[a:b], c).max()
                              for a, b, c in zip(tree["first"], tree["last"], centers)])
    return tree


def walk_tree(tree: dict[str, np.ndarray], points: np.ndarray, entries: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give every point to its nearest entry, ties to the lower index.

    Returns each entry's number of points and their sums, and the entry of every point.
    """
    first, last, order = tree["first"], tree["last"], tree["order"]
    sums = tree["sums"].reshape(len(first), -1)
    counts, totals = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    owner = np.empty(len(points), np.int16)
    apart = _distances(entries[:, None], entries)
    balls, able = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    while len(balls):
        size = (last[balls] - first[balls])[:, None]
        square = (((sums[balls] / size)[:, None] - entries) ** 2).sum(axis=-1)
        best = np.where(able, square, np.inf).argmin(axis=1)
        # How much farther than the best entry the others stay from every point of the ball.
        lead = square - np.take_along_axis(square, best[:, None], 1) - 2 * tree["radii"][balls][:, None] * apart[best]
        able &= lead <= 1e-6 * (1 + square)
        single, leaf = able.sum(axis=1) == 1, tree["left"][balls] < 0
        for ball, entry in zip(balls[single], best[single]):
            owner[order[first[ball]:last[ball]]] = entry
        np.add.at(counts, best[single], size[single, 0])
        np.add.at(totals, best[single], sums[balls[single]])
        for ball, row in zip(balls[~single & leaf], able[~single & leaf]):
            members, left = order[first[ball]:last[ball]], np.flatnonzero(row)
            inside = points[members]
            nearest = left[((inside[:, None] - entries[left]) ** 2).sum(axis=-1).argmin(axis=1)]
            owner[members] = nearest
            np.add.at(counts, nearest, 1)
            np.add.at(totals, nearest, inside)
        down = ~single & ~leaf
        balls, able = (np.concatenate([tree["left"][balls[down]], tree["right"][balls[down]]]).astype(np.int64),
                       np.concatenate([able[down], able[down]]))
    return counts, totals, owner


def usable(vector: str) -> Column:
    """Whether a vector is given and all its components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _table(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """A column of lists of one length as a table."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def index_vectors(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Blocks of vectors as whole numbers, each with one metric tree per part position.

    ``vectors`` has the columns id, label and vector, all of ``width`` components.
    """
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    schema = (f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, components array<int>, "
              f"trees array<{from_arrow_type(TREE).simpleString()}>")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = np.floor(_table(batch.column(2), width, np.float64) * scale)
            if np.abs(scaled).max() >= LARGEST:
                raise ValueError(f"a component times {scale} reaches {LARGEST}; scale the vectors down")
            values = scaled.astype(np.int64)
            trees = [build_tree(p) for p in np.split(values, parts, axis=1)]
            ends = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(ends, batch.column(0)), pa.ListArray.from_arrays(ends, batch.column(1)),
                pa.array([values.ravel()], pa.list_(pa.int32())), pa.array([trees], pa.list_(TREE))],
                ["ids", "labels", "components", "trees"])

    return vectors.select("id", "label", "vector").mapInArrow(index, schema)


def _walk_blocks(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple]:
    """Per stored block: its ids, labels and components by part, and what each part's tree walk gives."""
    parts, _, wide = codebooks.shape
    for batch in batches:
        for ids, labels, components, trees in zip(*batch.columns):
            values = components.values.to_numpy().astype(np.int64).reshape(-1, parts, wide).transpose(1, 0, 2)
            walks = []
            for part, tree in enumerate(trees.values):
                arrays = {name: field.values.to_numpy() for name, field in tree.items()}
                walks.append(walk_tree(arrays, values[part], codebooks[part]))
            yield ids.values, labels.values, values, walks


def improve_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move every entry to the mean (rounded down) of the parts nearest to it; unused entries stay."""
    parts, entries, wide = codebooks.shape
    sent = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, 1 + wide), np.int64)
        for _, _, _, walks in _walk_blocks(batches, sent.value):
            total += np.vstack([np.column_stack([counts, sums]) for counts, sums, _ in walks])
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T.copy())],
                                         ["entry", "n", *(f"s{i}" for i in range(wide))])

    names = ["n", *(f"s{i}" for i in range(wide))]
    found = (blocks.select("ids", "labels", "components", "trees")
             .mapInArrow(count, "entry long, " + ", ".join(f"{n} long" for n in names))
             .groupBy("entry").agg(*(F.sum(n).alias(n) for n in names)).collect())
    better = codebooks.reshape(-1, wide).copy()
    for r in found:
        better[r["entry"]] = [r[f"s{i}"] // r["n"] for i in range(wide)]
    return better.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
                     ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (parts x entries x components per part).

    Components become floor(``scale`` * x).  A codebook starts as that part of
    the vectors with the smallest ids (of a repeated id, its smallest vector),
    so small tables have smaller codebooks.  Returns id, label, codes (one
    index per part) and error (squared distance between the vector and what
    its code stands for), one row per usable input row, repeated and NULL ids
    included.  Vectors that are NULL, empty or not finite are left out, and so
    are those of another length than the first one's.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector")).where(usable("vector"))
    ids = [r["id"] for r in rows.where("id is not null").select("id").distinct().orderBy("id").limit(entries).collect()]
    first = rows.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    width = len(first[0]["vector"]) if first else parts
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    start = np.array([r["vector"] for r in first if len(r["vector"]) == width], np.float64).reshape(-1, parts, width // parts)
    codebooks = np.floor(start * scale).astype(np.int64).transpose(1, 0, 2)
    if not first:                    # nothing has an id to start from
        rows = rows.limit(0)
    blocks = index_vectors(rows.where(F.size("vector") == width), width, parts, scale).checkpoint()
    for _ in range(rounds):
        codebooks = improve_codebooks(blocks, codebooks)
    sent = spark.sparkContext.broadcast(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, values, walks in _walk_blocks(batches, sent.value):
            owners = np.stack([owner for _, _, owner in walks])
            nearest = np.stack([book[owner] for book, owner in zip(sent.value, owners)])
            ends = pa.array(np.arange(0, owners.size + 1, parts, np.int32))
            yield pa.RecordBatch.from_arrays(
                [ids, labels, pa.ListArray.from_arrays(ends, pa.array(owners.T.ravel())),
                 pa.array(((values - nearest) ** 2).sum(axis=(0, 2)))], ["id", "label", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    codes = blocks.mapInArrow(code, f"id {kinds['id']}, label {kinds['label']}, codes array<smallint>, error long")
    return codes, codebooks


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in 16 parts with 64 entries each; codes as hex digits."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    codes, codebooks = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = codes.checkpoint()       # read twice below
    # One row per label; rows without a label share one sum.
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

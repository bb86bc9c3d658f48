"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

Given an incidence matrix with one row per document and one column per n-gram, multiplying it by
its transpose yields all pairwise overlaps. Most of that product is never computed:

1. Columns with a single entry contribute to no overlap and are dropped. Rows left with too few
   entries to meet the threshold are pruned, and identical rows collapse into equivalence classes.
2. The classes are partitioned into blocks, ordered so that similar classes are colocated.
3. Prefix and length filtering: matching rows share one of their rarest columns and are close in
   size. A row is sent only to the tiles (pairs of blocks) where it may have such a candidate.
4. Each task multiplies one tile and returns per-row link counts and a spanning forest, so even a
   very large cluster of near-duplicates is never materialized as a list of pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from lotflow.llm.batches import (
    Words,
    lengths_to_offsets,
    split_by_weight,
    to_list_array,
    hash_ngrams,
    ranges,
    call_and_release_memory,
)
from lotflow.llm.blocks import Blocks, Exchange, sum_by_key
from lotflow.llm.corpus import documents
from lotflow.operators.components import connected_components, find_component_roots
from lotflow.operators.joins import lookup_join, spread_join
from lotflow.operators.ordering import with_preceding_sum
from lotflow.sources.scratch import materialize, materialize_result, releasing_shuffles

# 32-bit key collisions are harmless: they only overestimate a frequency, equally for all rows.
_FREQUENCY_DTYPE = [("key", "<u4"), ("documents", "<u4")]
_MATRIX_ROW_SCHEMA = (
    "doc_id long, n_shingles long, signature binary, min_hash long, "
    "shared array<long>, n_shared long, n_rarest long, rarest_reach long"
)
_TILE_RESULT_SCHEMA = "class_id long, root long, n_links long"

# Each row counts as at least this many entries of a block, which bounds the cells per tile.
_MIN_ENTRIES = 512
# Number of entry pairs, or cells of a dense chunk, that a task holds in memory at once.
_WORKING_SET_SIZE = 1 << 20
# Approximate number of cells a dense product computes in the time a sparse one adds one pair.
_DENSE_SPEEDUP_FACTOR = 200


def cluster_by_jaccard(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_entries: int = 1 << 19
) -> DataFrame:
    """Cluster documents whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    Texts are ASCII-lowercased and split on ASCII whitespace, and n-grams are compared by 64-bit
    hash. A text with fewer than `n` words is a single n-gram. A null or blank text has no n-grams
    and matches nothing. The threshold is inclusive.

    Returns one row per document with `n_shingles` (its number of distinct n-grams), `component_id`
    (the smallest id in its connected component) and `n_links`. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored. `block_entries` bounds per-task
    memory and does not affect the result.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(1_000_000)

    def compute() -> DataFrame:
        exchange = Exchange(
            partial(_count_shingles, n), _FREQUENCY_DTYPE, _sum_frequencies, "<i8"
        )
        blocks = Blocks.deal(documents(docs))
        with releasing_shuffles(docs.sparkSession):
            matrix_rows = materialize(
                blocks.run(
                    [exchange],
                    partial(_build_matrix_rows, n, least),
                    _MATRIX_ROW_SCHEMA,
                )
            )
        classes = materialize(_build_equivalence_classes(matrix_rows))
        tiles = _group_by_tile(
            matrix_rows, _assign_blocks(classes, block_entries), least
        )
        tile_links = tiles.applyInArrow(
            lambda tile: call_and_release_memory(_find_tile_links, least, tile),
            _TILE_RESULT_SCHEMA,
        )
        return _assign_groups(matrix_rows, classes, materialize(tile_links), least)

    return materialize_result(docs.sparkSession, compute)


def _meets_threshold(
    count: Column | np.ndarray, total: Column | np.ndarray, least: Fraction
):
    """Check whether `count` / `total` is at least `least`, using exact integer arithmetic."""
    return count * least.denominator >= total * least.numerator


def _build_incidence_matrix(
    n: int, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and each entry's row and column, in row-major order."""
    words = Words.split(pc.ascii_lower(docs["text"]))
    row_indices = words.owners()
    is_shingle_end = words.positions() >= np.minimum(words.lengths, n)[row_indices] - 1
    hashes = hash_ngrams(words.hashes(), words.lengths, n)[is_shingle_end]
    shingles, columns = np.unique(hashes, return_inverse=True)
    cells = np.sort(row_indices[is_shingle_end] << 32 | columns)
    cells = cells[np.diff(cells, prepend=-1) > 0]
    return shingles, cells >> 32, cells & 0xFFFFFFFF


def _count_shingles(n: int, docs: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    shingles, _, columns = _build_incidence_matrix(n, docs)
    return shingles, [shingles.astype(np.uint32), np.bincount(columns)]


def _sum_frequencies(counts: np.ndarray) -> np.ndarray:
    return sum_by_key(counts["key"], counts["documents"])[0]


def _build_matrix_rows(
    n: int, least: Fraction, docs: pa.Table, frequencies: np.ndarray
) -> pa.Table:
    """List each document's shared columns, rarest first, or none if too few to meet the threshold.

    The first `n_rarest` columns form the prefix: any matching document contains at least one of
    them. `rarest_reach` is the highest document frequency in that prefix.
    """
    shingles, row_indices, columns = _build_incidence_matrix(n, docs)
    sizes = np.bincount(row_indices, minlength=len(docs))
    min_overlap = -(-sizes * least.numerator // least.denominator)
    is_shared = frequencies[columns] > 1
    n_shared = np.bincount(row_indices[is_shared], minlength=len(docs))
    n_shared[n_shared < min_overlap] = 0
    keep_mask = is_shared & (n_shared > 0)[row_indices]
    row_indices = row_indices[keep_mask]
    columns = columns[keep_mask]
    columns = columns[np.lexsort((frequencies[columns], row_indices))]

    shared = shingles[columns].view(np.int64)
    offsets = lengths_to_offsets(n_shared)
    prefix_lengths = n_shared - min_overlap + 1
    signatures = [None] * len(docs)
    min_hashes = np.zeros_like(sizes)
    max_prefix_freq = np.zeros_like(sizes)
    for row in np.flatnonzero(n_shared):
        entries = shared[offsets[row] : offsets[row + 1]]
        signatures[row] = xxhash.xxh3_128_digest(entries, seed=int(sizes[row]))
        min_hashes[row] = entries.min()
        max_prefix_freq[row] = frequencies[
            columns[offsets[row] + prefix_lengths[row] - 1]
        ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "signature": pa.array(signatures, pa.binary()),
            "min_hash": min_hashes,
            "shared": to_list_array(shared, n_shared),
            "n_shared": n_shared,
            "n_rarest": prefix_lengths,
            "rarest_reach": max_prefix_freq,
        }
    )


def _build_equivalence_classes(matrix_rows: DataFrame) -> DataFrame:
    """Collapse documents with the same shingle count and shared columns into one row per class."""
    class_cols = ("n_shingles", "n_shared", "min_hash", "rarest_reach")
    return (
        matrix_rows.dropna(subset="signature")
        .withColumn("rarest", F.slice("shared", 1, col("n_rarest").cast("int")))
        .groupBy("signature")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("members"),
            *(any_value(name).alias(name) for name in (*class_cols, "rarest")),
        )
    )


def _assign_blocks(classes: DataFrame, block_entries: int) -> DataFrame:
    """Assign blocks to the classes whose prefix columns also occur outside the class."""
    candidates = classes.filter(col("rarest_reach") > col("members"))
    sort_cols = ["min_hash", "n_shingles", "class_id"]
    weight = greatest("n_shared", lit(_MIN_ENTRIES))
    offsets = with_preceding_sum(
        candidates.select(*sort_cols, "n_shared"), sort_cols, weight, "before"
    )
    blocks = offsets.select(
        "class_id", floor(col("before") / block_entries).alias("block")
    )
    output_cols = ("class_id", "members", "n_shingles", "rarest")
    return materialize(candidates.select(*output_cols).join(blocks, "class_id"))


def _group_by_tile(matrix_rows: DataFrame, classes: DataFrame, least: Fraction):
    """Replicate matrix rows to the tiles where they may have a match, and group them by tile."""
    prefix_entries = classes.select(
        "class_id", "block", "n_shingles", explode("rarest").alias("column")
    )
    block_stats = materialize(
        prefix_entries.groupBy("column", "block").agg(
            F.count("*").alias("holders"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
    )
    # Pair up blocks before rows. A column that occurs in many blocks is a skewed join key, so its
    # pairs are spread across tasks.
    block_pairs = spread_join(
        block_stats.select("column", "block"),
        block_stats.withColumnRenamed("block", "other"),
        "column",
    ).filter((col("block") != col("other")) | (col("holders") > 1))
    size = col("n_shingles")
    candidate_blocks = (
        prefix_entries.join(block_pairs, ["column", "block"])
        .filter(
            _meets_threshold(col("largest"), size, least)
            & _meets_threshold(size, col("smallest"), least)
        )
        .select("class_id", "other")
        .distinct()
    )
    matrix = matrix_rows.select(col("doc_id").alias("class_id"), "n_shingles", "shared")
    return (
        candidate_blocks.join(
            classes.select("class_id", "block", "members"), "class_id"
        )
        .join(matrix, "class_id")
        .withColumns(
            {"top": F.least("block", "other"), "side": greatest("block", "other")}
        )
        .groupBy("top", "side")
    )


def _find_tile_links(least: Fraction, tile: pa.Table) -> pa.Table:
    """Return each linked class's document link count and smallest connected class id in the tile."""
    tile = tile.sort_by("class_id")
    ids, sizes, member_counts, block, left_block, right_block = (
        tile[name].to_numpy()
        for name in ("class_id", "n_shingles", "members", "block", "top", "side")
    )
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    shared = tile["shared"].combine_chunks()
    overlaps = count_overlaps(shared.take(left), shared.take(right))
    is_linked = _meets_threshold(
        overlaps, sizes[left, None] + sizes[right] - overlaps, least
    )
    if left_block[0] == right_block[0]:
        is_linked = np.triu(is_linked, 1)
    left_idx, right_idx = np.nonzero(is_linked)
    edges = np.stack([left[left_idx], right[right_idx]])
    n_links = np.bincount(
        edges.ravel(), member_counts[edges[::-1]].ravel(), len(ids)
    ).astype(np.int64)
    roots = ids[find_component_roots(edges, len(ids))]
    return pa.table({"class_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size for every pair of a list in `left` and a list in `right`.

    Lists must not contain duplicates. A sparse column increments one cell per pair of its entries.
    Columns that would update a large share of the result are multiplied in dense chunks instead.
    """
    values = np.concatenate([side.flatten().to_numpy() for side in (left, right)])
    distinct_values, columns = np.unique(values, return_inverse=True)
    a, b = (
        _SparseColumns(side, side_columns, len(distinct_values))
        for side, side_columns in zip(
            (left, right), np.split(columns, [len(left.flatten())])
        )
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    pair_counts = a.lengths * b.lengths
    is_dense = pair_counts * _DENSE_SPEEDUP_FACTOR > counts.size

    dense_cols = np.flatnonzero(is_dense)
    for chunk in split_by_weight(
        np.full(len(dense_cols), len(left) + len(right)), _WORKING_SET_SIZE
    ):
        counts += (a.dense(dense_cols[chunk]).T @ b.dense(dense_cols[chunk])).astype(
            np.int64
        )

    sparse_cols = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for chunk in split_by_weight(pair_counts[sparse_cols], _WORKING_SET_SIZE):
        entry_cols = np.repeat(sparse_cols[chunk], a.lengths[sparse_cols[chunk]])
        left_rows = np.repeat(a.rows_in(sparse_cols[chunk]), b.lengths[entry_cols])
        cells = left_rows * len(right) + b.rows_in(entry_cols)
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


class _SparseColumns:
    """An incidence matrix in compressed sparse column (CSC) format."""

    def __init__(self, lists: pa.ListArray, columns: np.ndarray, n_columns: int):
        self.height = len(lists)
        self.rows = pc.list_parent_indices(lists).to_numpy()[np.argsort(columns)]
        self.lengths = np.bincount(columns, minlength=n_columns)
        self.starts = lengths_to_offsets(self.lengths)

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[ranges(self.starts[columns], self.lengths[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self.height), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.lengths[columns]),
            self.rows_in(columns),
        ] = 1
        return matrix


def _assign_groups(
    matrix_rows: DataFrame, classes: DataFrame, tile_links: DataFrame, least: Fraction
) -> DataFrame:
    """Merge the per-tile spanning forests and propagate each class's result to its documents."""
    edges = tile_links.select(col("class_id").alias("high"), col("root").alias("low"))
    roots = connected_components(edges).toDF("class_id", "root")
    external_links = tile_links.groupBy("class_id").agg(
        F.sum("n_links").alias("outside")
    )
    # The intersection of any two members of a class is exactly the class's shared columns.
    members_match = _meets_threshold(
        col("n_shared"), 2 * col("n_shingles") - col("n_shared"), least
    )
    n_links = when(members_match, col("members") - 1).otherwise(0) + zeroifnull(
        col("outside")
    )
    linked_classes = (
        classes.join(external_links, "class_id", "left")
        .join(roots, "class_id", "left")
        .select(
            "signature",
            coalesce("root", "class_id").alias("root"),
            n_links.alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    doc_signatures = matrix_rows.select("doc_id", "n_shingles", "signature")
    candidate_docs = lookup_join(
        doc_signatures.dropna(subset="signature"), linked_classes, "signature"
    )
    pruned_docs = doc_signatures.filter(col("signature").isNull())
    return candidate_docs.unionByName(pruned_docs, allowMissingColumns=True).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull(col("n_links")).alias("n_links"),
    )

"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Link exact duplicates to the lowest document id with that text and exclude them from the join.
2. Rank shingles by frequency with a count-min sketch and index each set by its prefix signatures.
   Most sets have enough unique shingles to need no signatures.
3. Verify each set against its pivot, the most central set in its largest bucket. This resolves a
   large cluster of near duplicates with one comparison per member.
4. Verify the remaining candidates, which share a signature but are not yet connected, exactly in
   bounded-size tiles. Each task returns a spanning forest instead of all matching pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    count,
    every,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    xxhash64,
)

from orderflow.llm.blocks import BLOCK_BYTES, Blocks
from orderflow.llm.corpus import Columns, list_array, select_id_and_text
from orderflow.llm.count_min import CountMinSketch
from orderflow.llm.signatures import FREQUENT_CLASSES, PrefixScheme
from orderflow.llm.words import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    tokenize_whitespace,
    window_hashes,
)
from orderflow.operators.graph import label_components
from orderflow.operators.joins import lookup_join, salted_lookup_join
from orderflow.session import materialize

TILE_SHINGLES = 2**17
# Minimum weight of a set when sizing tiles, which bounds the size of a tile's overlap matrix.
_SET_SHINGLES = 2**7
_MATRIX_CELLS = 2**22
_SKETCH_WIDTH = 2**23
_PROFILE_SCHEMA = (
    "doc_id long, original long, n_shingles long, shingles array<long>, "
    "signatures array<struct<signature: long, max_partner: long>>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    classes: tuple[tuple[int, int], ...] = FREQUENT_CLASSES,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

    Each document is represented by the set of 64-bit hashes of its ``shingle_words``-word
    shingles, after ASCII lowercasing; a shorter text is a single shingle. Two documents match if
    their Jaccard similarity is at least ``min_percent`` percent. No match is missed: ``classes``,
    ``tile_shingles`` and ``block_bytes`` only affect performance.

    Returns one row per input row. A null or blank text has no shingles and matches nothing. Rows
    with the same id share a component. A row with a null id matches nothing and has no component.
    Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word or more, and a similarity from 1 to 100 percent"
        )
    scheme = PrefixScheme(min_percent, classes)
    blocks = Blocks.deal(select_id_and_text(docs), block_bytes)
    blocks = Blocks(_mark_exact_duplicates(blocks.rows), blocks.shards)
    sketch = CountMinSketch(blocks.shards, 1, _SKETCH_WIDTH)
    estimates = sketch.count(
        blocks, lambda block: _build_shingle_sets(shingle_words, block)[1]
    )
    profiles = materialize(
        blocks.map_with(
            estimates,
            partial(_profile_block, shingle_words, scheme, sketch),
            _PROFILE_SCHEMA,
        )
    )

    shingle_sets = profiles.filter(size("signatures") > 0)
    postings = _find_colliding_postings(shingle_sets)
    members = _assign_pivot_groups(shingle_sets, postings, min_percent)
    edges = (
        profiles.filter(col("n_shingles") > 0)
        .select("doc_id", "original")
        .union(members.filter("group.settled").select("doc_id", "group.home"))
        .union(_find_edges_between_tiles(members, postings, min_percent, tile_shingles))
    )
    sizes = profiles.select("doc_id", "n_shingles")
    return label_components(sizes, edges.dropna(), "doc_id", "component_id")


def _mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``original``, the lowest id with the same text, to rows whose text is duplicated."""
    hashed = docs.withColumn("digest", sha2("text", 256))
    min_doc_id = F.min("doc_id").alias("original")
    digest_counts = hashed.groupBy("digest").agg(min_doc_id, count("*").alias("n"))
    originals = materialize(digest_counts.filter(col("n") > 1).drop("n"))
    return lookup_join(hashed, originals, ["digest"], "left").drop("digest")


def _build_shingle_sets(
    width: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all set sizes, each row's sorted shingles (omitting duplicate rows) and row offsets."""
    words = tokenize_whitespace(pc.ascii_lower(block["text"]))
    # Pad each text so that one shorter than the shingle width still yields a single shingle.
    padded_starts = words.bounds[:-1] + np.arange(block.num_rows) * (width - 1)
    padded = np.zeros(len(words.starts) + block.num_rows * (width - 1), np.uint64)
    padded[concat_ranges(padded_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded, width)[concat_ranges(padded_starts, counts)]
    for row_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        row_shingles.sort()

    rows = np.repeat(np.arange(block.num_rows), counts)
    is_distinct = run_start_mask(rows, shingles)
    sizes = np.bincount(rows[is_distinct], minlength=block.num_rows)
    is_indexed = _is_original(block)
    return (
        sizes,
        shingles[is_distinct & is_indexed[rows]],
        counts_to_offsets(sizes * is_indexed),
    )


def _is_original(block: pa.Table) -> np.ndarray:
    ids, texts = block["doc_id"], block["text"]
    has_original_id = (
        pc.equal(ids, pc.coalesce(block["original"], ids)).fill_null(False).to_numpy()
    )
    repeats_previous = pc.and_(
        pc.equal(ids[1:], ids[:-1]), pc.equal(texts[1:], texts[:-1])
    )
    return has_original_id & ~np.append(
        False, repeats_previous.fill_null(False).to_numpy()
    )


def _profile_block(
    width: int,
    scheme: PrefixScheme,
    sketch: CountMinSketch,
    block: pa.Table,
    estimates: pa.Table,
) -> Columns:
    """Return each row's set size, plus its shingles and signatures if it could have a match."""
    sizes, shingles, offsets = _build_shingle_sets(width, block)
    levels = sketch.levels(shingles, estimates)
    shared_counts = np.diff(counts_to_offsets(levels > 1)[offsets])
    is_candidate = (shared_counts > 0) & (shared_counts >= scheme.least_overlap(sizes))

    row_signatures = [(np.empty(0, np.uint64), np.empty(0, np.int64))] * block.num_rows
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        row_signatures[row] = scheme.signatures(shingles[row_slice], levels[row_slice])
    hashes, max_partners = map(np.concatenate, zip(*row_signatures))
    signatures = pa.StructArray.from_arrays(
        [hashes.view(np.int64), max_partners], ["signature", "max_partner"]
    )
    candidate_shingles = shingles[np.repeat(is_candidate, np.diff(offsets))].view(
        np.int64
    )
    return {
        "doc_id": block["doc_id"],
        "original": block["original"],
        "n_shingles": sizes,
        "shingles": list_array(
            candidate_shingles, counts_to_offsets(sizes * is_candidate)
        ),
        "signatures": list_array(
            signatures,
            counts_to_offsets([len(row_hashes) for row_hashes, _ in row_signatures]),
        ),
    }


def _find_colliding_postings(shingle_sets: DataFrame) -> DataFrame:
    """Return postings that share a signature and pass the length filter, with the bucket's pivot."""
    postings = shingle_sets.select("doc_id", "n_shingles", inline("signatures"))
    pivot_sort_key = struct(col("n_shingles") - col("max_partner"), "doc_id")
    buckets = postings.groupBy("signature").agg(
        count("*").alias("sets"),
        F.min(pivot_sort_key)["doc_id"].alias("pivot"),
        F.min("n_shingles").alias("least_size"),
        F.max("max_partner").alias("most_size"),
    )
    joined = salted_lookup_join(
        postings, buckets.filter(col("sets") > 1), ["signature"]
    )
    length_filter = expr("n_shingles <= most_size AND max_partner >= least_size")
    return materialize(joined.filter(length_filter).drop("least_size", "most_size"))


def _assign_pivot_groups(
    shingle_sets: DataFrame, postings: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``doc_id``, ``shingles`` and ``group``: the set's pivot and whether the two match.

    An unmatched set is ``remote`` if only a smaller set can match it. Two remote sets never match.
    """
    is_remote = every(col("max_partner") < col("n_shingles")).alias("remote")
    largest_bucket_pivot = F.min(struct(-col("sets"), "pivot"))["pivot"]
    pivots = materialize(
        postings.groupBy("doc_id").agg(largest_bucket_pivot.alias("home"), is_remote)
    )
    shingle_sets = shingle_sets.select("doc_id", "shingles")
    paired = salted_lookup_join(
        shingle_sets.join(pivots, "doc_id"),
        shingle_sets.toDF("home", "theirs"),
        ["home"],
        skewed_like=pivots,
    )
    overlap = size(array_intersect("shingles", "theirs")).cast("long")
    matches_pivot = _meets_jaccard_threshold(
        overlap, size("shingles").cast("long") + size("theirs"), min_percent
    )
    group = struct(
        "home",
        matches_pivot.alias("settled"),
        (col("remote") & ~matches_pivot).alias("remote"),
    )
    return materialize(paired.select("doc_id", "shingles", group.alias("group")))


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_percent: int
):
    return 100 * overlap >= min_percent * (size_sum - overlap)


def _find_candidate_group_pairs(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Return pairs of groups ``a`` and ``b`` (possibly equal) that may have undiscovered matches."""
    buckets = (
        postings.join(members.select("doc_id", "group"), "doc_id")
        .groupBy("signature", "group")
        .agg(F.min("n_shingles"), F.max("max_partner"), count("*"))
    )
    left = buckets.toDF("signature", "a", "a_least", "a_most", "a_sets")
    right = buckets.toDF("signature", "b", "b_least", "b_most", "b_sets")
    needs_self_join = (col("a") == col("b")) & ~col("a.settled") & (col("a_sets") > 1)
    can_match = (col("a_least") <= col("b_most")) & (col("b_least") <= col("a_most"))
    can_match &= ~(col("a.remote") & col("b.remote"))
    pairs = left.join(right, "signature").filter(
        ((col("a") < col("b")) | needs_self_join) & can_match
    )
    return pairs.select("a", "b").distinct()


def _find_edges_between_tiles(
    members: DataFrame, postings: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Partition groups into tiles and verify the tile pairs of each candidate group pair."""
    group_weight = F.sum(greatest(size("shingles"), lit(_SET_SHINGLES)))
    tile_counts = materialize(
        members.groupBy("group").agg(ceil(group_weight / tile_shingles).alias("tiles"))
    )
    tasks = _find_candidate_group_pairs(members, postings)
    for side in "ab":
        tasks = (
            tasks.join(tile_counts.toDF(side, "tiles"), side)
            .withColumn("slot", explode(sequence(lit(0), col("tiles") - 1)))
            .withColumn(side, struct(col(side).alias("group"), "slot"))
            .select("a", "b")
        )
    task_tiles = tasks.filter(col("a") <= col("b")).select(
        "a", "b", inline(array_distinct(array("a", "b")))
    )
    tile_index = pmod(xxhash64("doc_id"), col("tiles"))
    tiled = salted_lookup_join(members, tile_counts, ["group"]).withColumn(
        "slot", tile_index
    )
    tile_key = struct("group", "slot")
    task_inputs = tiled.join(task_tiles, ["group", "slot"]).select(
        struct("a", "b").cast("string").alias("task"),
        (tile_key == col("a")).alias("left"),
        (tile_key == col("b")).alias("right"),
        "doc_id",
        "shingles",
    )

    def verify_tile_pair(shingle_sets: pa.Table) -> pa.Table:
        return _find_spanning_edges(shingle_sets, min_percent)

    return task_inputs.groupBy("task").applyInArrow(
        verify_tile_pair, "doc_id long, root long"
    )


def _find_spanning_edges(shingle_sets: pa.Table, min_percent: int) -> pa.Table:
    """Return spanning edges that connect every left set to the right sets it matches."""
    sizes = pc.list_value_length(shingle_sets["shingles"]).to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(shingle_sets[side].to_numpy()) for side in ("left", "right")
    )
    overlaps = _compute_intersection_sizes(
        pc.list_flatten(shingle_sets["shingles"]).to_numpy(), sizes, left, right
    )
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(
            overlaps, sizes[left, None] + sizes[right], min_percent
        )
    )
    src, dst = left[rows], right[columns]
    roots = np.arange(shingle_sets.num_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    ids = shingle_sets["doc_id"].to_numpy()
    return pa.table({"doc_id": ids, "root": ids[roots]}).filter(ids != ids[roots])


def _compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets using binary matrix products."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros(
            (len(sizes), min(chunk_size, num_columns - start)), np.float32
        )
        matrix[rows[chunk], columns[chunk] - start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return overlaps

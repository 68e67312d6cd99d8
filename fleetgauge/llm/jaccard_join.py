"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. PartEnum signatures are shuffled, and those that occur only once are dropped. Each set then prunes as many of its
   most frequent signatures as it can without losing a match, so shared boilerplate generates no candidates.
3. The minimum id with a signature is its pivot, and all documents that share a signature under one pivot form its
   candidate group. Every similar pair is contained in at least one candidate group.
4. The sets in a candidate group are compared in tiles of bounded size, each of which returns at most one row per set.
   Unless links are being counted, members that match their pivot are marked ``settled`` and not compared pairwise.
5. The final groups are the connected components of these links.

No step enumerates the pairs in a bucket or caps the bucket size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetgauge.llm.partenum import PartEnum
from fleetgauge.llm.repeated_rows import profile_skew
from fleetgauge.llm.steps import (
    filter_by_row_keys,
    row_key,
    repartition_if_small,
    materialise,
)
from fleetgauge.llm.words import hash_windows, hash_words, split_words, iter_text_slices
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.skew import salted_join

# Approximate number of shingles per block. Each tile compares two blocks.
BLOCK_SHINGLES = 1 << 18

# Giving each set a minimum weight also bounds the number of sets per block.
_MIN_WEIGHT = 256
_MAX_MATRIX_CELLS = 1 << 22

_SET_FIELDS = {
    "n_shingles": pa.int64(),
    "fingerprint": pa.binary(),
    "shingles": pa.list_(pa.int64()),
}
_TILE_KEY = ("pivot", "first_block", "second_block")
_COMPARISON_SCHEMA = "fingerprint binary, doc_id long, root long, links long"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``row_key`` for every input row.

    A document's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams, after ASCII
    lowercasing. Two documents are linked if their Jaccard similarity is at least ``percent`` / 100 (inclusive).
    ``component_id`` is the minimum id in the connected component, and ``component_size`` is its number of ids.
    ``count_links`` adds ``n_links``, the number of other rows that each row is directly linked to.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text, or one without words, has an empty
    set and no links. Rows with the same id belong to one component, which can be linked through any of their texts.
    A row with a null id has no links and a null component. Empty input returns an empty result.
    """
    texts = repartition_if_small(docs.select(F.col("doc_id").cast("bigint"), "text"))
    texts_with_id = profile_skew(docs).thinned(texts.where("doc_id IS NOT NULL"))
    fingerprinted = materialise(
        _with_shingle_sets(
            texts.withColumn("row_key", row_key()),
            shingle_words,
            ["n_shingles", "fingerprint"],
        )
    )

    linkable = fingerprinted.where("doc_id IS NOT NULL AND n_shingles > 0")
    by_fingerprint = linkable.groupBy("fingerprint", "n_shingles")
    representatives = materialise(
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    root_ids = representatives.selectExpr("fingerprint", "doc_id AS root")
    links = salted_join(
        linkable, root_ids, ["fingerprint"], spread_by=["doc_id"]
    ).select("doc_id", "root")

    scheme = PartEnum(percent)
    sizes = representatives.groupBy("doc_id").agg(F.max("n_shingles").alias("size"))
    members = _build_candidate_groups(
        _find_shared_signatures(texts_with_id, shingle_words, scheme), sizes, scheme
    )
    candidate_texts = texts_with_id.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sets = _with_shingle_sets(
        candidate_texts, shingle_words, ["fingerprint", "shingles"]
    )
    sets = materialise(
        sets.join(representatives.drop("n_shingles"), ["doc_id", "fingerprint"])
    )

    flagged = (
        members.withColumn("settled", F.lit(False))
        if count_links
        else _flag_pivot_matches(members, sets, percent)
    )
    tiles = (
        _assign_tiles(flagged.join(sizes, "doc_id"), block_shingles)
        .join(sets, "doc_id")
        .groupBy(*_TILE_KEY)
    )
    matches = materialise(
        tiles.applyInArrow(
            lambda tile: _compare_tile(tile, percent), _COMPARISON_SCHEMA
        )
    )
    links = links.union(flagged.where("settled").select("doc_id", "pivot")).union(
        matches.select("doc_id", "root")
    )

    columns = [
        "coalesce(component, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        "row_key",
    ]
    if count_links:
        partial_counts = matches.select("fingerprint", "links").union(
            representatives.selectExpr("fingerprint", "copies - 1")
        )
        link_counts = partial_counts.groupBy("fingerprint").agg(
            F.sum("links").alias("links")
        )
        fingerprinted = salted_join(
            fingerprinted, link_counts, ["fingerprint"], "left", spread_by=["doc_id"]
        )
        columns.append("if(doc_id IS NULL, 0, coalesce(links, 0)) AS n_links")
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    return fingerprinted.join(components, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", *columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``: the one with the minimum id, with all its columns."""
    return filter_by_row_keys(
        docs,
        find_near_duplicate_groups(docs, shingle_words, percent).where(
            "doc_id <=> component_id"
        ),
    )


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, fields: list[str]
) -> DataFrame:
    """Replace the ``text`` column with the requested ``_SET_FIELDS`` of its shingle set."""
    result_type = pa.struct({name: _SET_FIELDS[name] for name in fields})

    def compute_set_fields(column: pa.Array) -> pa.Array:
        sets = (
            shingles.view(np.int64) for shingles in _shingle_sets(column, shingle_words)
        )
        return pa.array(
            [
                dict(
                    zip(
                        _SET_FIELDS,
                        (len(shingles), xxhash.xxh3_128_digest(shingles), shingles),
                    )
                )
                for shingles in sets
            ],
            result_type,
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for an inferred filter.
    set_column = F.arrow_udf(
        compute_set_fields, from_arrow_type(result_type)
    ).asNondeterministic()("text")
    return texts.withColumn("set", set_column).select(
        *texts.drop("text").columns, "set.*"
    )


def _find_shared_signatures(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Return the (``signature``, ``doc_id``, ``band``) rows whose signature occurs more than once."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield _compute_signatures(batch[rows], shingle_words, scheme)

    # Sort so that a retried task produces the same slices.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    signatures = sorted_texts.mapInArrow(
        generate_signatures,
        "signature long, doc_id long, band int, shared boolean, seen_before boolean",
    )
    # Duplicates within a slice are already flagged, so one row per slice is enough to detect duplicates across slices.
    # The remaining rows of a hot signature are salted by doc_id to avoid skew.
    occurrences = F.count("*").over(
        Window.partitionBy("signature", F.when(F.col("seen_before"), F.col("doc_id")))
    )
    shared = signatures.withColumn("shared", F.col("shared") | (occurrences > 1)).where(
        "shared"
    )
    return materialise(shared.select("signature", "doc_id", "band"))


def _build_candidate_groups(
    shared_signatures: DataFrame, sizes: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return distinct (``pivot``, ``doc_id``) rows. Each pivot is also a member of its own group.

    All sets prune signatures in the same order, so two similar sets both keep the rarest one that they share.
    """
    doc_band_window = Window.partitionBy("doc_id", "band")
    candidates = materialise(
        shared_signatures.join(sizes, "doc_id")
        .withColumns(
            {
                "spare": scheme.spare(F.col("size"), F.col("band")),
                "held": F.count("*").over(doc_band_window),
            }
        )
        .where("held > spare")
        .drop("size", "held")
    )
    buckets = candidates.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("pivot")
    )
    ranked = salted_join(
        candidates, buckets.where("holders > 1"), ["signature"], spread_by=["doc_id"]
    ).withColumn(
        "commonness",
        F.row_number().over(doc_band_window.orderBy(F.desc("holders"), "signature")),
    )
    members = materialise(
        ranked.where("commonness > spare").select("pivot", "doc_id").distinct()
    )

    # A cluster of near-duplicates has many pivots, and all its sets would be shuffled to each of them. To avoid this,
    # merge each group into the lowest-id group that its pivot belongs to.
    parent_pivots = members.groupBy("doc_id").agg(F.min("pivot")).toDF("pivot", "home")
    with_parent = salted_join(
        members, parent_pivots, ["pivot"], "left", spread_by=["doc_id"]
    )
    merged = with_parent.withColumn("home", F.least("home", "pivot")).selectExpr(
        "home", "explode(array(home, doc_id))"
    )
    return materialise(merged.distinct().toDF("pivot", "doc_id"))


def _flag_pivot_matches(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add a ``settled`` flag that is true for members that meet the similarity threshold with their pivot."""
    pivots = sets.selectExpr("doc_id AS pivot", "shingles AS others")
    pairs = salted_join(
        members.join(sets, "doc_id"),
        pivots,
        ["pivot"],
        spread_by=["doc_id"],
        census=members,
    )
    array_columns = (F.array_intersect("shingles", "others"), "shingles", "others")
    overlap, size, pivot_size = (
        F.size(shingles).cast("bigint") for shingles in array_columns
    )
    matches_pivot = F.bool_or(
        _meets_jaccard_threshold(overlap, size + pivot_size, percent)
    ).alias("settled")
    return materialise(pairs.groupBy("pivot", "doc_id").agg(matches_pivot))


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per member and tile that it belongs to.

    Blocks of members that are not ``settled`` are numbered first, and every tile includes at least one such block.
    ``pivots_so_far`` ensures that a pair occurring in several candidate groups is counted only in the first.
    """
    matches_pivot = F.col("settled")
    weight = F.greatest("size", F.lit(_MIN_WEIGHT))
    block_counts = members.groupBy("pivot").agg(
        F.ceil(
            F.sum(F.when(matches_pivot, 0).otherwise(weight)) / block_shingles
        ).alias("open"),
        F.ceil(
            F.sum(F.when(matches_pivot, weight).otherwise(0)) / block_shingles
        ).alias("closed"),
    )
    with_block_counts = salted_join(
        members, block_counts.where("open > 0"), ["pivot"], spread_by=["doc_id"]
    )
    with_pivots = with_block_counts.withColumn(
        "pivots_so_far",
        F.expr("collect_list(pivot) OVER (PARTITION BY doc_id ORDER BY pivot)"),
    )
    return with_pivots.selectExpr(
        "pivot",
        "doc_id",
        "pivots_so_far",
        "if(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open)) AS block",
        "explode(sequence(0, open + if(settled, 0, closed) - 1)) AS facing",
    ).withColumns(
        {
            "first_block": F.least("block", "facing"),
            "second_block": F.greatest("block", "facing"),
        }
    )


def _meets_jaccard_threshold(overlap, size_sum, percent: int):
    """Check whether the Jaccard similarity is at least ``percent`` / 100. Accepts Spark columns or NumPy arrays."""
    return overlap * (100 + percent) >= size_sum * percent


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    for rows in iter_text_slices(texts):
        words, word_counts = split_words(pc.ascii_lower(texts[rows]))
        pad_counts = np.where(
            word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0
        )
        padded = np.insert(
            hash_words(words), np.repeat(np.cumsum(word_counts), pad_counts), 0
        )
        hashes, window_starts = hash_windows(
            padded, word_counts + pad_counts, shingle_words
        )
        for shingles in np.split(
            hashes,
            np.searchsorted(window_starts, np.cumsum(word_counts + pad_counts)[:-1]),
        ):
            shingles.sort()
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def _compute_signatures(
    docs: pa.RecordBatch, shingle_words: int, scheme: PartEnum
) -> pa.RecordBatch:
    rows, bands, signature_arrays = [], [], []
    for row, shingles in enumerate(_shingle_sets(docs["text"], shingle_words)):
        for band in scheme.bands(len(shingles)) if len(shingles) else ():
            rows.append(row)
            bands.append(band)
            signature_arrays.append(scheme.signatures(shingles, band))
    signatures = np.concatenate([np.zeros(0, np.int64), *signature_arrays])
    counts = list(map(len, signature_arrays))
    # Dictionary codes are assigned in order, so a first occurrence has a higher code than all earlier rows.
    codes = pa.array(signatures).dictionary_encode().indices.to_numpy()
    return pa.record_batch(
        {
            "signature": signatures,
            "doc_id": docs["doc_id"].take(np.repeat(np.array(rows, np.int32), counts)),
            "band": np.repeat(np.array(bands, np.int32), counts),
            "shared": np.bincount(codes)[codes] > 1,
            "seen_before": np.diff(np.maximum.accumulate(codes), prepend=-1) == 0,
        }
    )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare the tile's two blocks and return the minimum reachable id and link count of each matching set."""
    unique_indices = pc.index_in(
        pc.unique(tile["fingerprint"]), tile["fingerprint"].combine_chunks()
    )
    tile = tile.take(unique_indices).sort_by("doc_id")
    left_rows, right_rows = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("first_block", "second_block")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(tile["shingles"], left_rows, right_rows)

    is_similar, is_new_pair = np.zeros((2, len(tile), len(tile)), bool)
    is_similar[np.ix_(left_rows, right_rows)] = _meets_jaccard_threshold(
        overlaps, sizes[left_rows, None] + sizes[right_rows], percent
    )
    is_new_pair[np.ix_(left_rows, right_rows)] = (
        _intersection_sizes(tile["pivots_so_far"], left_rows, right_rows) == 1
    )
    np.fill_diagonal(is_similar, False)
    is_similar |= is_similar.T
    link_counts = (is_similar & (is_new_pair | is_new_pair.T)) @ tile[
        "copies"
    ].to_numpy()
    result = tile.select(["fingerprint", "doc_id"]).append_column(
        "root", tile["doc_id"].take(_find_component_roots(is_similar))
    )
    return result.append_column("links", pa.array(link_counts)).filter(
        is_similar.any(axis=1)
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _intersection_sizes(
    sets: pa.ChunkedArray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set at ``left_rows`` with every other set at ``right_rows``.

    This is a product of incidence matrices, computed in chunks of columns. Elements that occur in only one set or in
    all sets need no column.
    """
    sizes = pc.list_value_length(sets).to_numpy()
    codes = sets.combine_chunks().flatten().dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(codes)
    needs_column = (frequencies > 1) & (frequencies < len(sizes))
    rows = np.repeat(np.arange(len(sizes)), sizes)[needs_column[codes]]
    columns = (np.cumsum(needs_column) - 1)[codes[needs_column[codes]]]

    overlaps = np.full(
        (len(left_rows), len(right_rows)),
        np.count_nonzero(frequencies == len(sizes)),
        np.int64,
    )
    width = np.count_nonzero(needs_column)
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, width, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((len(sizes), min(chunk_width, width - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left_rows] @ incidence[right_rows].T).astype(np.int64)
    return overlaps

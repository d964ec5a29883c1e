"""Near-duplicate detection with MinHash LSH: banding, verification and connected components.

1. Compute all signatures in one scan, and deduplicate documents with identical shingle sets.
2. Split the signatures into bands. Documents that share a band go into the same LSH bucket.
3. Compare each bucket member with only the bucket's first document. This connects a cluster of
   near duplicates of any size with a linear number of comparisons.
4. Buckets that still span several components may contain more edges. Split them into tiles of
   bounded size, and compare only documents from different components within each tile.

Each comparison checks the signatures first, then verifies the match on the full shingle sets.
Tasks emit only edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from latecast.llm.components import connected_components
from latecast.llm.shingles import SIGNATURE_DTYPE, MinHash
from latecast.llm.skew import (
    first_per_key,
    replicate_to_tiles,
    salted_join,
    slice_count,
    with_group_summary,
)
from latecast.llm.staging import Materializer, keep, staging
from latecast.llm.tasks import Records, map_groups, map_rows, utf8

TILE_DOCUMENTS = 256

# Beyond this many slices, prefiltering a bucket's members is cheaper than processing its tiles.
_HOT_BUCKET_SLICES = 4
_ANY_BAND = -1


def find_near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return one row per document with its ID, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their shingle sets is greater than or equal
    to the threshold. ``component_id`` is the smallest ID in the connected component, and that
    document is marked ``kept``. A task holds about ``tile_documents`` shingle sets at a time.

    Null and blank texts have no shingles and are never linked. Long texts are not truncated.
    Rows with a null ID are dropped, and rows that share an ID are deduplicated to the text with
    the smallest hash. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts_df = documents.select(
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_key"),
        utf8(text_column).alias("text"),
    ).filter("id IS NOT NULL")
    with staging(documents.sparkSession, "minhash") as materialize:
        signatures_df = materialize(
            first_per_key(_compute_signatures(texts_df, minhash), "id", "text_key")
        )
        non_empty_df = signatures_df.filter("n_shingles > 0")
        exact_groups_df = with_group_summary(
            non_empty_df, ["fingerprint"], "id", at_least=2
        )
        exact_duplicates_df = materialize(
            exact_groups_df.filter("id != first").select("id", "first")
        )

        bands_df = _assign_lsh_buckets(
            non_empty_df.join(exact_duplicates_df, "id", "left_anti"), minhash
        )
        members_df = materialize(
            with_group_summary(bands_df, ["bucket"], "id", at_least=2)
        )
        candidate_signatures_df = non_empty_df.join(
            members_df.select("id").distinct(), "id"
        )
        candidate_texts_df = texts_df.join(
            candidate_signatures_df.select("id", "text_key", "signature"),
            ["id", "text_key"],
        )
        candidates_df = materialize(first_per_key(candidate_texts_df, "id", "text_key"))

        star_edges_df = _find_verified_links(
            _build_star_tiles(members_df, tile_documents), candidates_df, minhash
        )
        star_components_df = connected_components(star_edges_df, materialize)
        tiles_df = _build_remaining_tiles(
            members_df,
            star_components_df,
            candidates_df,
            minhash,
            tile_documents,
            materialize,
        )
        edges_df = star_components_df.union(exact_duplicates_df).union(
            _find_verified_links(tiles_df, candidates_df, minhash)
        )
        labelled_df = signatures_df.join(
            connected_components(edges_df, materialize), "id", "left"
        )
        groups_df = labelled_df.select(
            col("id").alias(id_column),
            "n_shingles",
            coalesce("component", "id").alias("component_id"),
            isnull("component").alias("kept"),
        )
        return keep(groups_df, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one full input row per document marked ``kept`` by ``find_near_duplicate_groups``."""
    groups_df = find_near_duplicate_groups(documents, minhash, id_column, text_column)
    retained_ids_df = groups_df.filter("kept").select(col(id_column).alias("id"))
    keyed_df = documents.select(
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_key"),
        struct("*").alias("row"),
    )
    return first_per_key(
        keyed_df.join(retained_ids_df, "id", "left_semi"), "id", "text_key"
    ).select("row.*")


def _compute_signatures(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    def generate_signatures(records: Records) -> Iterator[tuple]:
        for record in records:
            shingles = minhash.shingles(record.text)
            fingerprint = xxhash.xxh3_128_digest(shingles.tobytes())
            yield record.id, record.text_key, len(
                shingles
            ), fingerprint, minhash.signature(shingles)

    schema = (
        "id long, text_key long, n_shingles long, fingerprint binary, signature binary"
    )
    return map_rows(texts_df, generate_signatures, schema)


def _assign_lsh_buckets(signatures_df: DataFrame, minhash: MinHash) -> DataFrame:
    bytes_per_band = minhash.band_rows * SIGNATURE_DTYPE.itemsize
    bands_df = signatures_df.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    band_signature = substring(
        "signature", col("band") * bytes_per_band + 1, lit(bytes_per_band)
    )
    return bands_df.select(
        "id", "band", xxhash64("band", band_signature).alias("bucket")
    )


def _build_star_tiles(members_df: DataFrame, tile_documents: int) -> DataFrame:
    """Build tiles with a bucket's first document on the build side and a slice of the rest as probes."""
    pairs_df = (
        members_df.filter("id != first")
        .groupBy("first", "id")
        .agg(F.max("size").alias("size"))
    )
    slice_index = pmod(xxhash64("id"), slice_count("size", tile_documents))
    endpoints = array(
        struct(col("first").alias("id"), lit(True).alias("held")),
        struct("id", lit(False).alias("held")),
    )
    tiles_df = pairs_df.select(
        xxhash64("first", slice_index).alias("tile"), inline(endpoints)
    ).distinct()
    return tiles_df.withColumns(
        {"probe": ~col("held"), "component": col("id"), "band": lit(_ANY_BAND)}
    )


def _build_remaining_tiles(
    members_df: DataFrame,
    components_df: DataFrame,
    candidates_df: DataFrame,
    minhash: MinHash,
    tile_documents: int,
    materialize: Materializer,
) -> DataFrame:
    """Build tiles pairing members outside a bucket's largest component with it and each other."""
    labelled_df = members_df.filter("id != first").join(components_df, "id", "left")
    labelled_df = labelled_df.withColumn("component", coalesce("component", "id"))
    multi_component_df = materialize(_filter_multi_component_buckets(labelled_df))
    is_hot_bucket = col("outsiders") > _HOT_BUCKET_SLICES * tile_documents
    if not multi_component_df.filter(is_hot_bucket).isEmpty():
        hot_candidates_df = candidates_df.join(
            multi_component_df.filter(is_hot_bucket), "id", "left_semi"
        )
        flagged_df = multi_component_df.join(
            _find_isolated_documents(hot_candidates_df, minhash), "id", "left"
        )
        multi_component_df = _filter_multi_component_buckets(
            materialize(flagged_df.filter(~is_hot_bucket | isnull("private")))
        )

    num_outside_slices, num_inside_slices = (
        slice_count(count_column, tile_documents)
        for count_column in ("outsiders", "insiders")
    )
    in_largest_component = col("component") == col("largest")
    id_hash = xxhash64("id")
    tiles_df = replicate_to_tiles(
        multi_component_df,
        own_slice=when(
            in_largest_component, num_outside_slices + pmod(id_hash, num_inside_slices)
        ).otherwise(pmod(id_hash, num_outside_slices)),
        partner_slices=when(in_largest_component, num_outside_slices).otherwise(
            num_outside_slices + num_inside_slices
        ),
    )
    return tiles_df.withColumn("tile", xxhash64("bucket", "low", "high"))


def _filter_multi_component_buckets(members_df: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, with counts inside and outside the largest component."""
    members_df = members_df.select("bucket", "band", "id", "component")
    component_sizes_df = members_df.groupBy("bucket", "component").count()
    bucket_stats_df = component_sizes_df.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return salted_join(
        members_df, bucket_stats_df.filter("outsiders > 0"), "bucket", spread_by="id"
    )


def _find_isolated_documents(candidates_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Find documents with too many unique (``private``) shingles to match any other candidate.

    A widely quoted passage can fill a bucket with documents that are not duplicates. Counting
    unique shingles prunes them with no false negatives and no pairwise comparisons.
    """

    def extract_shingles(records: Records) -> Iterator[tuple]:
        return (
            (record.id, minhash.shingles(record.text).view(np.int64))
            for record in records
        )

    shingle_sets_df = map_rows(
        candidates_df.select("id", "text"),
        extract_shingles,
        "id long, shingles array<long>",
    )
    shingles_df = shingle_sets_df.select(
        "id", size("shingles").alias("size"), explode("shingles").alias("key")
    )
    document_frequency_df = shingles_df.groupBy("key").agg(
        count("*").alias("users"), F.min("id").alias("id"), F.min("size").alias("size")
    )
    unique_counts_df = (
        document_frequency_df.filter("users = 1")
        .groupBy("id", "size")
        .agg(count("*").alias("private"))
    )
    num_shingles = col("size").cast("long")
    is_isolated = (
        100 * (num_shingles - col("private")) < minhash.threshold_percent * num_shingles
    )
    return unique_counts_df.filter(is_isolated).select("id", "private")


def _find_verified_links(
    tiles_df: DataFrame, candidates_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between components. Texts are shuffled to tiles only for signature matches."""
    tile_signatures_df = tiles_df.select(
        "tile", "id", "component", "band", "held", "probe"
    ).join(candidates_df.select("id", "signature"), "id")
    build_side_first = [desc("held"), "id"]
    signature_matches_df = map_groups(
        tile_signatures_df,
        ["tile"],
        partial(_verify_signatures, minhash),
        "tile long, id long, component long, held boolean, partners array<long>",
        build_side_first,
    )
    match_texts_df = signature_matches_df.join(candidates_df.select("id", "text"), "id")
    verify_tile = partial(_verify_jaccard, minhash)
    return map_groups(
        match_texts_df, ["tile"], verify_tile, "one long, other long", build_side_first
    )


def _verify_signatures(minhash: MinHash, tile: Records) -> Iterator[tuple]:
    """Yield the documents in a tile that share enough MinHash values with another document."""
    build_records, matched_build_ids = [], set()
    build_signatures = np.empty((0, minhash.hashes), SIGNATURE_DTYPE)
    build_ids = build_components = np.empty(0, np.int64)
    for record in tile:
        signature = np.frombuffer(record.signature, SIGNATURE_DTYPE)
        match_ids = []
        if record.probe:
            in_other_component = build_components != record.component
            hash_matches = build_signatures[in_other_component] == signature
            is_match = hash_matches.sum(axis=1) >= minhash.least_agreement
            if record.band != _ANY_BAND:
                # Verify a pair that shares several buckets only in its first matching band.
                band_matches = (
                    hash_matches[is_match]
                    .reshape(-1, minhash.bands, minhash.band_rows)
                    .all(axis=2)
                )
                is_match[is_match] = band_matches.argmax(axis=1) == record.band
            match_ids = build_ids[in_other_component][is_match].tolist()
            matched_build_ids.update(match_ids)
        if record.held:
            build_records.append((record, match_ids))
            build_signatures = np.vstack([build_signatures, signature])
            build_ids = np.append(build_ids, record.id)
            build_components = np.append(build_components, record.component)
        elif match_ids:
            yield record.tile, record.id, record.component, False, match_ids
    for record, match_ids in build_records:
        if match_ids or record.id in matched_build_ids:
            yield record.tile, record.id, record.component, True, match_ids


def _verify_jaccard(minhash: MinHash, tile: Records) -> Iterator[tuple]:
    """Verify a tile's candidates by exact Jaccard similarity and yield a spanning forest of the edges."""
    shingles_by_id = {}
    component_by_id = {}
    parents = {}

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for record in tile:
        shingles = minhash.shingles(record.text)
        if record.partners:
            is_similar = minhash.similar(
                shingles, [shingles_by_id[match_id] for match_id in record.partners]
            )
            matched_components = {
                component_by_id[record.partners[index]]
                for index in np.flatnonzero(is_similar)
            }
            for component in matched_components:
                record_root = find_root(record.component)
                match_root = find_root(component)
                if record_root != match_root:
                    parents[record_root] = match_root
                    yield record_root, match_root
        if record.held:
            shingles_by_id[record.id], component_by_id[record.id] = (
                shingles,
                record.component,
            )

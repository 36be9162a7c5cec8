"""Cluster near-duplicate documents using bottom-k sketches from a single hash function.

1. Documents with identical shingle sets are deduplicated to one representative, called a member.
2. The members' sketch values form an inverted index. Sketches with enough overlap must share one
   of their rarer values, so prefix filtering drops each member from the posting lists of its most
   frequent values, such as boilerplate. A member is dropped from all lists if too many of its
   shingles are unique to it, as with a filled-in template.
3. Members that share posting lists are packed into tiles of bounded size, and each pair of tiles
   that share a list is compared in one task. The union sketch filters candidate pairs and exact
   Jaccard similarity verifies them. A task emits at most one edge per member, never all pairs.
4. A long posting list is first compared only with the tile of its leader (lowest member id), which
   connects a large cluster of near-duplicates with linear work. After that, only members outside
   a list's largest component are compared with the whole list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from ratewright.llm.batches import (
    to_list_array,
    doc_id_ddl,
    map_chunks,
    lengths_to_offsets,
    small_arrow_batches,
)
from ratewright.llm.columns import pack_rows, sanitize_text
from ratewright.llm.components import connected_components
from ratewright.llm.shingles import ShingleSetComparator, SimilarityConfig, shingle_sets
from ratewright.llm.sieve import bloom_anti_join, bloom_inner_join
from ratewright.operators.joins import look_up
from ratewright.sources.workspace import Materializer, materialize, scratch_tables

DEFAULT_SIMILARITY = SimilarityConfig()
TILE_BYTES = 1 << 21

# Added to each text's size when packing tiles, which limits a tile to about a thousand members.
_MEMBER_OVERHEAD_BYTES = 2048
# A tile paired with many others is replicated in two stages, with one intermediate copy (relay)
# per this many tiles.
_TILES_PER_RELAY = 256

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest reachable id) and kept for every row.

    Texts that are null or have no words never match. Neither do rows with a null id, which are
    kept with a null component. Rows that share an id are clustered by their own texts, and clusters
    with the same component id are merged. ``tile_bytes`` affects performance, not the result.
    """
    return _cluster_documents(documents, similarity, tile_bytes).drop("text_hash")


def remove_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to one. Rows with a null id are all kept.
    """
    status_counts = (
        _cluster_documents(documents, similarity, tile_bytes)
        .groupBy(*_DOCUMENT_KEYS, "kept")
        .count()
    )
    duplicates = status_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    duplicate_keys = materialize(duplicates.drop("count"), "duplicates")
    rows = pack_rows(documents, "doc_id", _text_hash())
    unique_rows = bloom_anti_join(rows, duplicate_keys, _DOCUMENT_KEYS).select("row")
    repeated_keys = duplicate_keys.filter("kept")
    if not repeated_keys.isEmpty():
        min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = (
            bloom_inner_join(rows, repeated_keys, _DOCUMENT_KEYS)
            .groupBy(struct(*_DOCUMENT_KEYS))
            .agg(min_hash_row)
        )
        unique_rows = unique_rows.union(deduplicated.select("row"))
    return unique_rows.select("row.*")


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    texts = documents.select("doc_id", _text_hash(), sanitize_text())
    spark = documents.sparkSession
    with scratch_tables(spark, "near-duplicates") as materializer, small_arrow_batches(
        spark
    ):
        sketches = materializer(_compute_sketches(texts, similarity))
        members = materializer(_deduplicate_shingle_sets(sketches))
        postings = materializer(_build_inverted_index(members, similarity))
        indexed_members = materializer(
            members.select("member", *_DOCUMENT_KEYS).join(postings, "member", "semi")
        )
        candidates = materializer(_join_texts(indexed_members, texts))
        postings = materializer(
            _build_posting_lists(
                postings.join(
                    _find_unmatchable_members(candidates, similarity), "member", "anti"
                )
            )
        )
        components = _CandidateMatcher(
            candidates, similarity, tile_bytes, materializer
        ).components(postings)
        digest_components = _join_components(members, components).select(
            "digest", "component_id"
        )
        clustered = (
            look_up(sketches, digest_components, key="digest")
            .selectExpr(
                *_DOCUMENT_KEYS,
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
            )
            .withColumn("kept", expr("doc_id <=> component_id"))
        )
        return materialize(clustered, "groups")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, sketch and shingle set digest (null if it cannot match)."""

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        sketches = [shingles[: similarity.sketch_size] for shingles in sets]
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "sketch": to_list_array(
                np.concatenate(sketches), lengths_to_offsets([len(s) for s in sketches])
            ),
        }

    fields = "text_hash long, n_shingles long, digest binary, sketch array<long>"
    sketched = map_chunks(texts, sketch_chunk, f"{doc_id_ddl(texts)}, {fields}")
    is_matchable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    return sketched.withColumn("digest", when(is_matchable, sketched.digest))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    representative = F.min(struct(*_DOCUMENT_KEYS, "sketch")).alias("first")
    distinct_sets = (
        sketches.filter("digest IS NOT NULL").groupBy("digest").agg(representative)
    )
    return distinct_sets.select(
        monotonically_increasing_id().alias("member"), "digest", "first.*"
    )


def _build_inverted_index(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build prefix-filtered posting lists as (value, member, leader, length) rows.

    A pair that passes the sketch estimate shares at least ``needed`` values, so its rarest shared
    value is not among the ``needed - 1`` most frequent values of either sketch.
    """
    min_overlap = ceil(
        size("sketch") * similarity.min_matches / similarity.sketch_size
    ).cast("int")
    postings = members.select(
        "member", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    shared_values = postings.groupBy("value").count().filter("count > 1")
    frequency_window = Window.partitionBy("member").orderBy(desc("count"), "value")
    prefix_postings = (
        look_up(postings, shared_values, "inner", "value")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place >= needed")
    )
    return _build_posting_lists(prefix_postings)


def _build_posting_lists(postings: DataFrame) -> DataFrame:
    entries = postings.select("value", "member")
    list_stats = entries.groupBy("value").agg(
        F.min("member").alias("leader"), count("*").alias("length")
    )
    return look_up(entries, list_stats.filter("length > 1"), "inner", "value")


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    joined = bloom_inner_join(texts, members, _DOCUMENT_KEYS).dropDuplicates(["member"])
    size_bytes = octet_length("text") + _MEMBER_OVERHEAD_BYTES
    return joined.select("member", "doc_id", "text", size_bytes.alias("weight"))


def _find_unmatchable_members(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find members that share too few shingles with all other candidates combined to match any."""

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        return {
            "member": np.repeat(chunk["member"].to_numpy(), sizes),
            "size": np.repeat(sizes, sizes),
            "shingle": np.concatenate(sets),
        }

    texts = candidates.select("member", "text")
    return (
        map_chunks(texts, explode_shingles, "member long, size long, shingle long")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("member", "size")),
        )
        .filter("holders = 1")
        .groupBy("member", "size")
        .count()
        .filter(f"100 * (size - count) < {similarity.percent} * size")
    )


def _join_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = look_up(df, components.toDF("doc_id", "component_id"), key="doc_id")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


class _CandidateMatcher:
    """Finds near-duplicate edges among ``candidates``, the members in at least one posting list."""

    def __init__(
        self,
        candidates: DataFrame,
        similarity: SimilarityConfig,
        tile_bytes: int,
        materializer: Materializer,
    ):
        self._suspects = candidates
        self._similarity = similarity
        self._tile_bytes = tile_bytes
        self._keep = materializer

    def components(self, postings: DataFrame) -> DataFrame:
        known = self._suspects.selectExpr("doc_id AS node", "doc_id AS parent").filter(
            "false"
        )
        entries = postings.withColumn("probe", lit(True))
        oversized_lists = postings.filter(
            col("length") * _MEMBER_OVERHEAD_BYTES > self._tile_bytes
        )
        if not oversized_lists.isEmpty():
            leader_probe_entries = oversized_lists.withColumn(
                "probe", expr("member = leader")
            )
            known = self._extend(known, leader_probe_entries, tile_by=["home"])
            entries = self._with_outsiders_probing(postings, known)
        return self._extend(known, entries, tile_by=["home", "probe"])

    def _with_outsiders_probing(
        self, postings: DataFrame, known: DataFrame
    ) -> DataFrame:
        """Return lists that span several components, marking members outside the largest as probes."""
        components = _join_components(self._suspects, known).select(
            "member", "component_id"
        )
        entries = postings.join(components, "member")
        largest_components = (
            entries.groupBy("value", "component_id")
            .count()
            .groupBy("value")
            .agg(
                expr("max(struct(count, component_id)) AS largest"),
                expr("count(*) AS parts"),
            )
            .filter("parts > 1")
        )
        is_probe = expr("component_id <> largest.component_id AS probe")
        unresolved_lists = look_up(entries, largest_components, "inner", "value")
        return self._keep(
            unresolved_lists.select("value", "member", "leader", is_probe)
        )

    def _extend(
        self, known: DataFrame, entries: DataFrame, tile_by: Sequence[str]
    ) -> DataFrame:
        """Compare each list's probe tiles with all its tiles and return the updated components."""
        tiles = self._keep(self._tiles(entries, tile_by))
        tile_pairs = self._keep(_build_tile_pairs(entries, tiles))
        tiled_candidates = _join_components(self._suspects, known).join(tiles, "member")
        host_rows = (
            tiled_candidates.selectExpr("tile AS host", "component_id", "text")
            .join(tile_pairs.select("host", "relay").distinct(), "host")
            .join(tile_pairs, ["host", "relay"])
        )
        guest_rows = tiled_candidates.selectExpr(
            "tile AS guest", "component_id", "text"
        ).join(tile_pairs.filter("host <> guest"), "guest")
        columns = ["host", "guest", "component_id", "text"]
        tile_pair_rows = host_rows.selectExpr(*columns, "false AS is_guest").union(
            guest_rows.selectExpr(*columns, "true")
        )
        similarity = self._similarity
        edges = tile_pair_rows.groupBy("host", "guest").applyInArrow(
            lambda meeting: _link_meeting(meeting, similarity), known.schema
        )
        return connected_components(known.union(edges), self._keep)

    def _tiles(self, entries: DataFrame, tile_by: Sequence[str]) -> DataFrame:
        """Return (member, tile, relay). A member's ``home`` key is the lowest leader of its lists."""
        member_groups = (
            entries.groupBy("member")
            .agg(F.min("leader").alias("home"), F.max("probe").alias("probe"))
            .select("member", xxhash64(*tile_by).alias("home"))
            .join(self._suspects.select("member", "weight"), "member")
        )
        bucket_counts = member_groups.groupBy("home").agg(
            ceil(F.sum("weight") / self._tile_bytes).alias("slots")
        )
        bucket = pmod(xxhash64("member"), "slots")
        return look_up(member_groups, bucket_counts, key="home").select(
            "member",
            xxhash64("home", bucket).alias("tile"),
            floor(bucket / _TILES_PER_RELAY).alias("relay"),
        )


def _build_tile_pairs(entries: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return (host, guest, relay) for tile pairs that share a list in which the host has a probe."""
    tile_postings = (
        entries.join(tiles, "member")
        .groupBy("value", "tile", "relay")
        .agg(F.max("probe").alias("probe"))
    )
    probe_tiles = tile_postings.filter("probe").selectExpr("value", "tile AS host")
    pairs = tile_postings.join(probe_tiles, "value").filter("NOT probe OR host <= tile")
    return pairs.selectExpr("host", "tile AS guest", "relay").distinct()


def _link_meeting(meeting: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare the rows of one tile pair and return (node, parent) edges for merged components.

    Host rows are compared with guest rows, or with each other if the tile is paired with itself.
    """
    sets = shingle_sets(meeting["text"].combine_chunks(), similarity.shingle_words)
    comparator = ShingleSetComparator(sets, similarity)
    component_ids, component_idx = np.unique(
        meeting["component_id"].to_numpy(), return_inverse=True
    )
    is_guest = meeting["is_guest"].to_numpy()
    host_rows = np.flatnonzero(~is_guest)
    guest_rows = np.flatnonzero(is_guest)
    parent = np.arange(len(component_ids))
    for i, row in enumerate(host_rows):
        candidates = guest_rows if len(guest_rows) else host_rows[i + 1 :]
        unconnected = candidates[
            parent[component_idx[candidates]] != parent[component_idx[row]]
        ]
        if len(unconnected) and len(matches := comparator.similar(row, unconnected)):
            roots = parent[component_idx[[row, *matches]]]
            parent[np.isin(parent, roots)] = roots.min()
    reparented = np.flatnonzero(parent != np.arange(len(component_ids)))
    ids = pa.array(component_ids, meeting["component_id"].type)
    return pa.table(
        {"node": ids.take(reparented), "parent": ids.take(parent[reparented])}
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")

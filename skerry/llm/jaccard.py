"""Exact Jaccard similarity self-join on word shingles, computed in tiles per size band.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Each set gets blocking keys per size band; similar sets share at least one (:mod:`.shingles`).
3. A key's *pivot* is the smallest id with that key, and documents are grouped by pivot. Near
   duplicates share hundreds of keys but only a few pivots, so each set belongs to few groups.
4. Each group is partitioned into bounded blocks, and a pair of blocks is a tile (:mod:`.blocking`).
5. The tiles' spanning forests (:mod:`.tiles`) are merged into connected components.

Shingles are shuffled only for documents in a group. Counting links requires every tile of a group,
but finding components requires only a few: adjacent blocks connect a large cluster of near
duplicates, and only the sets outside that cluster are compared with all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from skerry.llm.blocking import Blocking
from skerry.llm.shingles import BANDS, KeyScheme, shingle_rarity, shingle_sets
from skerry.llm.texts import map_text_batches
from skerry.llm.tiles import link_tile
from skerry.operators.contraction import contract
from skerry.plans.joins import broadcast_if_small, lookup
from skerry.plans.scratch import StoredTable, read_stored_tables, store

_SET_KEYS = ["doc_id", "fingerprint"]
_TILE_KEYS = ["band", "pivot", "low", "high"]


def jaccard_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity
    greater than or equal to ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of directly linked rows. Shingles are compared by
    64-bit hash. The join is exact at any threshold, but its blocking keys are only selective at
    about 0.7 and above.

    Null texts and texts without words have no shingles and no links. Long texts are not truncated.
    Duplicate rows are preserved and count as copies of each other. Rows with a null id have no
    links and a null component.
    """
    candidates = _find_candidates(docs, width, threshold)
    members = candidates.members
    forests = candidates.compare(
        members, Blocking(members).all_blocks(), every_link=True
    )
    return candidates.describe([forests], _label_components([forests]))


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, component_id, is_linked)`` per row, grouped as in :func:`jaccard_groups`.

    Links between documents that are already connected are skipped, so the cost of a cluster of
    near duplicates is linear in its size rather than quadratic.
    """
    candidates = _find_candidates(docs, width, threshold)
    blocking = Blocking(candidates.members)
    forests = [
        candidates.compare(
            candidates.members, blocking.adjacent_blocks(), every_link=False
        )
    ]
    labels = _label_components(forests)
    if (
        blocking.has_large_groups
        and (assignments := blocking.around_strays(labels)).rows
    ):
        labels.discard()
        forests.append(candidates.compare(assignments, assignments, every_link=False))
        labels = _label_components(forests)
    is_linked = (col("n_links") > 0).alias("is_linked")
    return candidates.describe(forests, labels).select(
        "doc_id", "component_id", is_linked
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each :func:`jaccard_groups` component.

    Retained rows are unchanged, and duplicate rows are reduced to one. Rows with no words or a null
    id belong to no group and are always kept.
    """
    linked = near_duplicate_groups(docs, width, threshold).filter("is_linked")
    is_canonical = (col("doc_id") == col("component_id")).alias("leads")
    id_counts = linked.groupBy(col("doc_id").alias("id"), is_canonical).count()
    duplicate_ids = store(
        id_counts.filter("not leads or count > 1"), repeated=count_if("leads")
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids, duplicate_ids.size),
            docs["doc_id"] == ids["id"],
            how,
        )

    unique_docs = join_on_doc_id(duplicate_ids.frame, "left_anti")
    if duplicate_ids.metrics["repeated"]:
        repeated_canonical_docs = join_on_doc_id(
            duplicate_ids.frame.filter("leads"), "left_semi"
        )
        return unique_docs.union(repeated_canonical_docs.dropDuplicates(["doc_id"]))
    return unique_docs


@dataclass(frozen=True)
class _Candidates:
    """All rows with their representatives, and the candidate groups of possibly similar sets."""

    docs: DataFrame
    width: int
    threshold: Fraction
    described: StoredTable
    members: StoredTable

    def compare(
        self, members: StoredTable, places: StoredTable, every_link: bool
    ) -> StoredTable:
        """Compute a spanning forest per tile from the members' block assignments (``places``)."""
        threshold = self.threshold
        id_type = self.docs.dtypes[0][1]
        sets = _compute_member_shingles(members, self.docs, self.described, self.width)
        tiles = _tiles(sets, places).groupBy(_TILE_KEYS)
        schema = f"doc_id {id_type}, root {id_type}, n_links bigint"
        forests = tiles.applyInArrow(
            lambda tile: link_tile(threshold, tile, every_link), schema
        )
        return store(forests)

    def describe(self, forests: list[StoredTable], labels: StoredTable) -> DataFrame:
        """Return every row with its component id and the number of links found for it."""
        link_counts = read_stored_tables(forests).withColumnRenamed("doc_id", "node")
        degrees = link_counts.groupBy("node").agg(F.sum("n_links").alias("n"))
        linked = store(
            degrees.join(broadcast_if_small(labels.frame, labels.size), "node", "left")
        )
        for table in (labels, self.members, *forests):
            table.discard()
        profiles = self.described.frame.drop("fingerprint")
        return lookup(
            profiles, linked.frame, "node", "left", table_size=linked.size
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "node").alias("component_id"),
            (zeroifnull("n") + col("copies") - 1).alias("n_links"),
        )


def _find_candidates(docs: DataFrame, width: int, threshold: float) -> _Candidates:
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    if width < 1 or not 0 < threshold_ratio <= 1:
        raise ValueError("width must be positive and threshold above 0 and at most 1")
    docs = docs.select("doc_id", "text")
    profiles = store(
        _compute_profiles(
            docs, width, KeyScheme(threshold_ratio, shingle_rarity(docs, width))
        )
    )
    doc_metadata = store(_with_representatives(profiles.frame.drop("keys")))
    members = store(_group_members(profiles, doc_metadata))
    profiles.discard()
    return _Candidates(docs, width, threshold_ratio, doc_metadata, members)


def _compute_profiles(docs: DataFrame, width: int, scheme: KeyScheme) -> DataFrame:
    def profile_batch(texts: pa.Array) -> Iterator[dict]:
        for sets in shingle_sets(texts, width):
            yield {
                "n_shingles": list(map(len, sets)),
                "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                "keys": scheme.keys(sets),
            }

    schema = "n_shingles bigint, fingerprint binary, keys array<bigint>"
    profile = map_text_batches(profile_batch, "text", schema).alias("profile")
    return docs.select("doc_id", profile).select("doc_id", "profile.*")


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Add ``node``, the smallest id with the same shingle set, and ``copies``, its row count."""
    has_id = col("doc_id").isNotNull()
    duplicate_sets = store(
        profiles.filter(has_id & (col("n_shingles") > 0))
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = lookup(
        profiles,
        duplicate_sets.frame,
        "fingerprint",
        "left",
        table_size=duplicate_sets.size,
    )
    has_duplicate = has_id & col("node").isNotNull()
    return joined.select(
        *profiles.columns,
        when(has_duplicate, col("node")).otherwise(col("doc_id")).alias("node"),
        when(has_duplicate, col("copies")).otherwise(1).alias("copies"),
    )


def _group_members(profiles: StoredTable, doc_metadata: StoredTable) -> DataFrame:
    """Return ``(doc_id, band, pivot)`` for representatives that share a blocking key."""
    duplicates = store(
        doc_metadata.frame.filter(col("doc_id") != col("node")).select(_SET_KEYS)
    )
    postings = (
        profiles.frame.filter(col("doc_id").isNotNull())
        .join(
            broadcast_if_small(duplicates.frame, duplicates.size),
            _SET_KEYS,
            "left_anti",
        )
        .select("doc_id", explode("keys").alias("key"))
    )
    shared_keys = store(
        postings.groupBy("key")
        .agg(
            F.min("doc_id").alias("pivot"),
            F.max("doc_id").alias("last"),
            count("*").alias("n"),
        )
        .filter(col("pivot") != col("last"))
    ).frame
    # Most shared keys have only two documents, which min and max identify without a join.
    min_max_postings = shared_keys.select(
        explode(array("pivot", "last")).alias("doc_id"), "key", "pivot"
    )
    frequent_keys = store(shared_keys.filter(col("n") > 2).select("key", "pivot"))
    shared_postings = min_max_postings.unionByName(
        lookup(postings, frequent_keys.frame, "key", table_size=frequent_keys.size)
    )
    return shared_postings.select(
        "doc_id", pmod("key", lit(BANDS)).alias("band"), "pivot"
    ).distinct()


def _compute_member_shingles(
    members: StoredTable, docs: DataFrame, doc_metadata: StoredTable, width: int
) -> DataFrame:
    """Compute ``(doc_id, shingles, copies)`` for each group member from its text."""

    def shingle_batch(texts: pa.Array) -> Iterator[dict]:
        for sets in shingle_sets(texts, width):
            yield {
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "shingles": [shingles.tobytes() for shingles in sets],
            }

    member_ids = broadcast_if_small(
        members.frame.select("doc_id").distinct(), members.size
    )
    representatives = doc_metadata.frame.filter(col("doc_id") == col("node")).join(
        member_ids, "doc_id", "left_semi"
    )
    member_fingerprints = store(representatives.select(*_SET_KEYS, "copies").distinct())
    shingle_struct = map_text_batches(
        shingle_batch, "text", "digest binary, shingles binary"
    ).alias("spelled")
    sets = docs.join(member_ids, "doc_id", "left_semi").select("doc_id", shingle_struct)
    # Plain equality would push a null filter below the projection and shingle every text twice.
    return (
        sets.select("doc_id", "spelled.*")
        .distinct()
        .join(
            broadcast_if_small(member_fingerprints.frame, member_fingerprints.size),
            "doc_id",
        )
        .filter(col("digest").eqNullSafe(col("fingerprint")))
        .select("doc_id", "shingles", "copies")
    )


def _tiles(sets: DataFrame, places: StoredTable) -> DataFrame:
    """Replicate each set to every tile that includes its block, across all of its groups."""
    groups = collect_list(struct("pivot", "block", "first", "last")).alias("groups")
    assignments_by_set = places.frame.groupBy("doc_id", "band").agg(groups)
    return (
        sets.join(broadcast_if_small(assignments_by_set, places.size), "doc_id")
        .select("*", inline("groups"))
        .withColumn(
            "earlier_pivots",
            F.filter("groups.pivot", lambda other_pivot: other_pivot < col("pivot")),
        )
        .withColumn("other", explode(sequence("first", "last")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "doc_id", "copies", "earlier_pivots", "shingles")
    )


def _label_components(forests: list[StoredTable]) -> StoredTable:
    return contract(
        read_stored_tables(forests).select("doc_id", "root").toDF("src", "dst")
    )

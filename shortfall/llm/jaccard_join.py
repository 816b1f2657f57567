"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on it.

1. Compute a bitmap signature for each shingle set. Identical sets are deduplicated to one *representative*.
2. Prefix filtering: under any fixed ordering, similar sets must share several prefix shingles, so those are used to
   block documents into *pools*. Frequent shingles sort last, which keeps boilerplate from creating pools.
3. Split each pool into *tiles* by set-size band. Within a tile, the overlap is bounded from above by the signatures'
   Hamming distance (Sandes, Teodoro and Melo, "Bitmap filter", 2020) and by each document's prefix position.
4. Verify the remaining candidates. A tile fetches each required sorted array of 64-bit shingle hashes once, intersects
   the arrays and emits only matching pairs (edges). A pair that shares several pools is handled by the first one.

No step produces false negatives. Grouping does not need every edge and skips pairs that are already connected, so a
large cluster of near duplicates costs about one intersection per document.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle width yields one
shingle. A null or blank text yields none and matches nothing. Rows with the same id belong to the same group. A row
with a null id only joins the group of an identical set, and its `component_id` is null if there is none.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from shortfall.llm.arrays import counts_to_offsets, expand_runs, find, run_start_mask
from shortfall.llm.corpus import (
    arrow_schema,
    doc_key,
    prepare_lookup_table,
    map_text_batches,
    checkpoint_and_free_shuffle,
    estimate_task_count,
    select_texts,
    exclude_by_doc_key,
)
from shortfall.llm.tiles import TILE_SIDE, tiles
from shortfall.llm.words import hash_word_ngrams, split_words
from shortfall.operators import skew
from shortfall.operators.components import connected_components

_FREQUENCY_BUCKETS = 1 << 21
_MIN_BITS_PER_SHINGLE = 4
_NUM_PIVOTS = 32
# Prefixes are extended beyond their minimum length by this fraction of the overlap required for a match.
_MARGIN = Fraction(1, 25)
_SIGNATURE_SCHEMA = """
    doc_id bigint, doc_key struct<id_rank: bigint, text_hash: bigint>, n_shingles bigint, fingerprint binary,
    bitmap binary, repeated_cells array<int>
"""
# Shingle budget for each side of a tile, so that tiles hold fewer documents when the documents are long.
_SHINGLES_PER_TILE_SIDE = 1 << 19
# Maximum number of earlier pools listed per record. A pair that shares only later ones may be verified more than once.
_MAX_EARLIER_POOLS = 16
# Roles in a pool. A probe (seeker) is compared with members that have a lower role, or the same role and a lower id.
_MEMBER, _BOTH, _SEEKER = range(3)
_TILE_KEY = ["pool", "band", "tile"]
_CANDIDATE_SCHEMA = """
    pool bigint, band bigint, tile bigint, slot int, doc_id bigint, component bigint, n_shingles bigint,
    fingerprint binary, partners array<int>
"""
_EDGE_SCHEMA = "left bigint, right bigint, intersection bigint, union bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**4)

    def is_reached(self, overlap, size_sum):
        """Return whether two sets with this overlap meet the threshold. Accepts scalars, arrays or columns."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `doc_key` for every row."""
    rows, members, shingle_arrays = _prepare_join_inputs(docs, similarity)

    def find_connecting_edges(members: DataFrame, role: Column) -> DataFrame:
        return _find_edges(
            members, role, shingle_arrays, similarity, skip_connected=True
        ).select("left", "right")

    # Comparing each document with a few random pivots from its pool connects almost all near duplicates.
    is_pivot = expr(f"xxhash64(pool, doc_id) % ceil(pool_size / {_NUM_PIVOTS}) = 0")
    components = prepare_lookup_table(
        connected_components(
            find_connecting_edges(members, when(is_pivot, _BOTH).otherwise(_SEEKER))
        )
    )

    non_pivots = (
        members.filter(~is_pivot)
        .drop("component")
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
    )
    non_pivots = checkpoint_and_free_shuffle(
        _mark_passive_members(
            non_pivots.withColumn("component", coalesce("component", "doc_id"))
        )
    )
    if not non_pivots.isEmpty():
        edges = checkpoint_and_free_shuffle(
            find_connecting_edges(
                non_pivots, when(col("is_passive"), _MEMBER).otherwise(_BOTH)
            )
        )
        if not edges.isEmpty():
            components = prepare_lookup_table(
                connected_components(components.union(edges))
            )

    grouped = rows.join(
        components.toDF("representative", "component"), "representative", "left"
    )
    component_id = coalesce("component", "representative").alias("component_id")
    return grouped.select("doc_id", "n_shingles", component_id, "doc_key")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and a mapping from each row to its representative.

    Edges have the representative ids `left` < `right` and the sizes `intersection` and `union`. The mapping has `doc_id`
    and `representative`. Unlike `near_duplicate_groups`, this is quadratic in a group of distinct near duplicates.
    """
    rows, members, shingle_arrays = _prepare_join_inputs(docs, similarity)
    edges = _find_edges(
        members, lit(_BOTH), shingle_arrays, similarity, skip_connected=False
    ).distinct()
    return edges, rows.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each group, with all its columns. Repeated rows are deduplicated."""
    groups = near_duplicate_groups(docs, similarity)
    is_duplicate = col("component_id").isNotNull() & ~col("component_id").eqNullSafe(
        col("doc_id")
    )
    duplicate_keys = groups.groupBy("doc_key").agg(
        F.max(is_duplicate).alias("loses"), F.count("*").alias("rows")
    )
    duplicate_keys = checkpoint_and_free_shuffle(
        duplicate_keys.filter("loses OR rows > 1")
    )
    unique_docs = exclude_by_doc_key(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("NOT loses").select("doc_key")
    if repeated_keys.isEmpty():
        return unique_docs
    keyed_docs = docs.select(struct("*").alias("row"), doc_key().alias("doc_key"))
    deduplicated = keyed_docs.join(
        prepare_lookup_table(repeated_keys), "doc_key", "left_semi"
    ).dropDuplicates(["doc_key"])
    return unique_docs.union(deduplicated.select("row.*"))


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, lower=True)
    word_hashes = words.hashes()
    shingles = hash_word_ngrams(word_hashes, width)
    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        is_short = end - start < width
        hashes = (
            hash_word_ngrams(word_hashes[start:end], max(end - start, 1))
            if is_short
            else shingles[start : end - width + 1]
        )
        hashes = np.sort(hashes)
        sets.append(hashes[run_start_mask(hashes)])
    return sets


def bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap signature. The Hamming distance of two bitmaps is at most the sets' symmetric difference."""
    num_bits = max(64, 1 << (len(shingles) * _MIN_BITS_PER_SHINGLE).bit_length())
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def fold_bitmaps(bitmaps: list[bytes], num_bytes: int) -> np.ndarray:
    """XOR-fold each bitmap down to `num_bytes` bytes and return them as rows of 64-bit words."""
    chunked_bitmaps = (
        np.frombuffer(bits, np.uint64).reshape(-1, num_bytes // 8) for bits in bitmaps
    )
    return np.array([np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps])


def generate_candidate_pairs(
    probes: list[dict], members: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[dict, list]]:
    """Yield each probe of a tile with the members that pass the overlap bounds, most likely match first."""

    def get_field_arrays(name: str) -> tuple[np.ndarray, np.ndarray]:
        return np.array([record[name] for record in probes])[:, None], np.array(
            [record[name] for record in members]
        )

    ids, roles, components, sizes, reaches = map(
        get_field_arrays, ("doc_id", "role", "component", "n_shingles", "reach")
    )
    size_sums = np.add(*sizes)
    is_candidate = np.where(
        np.equal(*roles), np.greater(*ids), np.greater(*roles)
    ) & np.not_equal(*components)
    is_candidate &= similarity.is_reached(np.minimum(*reaches), size_sums)
    earlier_pools = [
        [
            {entry["pool"]: entry["reach"] for entry in record["earlier"]}
            for record in side
        ]
        for side in (probes, members)
    ]
    for pool in set().union(*earlier_pools[0]) & set().union(*earlier_pools[1]):
        pool_reaches = (
            [pools.get(pool, 0) for pools in side] for side in earlier_pools
        )
        is_candidate &= ~similarity.is_reached(
            np.minimum.outer(*pool_reaches), size_sums
        )
    if not is_candidate.any():
        return

    num_bytes = min(len(record["bitmap"]) for record in probes + members)
    probe_bitmaps, member_bitmaps = (
        fold_bitmaps([record["bitmap"] for record in side], num_bytes)
        for side in (probes, members)
    )
    for probe_idx in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[probe_idx])
        pair_sizes = size_sums[probe_idx, candidates]
        max_overlap = (
            pair_sizes
            - np.bitwise_count(
                member_bitmaps[candidates] ^ probe_bitmaps[probe_idx]
            ).sum(axis=1, dtype=np.int64)
        ) // 2
        passing = np.flatnonzero(similarity.is_reached(max_overlap, pair_sizes))
        if len(passing):
            ranked = candidates[
                passing[
                    np.argsort(
                        -max_overlap[passing] / pair_sizes[passing], kind="stable"
                    )
                ]
            ]
            yield probes[probe_idx], [members[member_idx] for member_idx in ranked]


def verify_candidate_pairs(
    tile: dict[int, dict], similarity: SimilarityConfig, skip_connected: bool
) -> Iterator[tuple]:
    """Yield (left, right, intersection, union) for each match in a tile. `partners` lists the candidates by slot."""
    sets = [
        np.frombuffer(tile[slot]["shingles"], np.uint64) for slot in range(len(tile))
    ]
    components = np.array([tile[slot]["component"] for slot in range(len(tile))])
    for slot, shingles in enumerate(sets):
        candidates = np.array(tile[slot]["partners"], int)
        batch_size = 1
        while len(candidates := candidates[components[candidates] != components[slot]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                8 * batch_size,
            )
            overlaps = intersections(shingles, [sets[other] for other in batch])
            size_sums = len(shingles) + np.array([len(sets[other]) for other in batch])
            for match_idx in np.flatnonzero(similarity.is_reached(overlaps, size_sums)):
                ids = sorted(
                    tile[endpoint]["doc_id"] for endpoint in (slot, batch[match_idx])
                )
                yield *ids, overlaps[match_idx], size_sums[match_idx] - overlaps[
                    match_idx
                ]
                if skip_connected:
                    components[components == components[batch[match_idx]]] = components[
                        slot
                    ]


def intersections(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of `own` with each array in `others`. All arrays must be sorted."""
    starts = counts_to_offsets([len(other) for other in others])[:-1]
    return np.add.reduceat(
        find(own, np.concatenate(others)) >= 0, starts, dtype=np.int64
    )


def _prepare_join_inputs(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their `representative`, the pool members, and the members' checkpointed shingle arrays.

    Any two similar representatives share a pool, in the same or adjacent bands, in which the `reach` of both is at least
    their overlap. The smaller one has `leads` set there: its `reach` is enough to match a set of its own size.
    """
    signatures = checkpoint_and_free_shuffle(_compute_signatures(docs, similarity))
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    duplicate_sets = by_fingerprint.agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("rows")
    ).filter("rows > 1")
    rows = signatures.join(prepare_lookup_table(duplicate_sets), "fingerprint", "left")
    rows = rows.withColumn("representative", coalesce("least_id", "doc_id"))

    # Bands are slightly wider than the maximum size ratio of two similar sets, to guard against rounding errors.
    band = floor(log("n_shingles") / math.log(1.001 / similarity.ratio)).alias("band")
    pools = prepare_lookup_table(
        _assign_pools(docs, _estimate_shingle_frequencies(signatures), similarity)
    )
    size = col("n_shingles")
    reach = least("reach", "n_shingles")
    doc_columns = [
        "doc_id",
        col("doc_id").alias("component"),
        size,
        "fingerprint",
        "bitmap",
        "earlier",
    ]
    is_leader = similarity.is_reached(reach, 2 * size).alias("leads")
    members = rows.filter("doc_id = representative AND n_shingles > 0").join(
        pools, "doc_id"
    )
    members = checkpoint_and_free_shuffle(
        members.select(
            "pool", band, reach.alias("reach"), is_leader, *doc_columns
        ).distinct()
    )

    min_leader_size = F.min(when(col("leads"), size)).alias("least_leader")
    pool_stats = members.groupBy("pool").agg(
        F.count("*").alias("pool_size"), min_leader_size
    )
    members = members.join(
        prepare_lookup_table(
            pool_stats.filter("pool_size > 1 AND least_leader IS NOT NULL")
        ),
        "pool",
    )
    members = members.filter(similarity.is_reached(reach, size + col("least_leader")))

    def serialize_shingles(batch: pa.RecordBatch) -> list:
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        return [
            batch["doc_id"],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [shingles.tobytes() for shingles in sets],
        ]

    member_texts = (
        select_texts(docs)
        .join(
            prepare_lookup_table(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        .distinct()
    )
    shingle_arrays = checkpoint_and_free_shuffle(
        map_text_batches(
            member_texts,
            serialize_shingles,
            "doc_id bigint, fingerprint binary, shingles binary",
        )
    )
    return (
        rows.select("doc_id", "doc_key", "n_shingles", "representative"),
        members,
        shingle_arrays,
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's signature. A batch's first row also holds the hash buckets of the batch's repeated shingles."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> list:
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        signature_columns = (
            [func(shingles) for shingles in sets]
            for func in (len, xxhash.xxh3_128_digest, bitmap)
        )
        shingles = np.sort(np.concatenate(sets))
        buckets = (shingles[~run_start_mask(shingles)] % _FREQUENCY_BUCKETS).astype(
            np.int32
        )
        return [
            batch["doc_id"],
            batch["doc_key"],
            *signature_columns,
            [buckets] + [None] * (len(sets) - 1),
        ]

    return map_text_batches(
        select_texts(docs, doc_key().alias("doc_key")),
        compute_batch_signatures,
        _SIGNATURE_SCHEMA,
    )


def _estimate_shingle_frequencies(signatures: DataFrame) -> np.ndarray:
    """Estimate the shingle frequency per hash bucket. Used only for ordering; any order yields the same pairs."""
    bucket_counts = (
        signatures.select(explode("repeated_cells").alias("cell"))
        .groupBy("cell")
        .count()
    )
    buckets, log_counts = (
        bucket_counts.selectExpr("cell", "tinyint(log2(count) * 2 + 1)")
        .toArrow()
        .columns
    )
    frequencies = np.zeros(_FREQUENCY_BUCKETS, np.int8)
    frequencies[buckets.to_numpy()] = log_counts.to_numpy()
    return frequencies


def _assign_pools(
    docs: DataFrame, frequencies: np.ndarray, similarity: SimilarityConfig
) -> DataFrame:
    """Return `pool`, `doc_id`, `reach` and the `earlier` pools, such that any two similar documents share a pool.

    A shingle's pool is the minimum id among the documents with that prefix shingle, so documents that share a long
    passage are paired once rather than once per shingle. With prefixes extended by k, similar documents share k prefix
    shingles (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). A document with fewer shared shingles has
    no match, and any other may ignore fewer than k / 2 of them, which prunes coincidental candidates.

    Before the first shingle that pairs two documents, they have only ignored shingles in common. Their overlap is thus
    bounded by each one's `reach`: those ignored shingles plus all shingles from that position on. Boilerplate sorts
    late, so its bound is low.
    """
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(frequencies)
    numerator, denominator = similarity.ratio.as_integer_ratio()
    margin_numerator, margin_denominator = (
        similarity.ratio * _MARGIN
    ).as_integer_ratio()

    def extract_prefixes(batch: pa.RecordBatch) -> list:
        sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = sizes * (denominator - numerator) // denominator - (
            -sizes * margin_numerator // margin_denominator
        )
        prefixes = [
            shingles[
                np.argsort(
                    broadcast_frequencies.value[shingles % _FREQUENCY_BUCKETS],
                    kind="stable",
                )[:length]
            ]
            for shingles, length in zip(sets, prefix_lengths)
        ]
        doc_columns = (
            np.repeat(values, prefix_lengths) for values in (batch["doc_id"], sizes)
        )
        return [np.concatenate(prefixes), expand_runs(prefix_lengths)[1], *doc_columns]

    schema = "shingle bigint, place int, doc_id bigint, size bigint"
    postings = map_text_batches(
        select_texts(docs).filter("doc_id IS NOT NULL"), extract_prefixes, schema
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("pool"), F.count("*").alias("holders")
    )
    shared_shingles = checkpoint_and_free_shuffle(
        shingle_stats.filter("holders > 1").select("shingle", "pool")
    )
    doc_window = Window.partitionBy("doc_id", "size")

    def prefix_margin(size_expr: str) -> Column:
        return expr(
            f"({size_expr} * {margin_numerator} + {margin_denominator - 1}) DIV {margin_denominator}"
        )

    min_shared = prefix_margin(
        f"((size * {numerator} + {denominator - 1}) DIV {denominator})"
    )
    count = col("count")
    should_keep = (F.sum(count).over(doc_window) >= min_shared) & (
        2 * F.sum(count).over(doc_window.orderBy(count, desc("pool"))) >= min_shared
    )
    ignored_before = least(
        F.sum(count).over(doc_window.orderBy("place")) - count,
        prefix_margin("size") - 1,
    )
    entries = (
        postings.join(shared_shingles, "shingle")
        .groupBy("doc_id", "size", "pool")
        .agg(F.count("*").alias("count"), F.min("place").alias("place"))
        .withColumns(
            {"stays": should_keep, "reach": col("size") - col("place") + ignored_before}
        )
        .filter("stays")
    )
    pools_by_doc = entries.groupBy("doc_id").agg(
        sort_array(collect_list(struct("pool", "reach"))).alias("pools")
    )
    earlier_expr = (
        f"filter(slice(pools, 1, {_MAX_EARLIER_POOLS}), other -> other.pool < own.pool)"
    )
    return pools_by_doc.selectExpr(
        "doc_id",
        f"inline(transform(pools, own -> (own.pool, own.reach, {earlier_expr})))",
    ).toDF("doc_id", "pool", "reach", "earlier")


def _mark_passive_members(members: DataFrame) -> DataFrame:
    """Flag as `is_passive` as many members of each pool as possible that need not be compared with each other.

    These are either the pool's largest component or its non-leaders. Pools with only passive members are dropped.
    """
    count_columns = expr("count(*) AS size"), expr("count_if(NOT leads) AS led")
    components = members.groupBy("pool", "component").agg(*count_columns)
    pools = components.groupBy("pool").agg(
        expr("max(struct(size, component)) AS top"),
        expr("sum(size) AS size"),
        expr("sum(led) AS led"),
    )
    pools = pools.filter("greatest(top.size, led) < size")
    pools = pools.selectExpr("pool", "IF(top.size > led, top.component, NULL) AS top")
    return members.join(prepare_lookup_table(pools), "pool").withColumn(
        "is_passive", expr("nvl(component = top, NOT leads)")
    )


def _find_edges(
    members: DataFrame,
    role: Column,
    shingle_arrays: DataFrame,
    similarity: SimilarityConfig,
    skip_connected: bool,
) -> DataFrame:
    """Return the edges between each pool's probes and members as `left`, `right`, `intersection` and `union`."""
    candidates = checkpoint_and_free_shuffle(
        _wanted(members.withColumn("role", role), similarity)
    )
    num_rows, estimated_size = candidates.selectExpr(
        "count(*)", "coalesce(sum(n_shingles * (8 + size(partners))), 0)"
    ).first()
    join_keys = ["doc_id", "fingerprint"]
    can_broadcast = num_rows <= skew.BROADCAST_ROWS
    joined = (
        shingle_arrays.join(broadcast(candidates), join_keys)
        if can_broadcast
        else skew.skew_join(candidates, shingle_arrays, join_keys)
    )
    schema = arrow_schema(_EDGE_SCHEMA)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(
            (row.as_py() for batch in batches for row in batch.to_struct_array()),
            itemgetter(*_TILE_KEY),
        )
        indexed_tiles = ({row["slot"]: row for row in rows} for _, rows in by_tile)
        edges = (
            edge
            for tile in indexed_tiles
            for edge in verify_candidate_pairs(tile, similarity, skip_connected)
        )
        return _to_record_batches(edges, schema)

    partitioned = joined.repartition(
        estimate_task_count(candidates, num_rows // TILE_SIDE + 1, estimated_size),
        *_TILE_KEY,
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY).mapInArrow(
        verify_partition, _EDGE_SCHEMA
    )


def _wanted(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per tile and document in a candidate pair, with its `slot` and the slots of its `partners`."""
    schema = arrow_schema(_CANDIDATE_SCHEMA)
    get_doc_fields = itemgetter("doc_id", "component", "n_shingles", "fingerprint")

    def build_candidate_rows(tile: dict) -> Iterator[tuple]:
        slots, partners = {}, {}
        for probe, candidates in generate_candidate_pairs(
            tile["seekers"], tile["members"], similarity
        ):
            probe_slot, *candidate_slots = (
                slots.setdefault(get_doc_fields(record), len(slots))
                for record in (probe, *candidates)
            )
            partners.setdefault(probe_slot, []).extend(candidate_slots)
        return (
            (*map(tile.get, _TILE_KEY), slot, *document, partners.get(slot, []))
            for document, slot in slots.items()
        )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for tile in batch.to_struct_array()
            for row in build_candidate_rows(tile.as_py())
        )
        return _to_record_batches(rows, schema)

    fields = [
        "doc_id",
        "component",
        "n_shingles",
        "fingerprint",
        "bitmap",
        "role",
        "reach",
        "earlier",
    ]
    records = members.select("pool", "band", "role", struct(*fields).alias("record"))
    probes = records.filter(col("role") >= _BOTH).withColumn(
        "band", expr("explode(sequence(band - 1, band + 1))")
    )
    tile_side = ceil(
        _SHINGLES_PER_TILE_SIDE * F.pow(lit(similarity.threshold), col("band"))
    )
    tiled = tiles(
        probes, records.filter(col("role") <= _BOTH), ["pool", "band"], tile_side
    )
    return tiled.filter(
        F.size(array_union("seekers.component", "members.component")) > 1
    ).mapInArrow(generate_candidates, _CANDIDATE_SCHEMA)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 10_000)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)

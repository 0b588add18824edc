"""Near-duplicate document detection with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Each permutation of a document's shingles yields two signature values, its minimum and its maximum. Each matches
between two documents with a probability equal to their Jaccard similarity, so a signature needs half as many
permutations as plain MinHash, and the two are negatively correlated, which lowers the variance. LSH banding
generates candidates, and every link is verified against the full sets of 64-bit shingle hashes.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Ragged,
    combine_hashes,
    map_texts,
    matrix_to_list_array,
    mix64,
    expand_ranges,
    hash_words,
)
from tillhouse.llm.documents import (
    KEY_SQL,
    KEY_TYPE,
    TEXT_BYTES_SQL,
    wrap_rows_with_key,
)
from tillhouse.llm.linking import find_candidate_buckets, cluster_similar_nodes
from tillhouse.operators.groups import join_group_summary
from tillhouse.scratch import materialize, materialize_and_release

_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class MinMaxHashConfig:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.

    With the default bands, the false negative rate is 5 in a million at exactly 75% similarity and negligible at
    85%. A lower `percent` needs more bands or fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if self.bands % 2 or not 0 < self.percent <= 100:
            raise ValueError(
                "The bands must be even in number, and the percentage between 1 and 100."
            )

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle yields one shingle."""
        word_hashes = hash_words(texts)
        width = self.shingle_words
        word_counts = word_hashes.sizes()
        text_starts = word_hashes.offsets[:-1] + np.arange(len(word_counts)) * (
            width - 1
        )
        padded = np.zeros(
            len(word_hashes.values) + len(word_counts) * (width - 1), np.uint64
        )
        padded[expand_ranges(text_starts, word_counts)] = word_hashes.values
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        shingle_starts = expand_ranges(text_starts, shingle_counts)
        shingles = combine_hashes(
            [padded[shingle_starts + offset] for offset in range(width)]
        )
        sets = [
            _sorted_distinct(part)
            for part in np.split(shingles, np.cumsum(shingle_counts)[:-1])
        ]
        return Ragged.with_sizes(
            np.concatenate(sets), [len(members) for members in sets]
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature row per set: the minimum of each permutation, then the maxima. Empty sets get zeros."""
        num_perms = self.bands * self.band_rows // 2
        multipliers, increments = (
            mix64(np.arange(1, 2 * num_perms + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(2, num_perms)
        )
        non_empty = sets.sizes() > 0
        shingles = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][non_empty]
        extrema = np.zeros((2, num_perms, len(non_empty)), np.uint32)
        for index in range(num_perms):
            permuted = shingles * (multipliers[index] | 1) + increments[index]
            extrema[0, index, non_empty] = np.minimum.reduceat(permuted, starts)
            extrema[1, index, non_empty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * num_perms, -1).T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to an LSH bucket. A permutation's minimum and maximum fall into different bands."""
        rows = signatures.reshape(len(signatures), self.bands, self.band_rows)
        band_ids = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint64), rows.shape[:2]
        )
        return combine_hashes([band_ids, *np.moveaxis(rows, 2, 0)]).view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame, hashing: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per input row.

    `component_id` is the lowest ID in the document's connected component, and the document with that ID is `kept`.
    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows that share an ID
    are each evaluated on their own text, and every duplicate row produces an output row. `component_id` is null only
    if all IDs in the group are null, in which case the group counts as kept.
    """
    sketches = _compute_sketches(docs, hashing)
    clustered = _cluster_shingle_sets(docs, sketches, hashing)
    representatives = join_group_summary(
        clustered.drop("key"), _select_representatives(clustered), ["root"]
    )
    non_empty_docs = (
        sketches.filter("n_shingles > 0")
        .join(representatives, "digest")
        .select("key", "n_shingles", "leader")
    )
    empty_docs = sketches.filter("n_shingles = 0").selectExpr(
        "key", "n_shingles", "key AS leader"
    )
    return non_empty_docs.unionByName(empty_docs).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the lowest key. All documents without words are retained."""
    sketches = _compute_sketches(docs, hashing)
    representatives = _select_representatives(
        _cluster_shingle_sets(docs, sketches, hashing)
    ).selectExpr("leader AS key")
    retained_keys = materialize_and_release(
        representatives.union(sketches.filter("n_shingles = 0").select("key")),
        "leaders",
    )
    return (
        wrap_rows_with_key(docs)
        .dropDuplicates(["key"])
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{KEY_SQL} AS key", f"{TEXT_BYTES_SQL} AS text")


def _compute_sketches(docs: DataFrame, hashing: MinMaxHashConfig) -> DataFrame:
    """Compute each row's `key`, `n_shingles`, LSH `buckets`, shingle set `digest` and unique `node` ID."""
    schema = f"key {KEY_TYPE}, n_shingles long, digest binary, buckets array<long>"
    sketches = map_texts(
        _select_keyed_texts(docs), partial(_sketch_batch, hashing), schema, _SLICE_BYTES
    )
    return materialize(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )


def _cluster_shingle_sets(
    docs: DataFrame, sketches: DataFrame, hashing: MinMaxHashConfig
) -> DataFrame:
    """Return the `digest`, lowest `key` and group `root` of each distinct non-empty shingle set."""
    non_empty = sketches.filter("n_shingles > 0")

    # Collapse all documents with identical shingle sets into a single node.
    distinct_sets = (
        non_empty.groupBy("digest")
        .agg(F.expr("min(struct(key, node)) AS first"))
        .select("digest", "first.*")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    members = find_candidate_buckets(non_empty.join(distinct_sets, "node", "left_semi"))
    candidates = (
        _select_keyed_texts(docs)
        .join(distinct_sets.join(members, "node", "left_semi"), "key")
        .dropDuplicates(["key"])
    )
    sets = map_texts(
        candidates.select("node", "text"),
        partial(_shingle_batch, hashing),
        "node long, content array<long>",
    )
    sets = materialize_and_release(sets, "shingle-sets")

    intersection_size = "bigint(size(array_intersect(content, other_content)))"
    total_size = "size(content) + size(other_content)"
    is_similar = f"{100 + hashing.percent} * {intersection_size} >= {hashing.percent}L * ({total_size})"
    roots = cluster_similar_nodes(
        members,
        sets,
        is_similar,
        partial(_bucket_by_rarest_shingles, sets, hashing.percent),
    )
    return distinct_sets.join(roots, "node", "left").selectExpr(
        "digest", "key", "coalesce(root, node) AS root"
    )


def _select_representatives(sets: DataFrame) -> DataFrame:
    return sets.groupBy("root").agg(F.expr("min(key) AS leader"))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _sketch_batch(
    hashing: MinMaxHashConfig, batch: pa.RecordBatch, texts: Ragged
) -> dict:
    sets = hashing.shingle_sets(texts)
    return {
        "key": batch["key"],
        "n_shingles": sets.sizes(),
        "digest": [
            hashlib.sha256(part).digest()[:16]
            for part in np.split(sets.values, sets.offsets[1:-1])
        ],
        "buckets": matrix_to_list_array(hashing.buckets(hashing.signatures(sets))),
    }


def _shingle_batch(
    hashing: MinMaxHashConfig, batch: pa.RecordBatch, texts: Ragged
) -> dict:
    sets = hashing.shingle_sets(texts)
    return {
        "node": batch["node"],
        "content": Ragged(sets.values.view(np.int64), sets.offsets).as_lists(),
    }


def _bucket_by_rarest_shingles(
    sets: DataFrame, percent: int, members: DataFrame
) -> DataFrame:
    """Assign nodes to one bucket for each of their rarest shingles (the positional filter of Xiao et al., 2008).

    With shingles ordered rarest first, the overlap of two sets is bounded by the length of either suffix starting at
    their first common shingle. The filter is lossless, and prunes documents that share only boilerplate, as well as
    heavily edited copies, before any pairs are generated.
    """
    shingles = sets.join(members.select("node", "root").distinct(), "node").selectExpr(
        "node", "root", "size(content) AS size", "explode(content) AS bucket"
    )
    doc_freqs = shingles.groupBy("bucket").agg(
        F.expr("count(*) AS holders"), F.expr("min(root) != max(root) AS crosses")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    )
    ranked = join_group_summary(
        shingles, doc_freqs.filter("crosses"), ["bucket"]
    ).withColumn("left", suffix_length)
    min_size = f"({percent}L * size + 99) DIV 100"
    max_size = f"{100 + percent}L * left DIV {percent} - size"
    with_bounds = ranked.selectExpr(
        "bucket",
        "node",
        "root",
        "size",
        f"{min_size} AS smallest",
        f"{max_size} AS largest",
    )
    return with_bounds.filter("smallest <= largest")

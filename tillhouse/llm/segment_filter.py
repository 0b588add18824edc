"""Candidate pair generation for an edit-distance similarity join in Spark SQL, with no false negatives.

An edit affects at most one of a string's disjoint segments. So of any k + c segments, at least c occur unchanged, and
near their original position, in every string within edit distance k (Li et al., 2011; Qin et al., 2011). The longer
string of a pair is indexed by its rarest segments, and the shorter one probes the index with all its q-grams.

A match counts only if the next segment (`sequel`) follows it with at most one edit (Kärkkäinen and Na,
2007), and if its shift, measured from either end, is at most the number of segments on that side. At least c matches
remain: segments seen minus edits seen must rise from 0 to the segment count minus k, and the last increase from each
level is such a segment. These filters drop nearly all spurious matches before they use any memory or disk.

Strings are grouped into length bins (`shelf`), each split by length into bounded index partitions (`tile`). Each string
probes the tiles that could hold a longer match, as part of a bounded probe partition (`party`). Only whole strings are
shuffled: their q-grams are generated, joined and counted in the task that handles an index/probe partition pair
(`meeting`). The number of these pairs, and so the runtime, is quadratic in the size of a bin. They are processed in
batches, each of which shuffles roughly the size of the input text and then releases its shuffle files.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize, materialize_and_release
from tillhouse.session import session_settings, get_shuffle_partitions

# Performance tuning only. Any positive values still find every similar pair.
_LENGTH_BINS_PER_DOUBLING = 5
_TILE_CHARACTERS = 3_000_000
_TILES_PER_PARTY = 8
_LEAST_WAVE_CHARACTERS = 200_000_000
_EXTRA_SEGMENTS = 4
_LARGE_BUCKET_SIZE = 16

# A segment's suffix (`sequel`) is packed into one long: a hashed byte per character, plus one for an insertion.
_SUFFIX_CHARS = 6
_NO_SUFFIX = -1


def possible_pairs(strings: DataFrame, similarity_percent: int) -> DataFrame:
    """Return candidate pairs (`node`, `other`, `hits`) from rows of `node`, `content` and group `root`.

    Includes every cross-group pair whose edit distance is at most `100 - similarity_percent` percent of the
    longer string's length.
    """
    sized_strings = strings.selectExpr(
        "node", "root", "content", "length(content) AS size"
    ).selectExpr("*", f"int({100 - similarity_percent}L * size DIV 100) AS budget")
    length_stats = materialize(
        sized_strings.groupBy("size", "budget").agg(F.expr("sum(size) AS characters")),
        "sizes",
    )
    length_bins = _assign_length_bins(length_stats)
    probe_tiles = _find_probe_tiles(length_stats, length_bins)
    bin_stats = materialize(
        _with_probe_partitions(_summarize_length_bins(length_bins), probe_tiles),
        "shelves",
    )
    num_partition_pairs, indexed_chars, shuffled_chars = bin_stats.agg(
        F.expr("coalesce(sum(tiles * parties), 0)"),
        F.expr("coalesce(sum(residing), 0)"),
        F.expr("coalesce(sum(residing * parties + visiting), 0)"),
    ).first()
    num_batches = 1 + shuffled_chars // max(indexed_chars, _LEAST_WAVE_CHARACTERS)
    # Use more tasks than partition pairs so that few tasks have to hold the segments of several pairs.
    num_tasks = max(
        get_shuffle_partitions(strings.sparkSession),
        4 * num_partition_pairs // num_batches,
    )

    def join_routing(routing: DataFrame) -> DataFrame:
        return sized_strings.join(
            F.broadcast(materialize(routing.join(bin_stats, "shelf"), "directions")),
            "size",
        )

    tile_ranges = probe_tiles.groupBy("shelf", "size").agg(
        F.expr("min(tile) AS first_tile"), F.expr("max(tile) AS last_tile")
    )
    probe_side = join_routing(tile_ranges).selectExpr(
        "*", "pmod(xxhash64(node), parties) AS party"
    )
    index_side = join_routing(length_bins.drop("budget")).selectExpr(
        "*",
        "(before + pmod(xxhash64(node), characters)) DIV share AS tile",
        "0L AS first_party",
        "parties - 1 AS last_party",
    )

    def partition_batch(
        df: DataFrame, own: str, other: str, batch_id: int
    ) -> DataFrame:
        """Replicate each string to its partition pairs in this batch, and repartition by pair.

        A pair belongs to batch `(shelf + tile + party) % num_batches`.
        """
        first_partition = f"first_{other} + pmod({batch_id} - shelf - {own} - first_{other}, {num_batches})"
        batch_rows = df.filter(f"{first_partition} <= last_{other}")
        batch_rows = batch_rows.withColumn(
            other,
            F.expr(
                f"explode(sequence({first_partition}, last_{other}, {num_batches}L))"
            ),
        )
        keyed_rows = batch_rows.selectExpr(
            "*",
            "xxhash64(shelf, tile, party) AS meeting",
            "hash(shelf, tile, party) AS room",
        )
        return keyed_rows.repartition(num_tasks, "room")

    batch_pairs = [
        _pairs(
            partition_batch(index_side, "tile", "party", batch_id),
            partition_batch(probe_side, "party", "tile", batch_id),
        )
        for batch_id in range(num_batches)
    ]
    return reduce(DataFrame.union, batch_pairs)


def _pairs(residents: DataFrame, visitors: DataFrame) -> DataFrame:
    """Materialize the candidate pairs within each partition pair and release their shuffle files."""
    pairs = (
        _hits(residents, visitors)
        .groupBy("room", "node", F.col("owner.node").alias("other"))
        .agg(F.expr("count(*) AS hits"), F.expr("max(owner.needed) AS needed"))
        .filter("hits >= needed")
    )
    with session_settings(
        pairs.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        return materialize_and_release(
            pairs.select("node", "other", "hits"), "possible-pairs"
        )


def _hits(residents: DataFrame, visitors: DataFrame) -> DataFrame:
    """Join the q-grams of the probe side (`visitors`) to the segments of the index side (`residents`).

    Returns a probe `node` and an indexed `owner` for each shared segment that passes the position and suffix filters.
    The join keys `room` and `slot` are ints, which Spark looks up as one long. Hash collisions only add matches.
    """
    suffix_mask = f"(shiftleft(1L, 8 * least(gram, {_SUFFIX_CHARS})) - 1)"
    return (
        _pieces(visitors, "1")
        .selectExpr(
            "room",
            "node",
            "root",
            "size",
            "gram",
            "at",
            "sequel",
            "hash(piece, place DIV zone) AS slot",
        )
        .join(_index_rarest_segments(residents).hint("shuffle_hash"), ["room", "slot"])
        .filter("NOT root <=> crowd")
        .selectExpr("*", "posexplode(sequels) AS (nth, expected)")
        .filter(
            f"expected = {_NO_SUFFIX} OR {_within_one_edit_sql('expected', 'sequel', suffix_mask)}"
        )
        .selectExpr(
            "room",
            "node",
            "root",
            "size",
            "gram",
            "at",
            "explode(array(owners[nth])) AS owner",
        )
        .selectExpr(
            "*",
            "abs(owner.at - at) AS from_start",
            "abs(owner.size - owner.at - size + at) AS from_end",
        )
        .filter("root != owner.root AND from_start + from_end <= owner.budget")
        .filter(
            "from_start <= owner.at DIV gram AND from_end < (owner.size - owner.at) DIV gram"
        )
        .filter("size < owner.size OR size = owner.size AND node < owner.node")
    )


def _within_one_edit_sql(suffix: str, other: str, mask: str) -> str:
    """Build a predicate that is true whenever `other` starts with the masked bytes of `suffix`, within one edit.

    After the lowest differing bit, the two must match either as is or with one of them shifted by a byte.
    """
    diff = f"(({suffix} ^ {other}) & {mask})"
    deletion_diff = f"(shiftright({suffix}, 8) ^ {other}) & shiftright({mask}, 8)"
    insertion_diff = f"({suffix} ^ shiftright({other}, 8)) & {mask}"
    return f"least(shiftright({diff}, 8), {deletion_diff}, {insertion_diff}) <= ({diff} & -{diff})"


def _assign_length_bins(length_stats: DataFrame) -> DataFrame:
    """Assign each length that allows at least one edit to a length bin (`shelf`).

    Also adds its character offset within the bin (`before`) and the number of characters per tile (`share`).
    """
    return (
        length_stats.filter("budget > 0")
        .selectExpr("*", f"int(log2(size) * {_LENGTH_BINS_PER_DOUBLING}) AS shelf")
        .selectExpr(
            "*",
            "sum(characters) OVER (PARTITION BY shelf ORDER BY size) - characters AS before",
        )
        .selectExpr("*", "sum(characters) OVER (PARTITION BY shelf) AS total")
        .selectExpr("*", f"ceil(total / ceil(total / {_TILE_CHARACTERS})) AS share")
        .drop("total")
    )


def _summarize_length_bins(length_bins: DataFrame) -> DataFrame:
    """Return each bin's characters (`residing`), `tiles`, segment length (`gram`) and position bucket width (`zone`)."""
    return length_bins.groupBy("shelf").agg(
        F.expr("sum(characters) AS residing"),
        F.expr("ceil(sum(characters) / max(share)) AS tiles"),
        F.expr(f"int(greatest(min(size DIV (budget + {_EXTRA_SEGMENTS})), 1)) AS gram"),
        F.expr("2 * max(budget) AS zone"),
    )


def _find_probe_tiles(length_stats: DataFrame, length_bins: DataFrame) -> DataFrame:
    """Join each length to every `tile` that could hold a match at least as long. These are contiguous within a bin."""
    tiles = (
        length_bins.selectExpr(
            "*",
            "explode(sequence(before DIV share, (before + characters - 1) DIV share)) AS tile",
        )
        .groupBy("shelf", "tile")
        .agg(F.expr("min(size - budget) AS smallest"), F.expr("max(size) AS largest"))
    )
    return length_stats.join(
        F.broadcast(tiles), F.expr("size BETWEEN smallest AND largest")
    )


def _with_probe_partitions(bin_stats: DataFrame, probe_tiles: DataFrame) -> DataFrame:
    """Add each bin's total probe characters (`visiting`) and the probe partitions its busiest tile needs (`parties`)."""
    tile_loads = probe_tiles.groupBy("shelf", "tile").agg(
        F.expr("sum(characters) AS arriving")
    )
    num_partitions = F.expr(
        f"ceil(max(arriving) / {_TILES_PER_PARTY * _TILE_CHARACTERS}) AS parties"
    )
    return bin_stats.join(
        tile_loads.groupBy("shelf").agg(
            F.expr("sum(arriving) AS visiting"), num_partitions
        ),
        "shelf",
    )


def _pieces(strings: DataFrame, step: str) -> DataFrame:
    """Extract a hashed q-gram (`piece`) of length `gram` every `step` characters.

    Its position (`place`) is measured in half characters from the middle of the string, so an edit on either side
    shifts it by at most one. UTF-32 allows constant-time slicing. `sequel` packs the characters after the q-gram,
    with the first in its lowest byte. Eight consecutive q-grams take their suffixes from the same two longs.
    """

    def pack_chars_sql(offsets: range) -> str:
        char_hashes = (
            f"hash(substring(content, 4 * (start + gram) + {4 * offset + 1}, 4)) & 255L"
            for offset in offsets
        )
        return " | ".join(
            f"shiftleft({byte}, {8 * index})" for index, byte in enumerate(char_hashes)
        )

    low = pack_chars_sql(range(8))
    high = pack_chars_sql(range(8, 8 + _SUFFIX_CHARS))
    return (
        strings.withColumn("content", F.expr("encode(content, 'UTF-32')"))
        .selectExpr(
            "*", "explode(sequence(0, int(length(content) DIV 4) - gram, 8)) AS start"
        )
        .selectExpr("*", f"inline(array(struct({low} AS low, {high} AS high)))")
        .selectExpr("*", "explode(sequence(0, 7)) AS later")
        .selectExpr("*", "start + later AS at")
        .filter(f"at + gram <= size AND at % {step} = 0")
        .selectExpr(
            "*",
            "xxhash64(substring(content, 4 * at + 1, 4 * gram)) AS piece",
            "2 * at - size AS place",
        )
        .selectExpr(
            "*",
            "shiftrightunsigned(low, 8 * later) | shiftleft(shiftleft(high, 8), 56 - 8 * later) AS sequel",
        )
        .drop("content", "start", "low", "high", "later")
    )


def _index_rarest_segments(strings: DataFrame) -> DataFrame:
    """Build an inverted index of each string's rarest segments.

    The key (`slot`) hashes a segment with a position bucket it can shift into. The posting list (`owners`) includes
    the number of matches `needed` for each string. Suffixes are also kept in a flat array (`sequels`), which is much
    faster to scan. Postings from a large group are listed separately under its root (`crowd`), so a probe string
    skips its own group in one step, regardless of the group's size.
    """
    extra_segments = f"greatest({_EXTRA_SEGMENTS}, (size DIV gram - budget) DIV 3)"
    large_group_root = f"IF(count(*) OVER (PARTITION BY root, room) >= {_LARGE_BUCKET_SIZE}, root, NULL) AS crowd"
    # The probe string is never longer, so a segment shifts towards an end only through deletions on that side.
    max_left_shift = "least(budget, 2 * (at DIV gram))"
    max_right_shift = "least(budget, 2 * ((size - at) DIV gram - 1))"
    return (
        _pieces(strings.selectExpr("*", large_group_root), "gram")
        .withColumn(
            "sequel", F.expr(f"IF(at + 2 * gram <= size, sequel, {_NO_SUFFIX})")
        )
        .selectExpr(
            "*", f"int(least({extra_segments}, size DIV gram - budget)) AS needed"
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY piece, room, meeting) AS uses")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node, room, meeting ORDER BY uses, place) AS rarity",
        )
        .filter("rarity <= budget + needed")
        .selectExpr(
            "*",
            f"explode(sequence((place - {max_left_shift}) DIV zone, (place + {max_right_shift}) DIV zone)) AS reached",
        )
        .groupBy(F.expr("hash(piece, reached) AS slot"), "room", "crowd")
        .agg(
            F.expr(
                "collect_list(struct(node, root, size, budget, at, needed, sequel)) AS owners"
            )
        )
        .selectExpr("room", "slot", "crowd", "owners.sequel AS sequels", "owners")
    )

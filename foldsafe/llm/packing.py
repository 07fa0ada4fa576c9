"""Pack tokenised documents into training sequences with few splits and little padding.

Only documents longer than a sequence are split. The pieces are partitioned into shards of bounded
size, and each shard is packed by best-fit decreasing and a swap-based local search (see
`bin_search`). Underfilled sequences are then repartitioned intact, so that free space from
different shards can be consolidated. Packing uses only the lengths; token ids are shuffled once,
when sequences are assembled.
"""

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    struct,
    xxhash64,
)

from foldsafe.errors import InputError
from foldsafe.llm import ragged
from foldsafe.llm.batches import cache_per_worker, unique_column_name, make_text_udf
from foldsafe.llm.bin_search import best_fit_decreasing, improve_by_swaps
from foldsafe.llm.segments import SegmentCache
from foldsafe.llm.vocabularies import LibraryTokenizer, VocabularyFile
from foldsafe.sources.scratch import materialize, materialize_as_parquet

ID_BYTES = 4
SHARD_PIECES = 16_384
_PLACEMENT_SCHEMA = (
    "row long, rank long, length long, sequence_id long, offset long, fill long"
)


class _DocumentSplitter:
    def __init__(self, vocabulary: VocabularyFile, capacity: int, end_id: int):
        self._tokenizer = LibraryTokenizer(vocabulary)
        self._capacity, self._end_id = capacity, end_id
        self._ids = SegmentCache(
            lambda uncached: (
                array("I", ids).tobytes() for ids in self._tokenizer.encode(uncached)
            ),
            pa.binary(),
        )

    def pieces(self, texts: pa.Array) -> pa.Array:
        segments = self._tokenizer.cut(texts)
        encoded = segments.join(self._ids(segments.distinct))
        data, bounds = ragged.flatten_bytes(encoded)
        ids = np.insert(
            data.view(np.uint32), bounds[1:] // ID_BYTES, self._end_id
        ).astype("<u4")
        bounds = bounds // ID_BYTES + np.arange(len(bounds))

        n_pieces = -(-np.diff(bounds) // self._capacity)
        piece_idx = ragged.spans(np.zeros_like(n_pieces), n_pieces)
        piece_bounds = np.append(
            np.repeat(bounds[:-1], n_pieces) + piece_idx * self._capacity, len(ids)
        )
        pieces = ragged.from_bytes(ids, piece_bounds * ID_BYTES, pa.binary())
        return ragged.from_values(pieces, ragged.lengths_to_bounds(n_pieces))


def tokenise_and_split(
    docs: DataFrame,
    vocabulary: VocabularyFile,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents, append `end_id`, and split them into pieces of at most `capacity` tokens.

    Returns the id, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `token_ids` as little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only `end_id`. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    get_splitter = cache_per_worker(
        docs.sparkSession, lambda: _DocumentSplitter(vocabulary, capacity, end_id)
    )
    pieces = make_text_udf(lambda texts: get_splitter().pieces(texts), "array<binary>")(
        text
    )
    exploded = docs.select(
        id_column, posexplode_outer(pieces).alias("piece", "token_ids")
    )
    return exploded.select(
        id_column,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("token_ids") / ID_BYTES).cast("long").alias("length"),
        "token_ids",
    )


def _build_placement(
    rows: pa.Table, bin_idx: np.ndarray, sequence_ids: np.ndarray
) -> pa.Table:
    """Assign contiguous offsets to the pieces in each bin, preserving row order."""
    order = np.argsort(bin_idx, kind="stable")
    rows, bin_idx = rows.select(["row", "rank", "length"]).take(order), bin_idx[order]
    lengths = rows["length"].to_numpy()
    bin_totals = np.bincount(bin_idx, lengths).astype(np.int64)
    offsets = (
        ragged.lengths_to_bounds(lengths)[:-1]
        - ragged.lengths_to_bounds(bin_totals)[bin_idx]
    )
    placement = {
        "sequence_id": sequence_ids[bin_idx],
        "offset": offsets,
        "fill": bin_totals[bin_idx],
    }
    return pa.table({name: rows[name] for name in rows.column_names} | placement)


def _n_shards(n_pieces: int) -> int:
    return max(1, -(-n_pieces // SHARD_PIECES))


def _group_by_shard(items: DataFrame, shard: Column, n_shards: int):
    """Group by shard with a fixed partition count, as Spark would coalesce such small partitions."""
    return (
        items.withColumn("shard", shard)
        .repartition(2 * n_shards, "shard")
        .groupBy("shard")
    )


def _pack_shards(items: DataFrame, n_pieces: int, capacity: int) -> DataFrame:
    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("rank", "ascending"), ("row", "ascending")])
        sizes = rows["length"].to_numpy()
        bin_idx = improve_by_swaps(
            sizes, best_fit_decreasing(sizes, capacity), capacity
        )
        return _build_placement(
            rows, bin_idx, (rows["shard"][0].as_py() << 32) + np.arange(len(sizes))
        )

    n_shards = _n_shards(n_pieces)
    shard = pmod("rank", lit(n_shards))
    # Duplicate rows share a rank. If that causes skew, shard by the materialized row id instead.
    if (
        not items.groupBy(shard)
        .count()
        .filter(col("count") > 2 * SHARD_PIECES)
        .isEmpty()
    ):
        shard = pmod(xxhash64("row"), lit(n_shards))
    return _group_by_shard(items, shard, n_shards).applyInArrow(
        pack_shard, _PLACEMENT_SCHEMA
    )


def _search_across_shards(placements: DataFrame, capacity: int) -> DataFrame:
    def repack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("rank", "sequence_id", "row")]
        )
        sequence_ids, bin_idx = np.unique(
            rows["sequence_id"].to_numpy(), return_inverse=True
        )
        bin_idx = improve_by_swaps(rows["length"].to_numpy(), bin_idx, capacity)
        return _build_placement(rows, bin_idx, sequence_ids)

    underfilled = placements.filter(col("fill") < capacity)
    n_shards = _n_shards(underfilled.count())
    shards = _group_by_shard(
        underfilled, pmod(xxhash64("sequence_id"), lit(n_shards)), n_shards
    )
    return placements.filter(col("fill") == capacity).union(
        shards.applyInArrow(repack_shard, _PLACEMENT_SCHEMA)
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Pieces need an id and a `length` from 1 to `capacity`; any other length raises `InputError`. Ties
    are broken by a hash of the id and length, so the layout is independent of row order. Duplicate
    rows and rows with null ids are each placed separately, and empty input gives empty output.
    Existing `sequence_id` and `offset` columns are overwritten; all others are preserved.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized = materialize_as_parquet(indexed)
    items = materialized.select(
        row_id_col, xxhash64(id_column, "length"), col("length").cast("long")
    )
    items = items.toDF("row", "rank", "length")
    has_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = items.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise InputError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    placements = _search_across_shards(
        materialize(_pack_shards(items, n_pieces, capacity)), capacity
    )
    positions = placements.select(col("row").alias(row_id_col), "sequence_id", "offset")
    return materialized.join(positions, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its `token_ids` and the `doc_ids` and `offsets` of its pieces.

    The offsets are used to build an attention mask. A sequence has at most as many pieces as tokens.
    """
    piece = struct("offset", col(id_column).alias("id"), "token_ids")
    grouped = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(piece)).alias("parts")
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )

"""Best-fit packing of documents into training sequences, splitting only oversized documents."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    element_indices,
    add_prefix_and_suffix,
)
from tallyhouse.llm.documents import (
    select_texts_with_id,
    columns_except,
    hint_shuffle_hash,
)
from tallyhouse.llm.tasks import Columns, map_shards, map_slices
from tallyhouse.llm.vocabularies import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    TokenizerFile,
    library_encoder,
    pack_ids,
)
from tallyhouse.sources.scratch import materialize_with_metrics, stored_result

SEQUENCE_CAPACITY = 2048
_PLACEMENT_SCHEMA = "item long, piece int, bin long, offset long, fill long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `capacity` tokens.

    Returns one row per chunk with `doc_id`, the zero-based chunk index `piece`, its `start` offset
    in the document, its `length` and its packed `ids`. Null or empty text produces a single chunk
    containing only the EOS token.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)

    def chunk_batch(batch):
        encoded = add_prefix_and_suffix(
            library_encoder(tokenizer_file)(batch["text"]), after=pack_ids(eos_id)
        )
        data, offsets = flatten_bytes(encoded)
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        row_indices, chunk_indices = element_indices(-(np.diff(offsets) // -capacity))
        chunk_offsets = np.append(
            offsets[row_indices] + chunk_indices * capacity, len(ids)
        )
        lengths = np.diff(chunk_offsets)
        chunks = binary_array(ids, chunk_offsets)
        return [
            batch["doc_id"].take(row_indices),
            chunk_indices,
            chunk_indices * capacity,
            lengths,
            chunks,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_texts_with_id(docs), chunk_batch, schema, ENCODING_SLICE_BYTES
    )


def pack_chunks(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    nearly_full: float = 0.998,
    items_per_group: int = 20_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Chunks are hash-partitioned into groups of about `items_per_group`, and each group is packed
    using best-fit decreasing, with ties broken by id. Bins with a fill ratio of at least
    `nearly_full` are final. The rest become the items of the next level, which has up to `fan_in`
    times fewer groups. This repeats until one group remains or the group count stops decreasing.

    Only ids and lengths are shuffled for packing. Other columns are joined back afterwards, and any
    existing `sequence_id` or `offset` is replaced. Duplicate chunks are packed and returned once.
    """
    pieces, metrics = materialize_with_metrics(
        pieces.select(columns_except(pieces, "sequence_id", "offset")),
        count=F.count("*"),
        unfit=F.count_if(~F.col("length").between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces are empty or longer than {capacity}."
        )
    placements = _assign_bins(
        pieces, metrics["count"], capacity, nearly_full, items_per_group, fan_in
    )
    join_keys = ["doc_id", "piece"]
    return pieces.join(hint_shuffle_hash(placements), join_keys).dropDuplicates(
        join_keys
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into sequences with `sequence_id`, ordered `doc_ids`, `length` and `ids`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks["doc_id"].alias("doc_ids"),
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
    )


@stored_result
def _assign_bins(
    pieces: DataFrame,
    count: int,
    capacity: int,
    nearly_full: float,
    per_group: int,
    fan_in: int,
) -> DataFrame:
    items = (
        pieces.groupBy("doc_id", "piece").max("length").toDF("item", "piece", "size")
    )
    opens_underfull_bin = (F.col("offset") == 0) & (
        F.col("fill") < nearly_full * capacity
    )
    levels = []
    num_groups = max(math.ceil(count / per_group), 1)
    while True:
        grouped_items = items.withColumn(
            "group", F.pmod(F.xxhash64("item", "piece"), F.lit(num_groups))
        )
        pack_fn = partial(_pack_group, capacity=capacity, level=len(levels))
        packed_items, metrics = materialize_with_metrics(
            map_shards("group", pack_fn, _PLACEMENT_SCHEMA, grouped_items.dropna()),
            underfull=F.count_if(opens_underfull_bin),
        )
        levels.append(packed_items)
        next_num_groups = math.ceil(
            max(num_groups / fan_in, metrics["underfull"] / per_group)
        )
        if next_num_groups >= num_groups or metrics["underfull"] < 2:
            break
        num_groups = next_num_groups
        items = packed_items.filter(opens_underfull_bin).selectExpr(
            "bin item", "0 piece", "fill size"
        )

    placements = levels.pop()
    while levels:
        bin_mapping = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        placements = (
            levels.pop()
            .join(bin_mapping, "bin", "left")
            .selectExpr(
                "item",
                "piece",
                "nvl(outer_bin, bin) AS bin",
                "offset + nvl(shift, 0) AS offset",
            )
        )
    return placements.selectExpr(
        "item AS doc_id", "piece", "bin AS sequence_id", "offset"
    )


def _pack_group(items: pa.Table, capacity: int, level: int) -> Columns:
    items = items.sort_by(
        [("size", "descending"), ("item", "ascending"), ("piece", "ascending")]
    )
    sizes = items["size"].to_numpy()
    bins, offsets = np.array(_best_fit(sizes.tolist(), capacity)).T
    bin_loads = np.bincount(bins, sizes).astype(np.int64)
    base_bin_id = level << 56 | items["group"][0].as_py() << 24
    return [items["item"], items["piece"], base_bin_id + bins, offsets, bin_loads[bins]]


def _best_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place each item in the fullest bin that fits it and return the (bin, offset) pairs."""
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    placements = []
    num_bins = 0
    for size in sizes:
        best_index = bisect_left(free_spaces, size)
        if best_index == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        placements.append((bin_id, capacity - free_space))
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return placements

"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick matching.

The corpus is range-partitioned by id into shards of bounded size. Matching every document against
the phrases of the whole corpus would be quadratic, so each shard builds its own automaton:

1. Each shard emits the hashes of its word windows, identifying the shards that share a window.
2. Each of those shards sends the shared passages to the next one. No shard sends or receives more
   than its own size, even if a passage appears in a third of all documents.
3. Each shard compiles its repeated passages, both received and local, into Aho-Corasick automata
   and scans all its documents with them. Only text matched by the automata is removed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql_text import identifier
from tallyhouse.llm.arrays import (
    TokenizedTexts,
    as_binary,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    merge_spans,
    run_offsets,
    remove_spans,
)
from tallyhouse.llm.documents import columns_except, range_starts, with_range_id
from tallyhouse.llm.tasks import Columns, map_shards

WINDOW_WORDS = 13
SHARD_BYTES = 3 << 20
_PHRASE_WINDOWS = 128
_AUTOMATON_BYTES = 1 << 20


def remove_repeated_phrases(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove phrases that also appear in a document with a smaller `doc_id`.

    A word and its trailing whitespace are removed if the word is among `window` consecutive words
    that also appear in such a document. Words are compared without normalization and against the
    original input, not the cleaned output. Adds or overwrites `n_words` (the original word count)
    and `n_removed`; all other columns are preserved. Null texts stay null, and duplicate input
    rows produce duplicate output rows.

    `shard_bytes` affects only performance: a task needs about 40 times that much memory.
    """
    docs = docs.select(columns_except(docs, "n_words", "n_removed")).filter(
        F.isnotnull("doc_id")
    )
    shard_starts = range_starts(docs, shard_bytes)
    other_columns = F.struct(columns_except(docs, "text")).alias("rest")
    # All three steps reuse this DataFrame, so Spark shuffles the texts only once.
    shards = with_range_id(
        docs.select("doc_id", "text", other_columns), shard_starts, "shard"
    )

    window_hashes = map_shards(
        "shard",
        partial(_collect_window_hashes, window=window, parts=len(shard_starts) + 1),
        "part long, shard int, hashes binary",
        shards,
    )
    transfers = map_shards(
        "part",
        _plan_shard_transfers,
        "shard int, hashes binary, receivers binary",
        window_hashes,
    )
    passages = map_shards(
        "shard",
        partial(_extract_passages, window=window),
        "shard int, text binary",
        shards,
        transfers,
    )
    result_schema = StructType.fromDDL("text string, n_words long, n_removed long")
    cleaned = map_shards(
        "shard",
        partial(_remove_repeats, window=window),
        result_schema.add(shards.schema["rest"]),
        shards,
        passages,
    )
    return cleaned.select("rest.*", "text", "n_words", "n_removed").select(
        *map(identifier, docs.columns), "n_words", "n_removed"
    )


def _collect_window_hashes(docs: pa.Table, window: int, parts: int) -> Columns:
    """Return the shard's distinct window hashes, packed into one row per hash range."""
    hashes = np.sort(TokenizedTexts(docs["text"]).windows(window)[1])
    hashes = hashes[run_offsets(hashes)[:-1]]
    partition_ids = (hashes >> 32) * np.uint64(parts) >> 32
    offsets = run_offsets(partition_ids)
    shard_ids = np.full(len(offsets) - 1, docs["shard"][0].as_py())
    return [partition_ids[offsets[:-1]], shard_ids, binary_array(hashes, offsets)]


def _plan_shard_transfers(listed: pa.Table) -> Columns:
    """Plan a transfer of each shared window from each shard to the next shard with that hash."""
    listed = listed.sort_by("shard")
    data, offsets = flatten_bytes(listed["hashes"])
    hashes = data.view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    shards = np.repeat(listed["shard"].to_numpy(), np.diff(offsets) // 8)[order]
    senders = np.flatnonzero(hashes[:-1] == hashes[1:])
    senders = senders[np.argsort(shards[senders], kind="stable")]
    offsets = run_offsets(shards[senders])
    transfers = (
        binary_array(values, offsets)
        for values in (hashes[senders], shards[senders + 1])
    )
    return [shards[senders[offsets[:-1]]], *transfers]


def _extract_passages(docs: pa.Table, orders: pa.Table, window: int) -> Columns:
    """Extract the windows to transfer, merging consecutive ones per receiver into a passage."""
    if not len(orders):
        return [[], []]
    words = TokenizedTexts(docs["text"])
    window_starts, hashes = words.windows(window)
    transfer_hashes = pa.array(flatten_bytes(orders["hashes"])[0].view(np.uint64))
    transfer_indices = pc.index_in(hashes, transfer_hashes).fill_null(-1).to_numpy()
    selected = np.flatnonzero(transfer_indices >= 0)
    selected = np.sort(
        selected[np.unique(transfer_indices[selected], return_index=True)[1]]
    )
    window_starts = window_starts[selected]
    receivers = flatten_bytes(orders["receivers"])[0].view(np.int32)[
        transfer_indices[selected]
    ]
    offsets = run_offsets(window_starts - np.arange(len(window_starts)), receivers)
    starts = words.starts[window_starts[offsets[:-1]]]
    stops = words.ends[window_starts[offsets[1:] - 1] + window - 1]
    content = words.data.tobytes()
    return [
        receivers[offsets[:-1]],
        [content[start:stop] for start, stop in zip(starts, stops)],
    ]


def _remove_repeats(docs: pa.Table, received: pa.Table, window: int) -> Columns:
    docs = docs.sort_by("doc_id")
    words = TokenizedTexts(
        pa.concat_arrays([as_binary(received["text"]), as_binary(docs["text"])])
    )
    ids = docs["doc_id"].to_numpy()
    word_rows = words.text_of_words()
    # Received passages rank before all local documents, and rows with the same id share a rank.
    doc_ranks = np.append(np.full(len(received), -1), np.searchsorted(ids, ids))[
        word_rows
    ]

    phrase_starts, phrase_stops = _find_repeated_phrases(words, doc_ranks, window)
    starts = stops = np.zeros(0, np.int64)
    for phrase_ids, match_stops in _find_occurrences(
        words, phrase_starts, phrase_stops, len(received)
    ):
        match_starts = match_stops - (phrase_stops - phrase_starts)[phrase_ids]
        is_repeat = doc_ranks[match_starts] > doc_ranks[phrase_starts[phrase_ids]]
        is_repeat &= word_rows[match_starts] == word_rows[match_stops - 1]
        starts, stops = merge_spans(
            np.append(starts, words.starts[match_starts[is_repeat]]),
            np.append(
                stops, _next_word_start(words, word_rows, match_stops[is_repeat] - 1)
            ),
        )

    words_per_span = np.searchsorted(words.starts, stops) - np.searchsorted(
        words.starts, starts
    )
    span_rows = np.searchsorted(words.text_bounds, starts, "right") - 1
    n_removed = np.bincount(span_rows, words_per_span, len(words.counts)).astype(
        np.int64
    )
    separators = words.text_bounds[1:] - 1
    cleaned = remove_spans(
        words.data,
        words.text_bounds,
        *merge_spans(np.append(starts, separators), np.append(stops, separators + 1)),
    )
    local_rows = np.arange(len(received), len(cleaned))
    text = cleaned.take(
        pa.array(local_rows, mask=docs["text"].is_null().to_numpy())
    ).view(pa.large_string())
    return [text, words.counts[local_rows], n_removed[local_rows], docs["rest"]]


def _find_repeated_phrases(
    words: TokenizedTexts, doc_ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans whose windows recur, in the same order, in a later text."""
    window_starts, hashes = words.windows(window)
    hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first_seen = run_offsets(np.maximum.accumulate(hash_ids))[:-1]
    sources = window_starts[first_seen[hash_ids]]
    is_repeat = doc_ranks[sources] < doc_ranks[window_starts]
    window_starts = window_starts[is_repeat]
    sources = sources[is_repeat]
    indices = np.arange(len(window_starts))
    offsets = run_offsets(
        window_starts - indices, sources - indices, sources // _PHRASE_WINDOWS
    )
    spans = np.unique(sources[offsets[:-1]] << 32 | sources[offsets[1:] - 1] + window)
    return np.divmod(spans, 1 << 32)


def _find_occurrences(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray, start_row: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the texts from `start_row` onward with Aho-Corasick automata of bounded size.

    For each automaton, yields the phrase id and exclusive end word index of every match.
    """
    normalized = np.where(words.in_word, words.data, np.uint8(0x20))
    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    stream = " " + normalized[keep_mask].tobytes().decode("latin-1")
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    sizes = offsets[stops] - offsets[starts]
    for first, last in pairwise(run_offsets(sizes.cumsum() // _AUTOMATON_BYTES)):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id in range(first, last):
            automaton.add_word(
                stream[offsets[starts[phrase_id]] : offsets[stops[phrase_id]] + 1],
                phrase_id,
            )
        automaton.make_automaton()
        matches = automaton.iter(stream, int(offsets[words.bounds[start_row]]))
        ends, phrase_ids = np.fromiter(matches, (np.int64, 2)).T
        yield phrase_ids, np.searchsorted(offsets, ends)


def _next_word_start(
    words: TokenizedTexts, word_rows: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    """Return the end offset of each given word's trailing whitespace, clamped to its own text."""
    next_starts = np.append(words.starts, len(words.data))[word_indices + 1]
    return np.minimum(next_starts, words.text_bounds[word_rows[word_indices] + 1] - 1)

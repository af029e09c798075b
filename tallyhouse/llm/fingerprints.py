"""Homomorphic fingerprints of the multiset of paragraphs in a text.

Each paragraph (a non-empty line) is hashed to a wide vector of 16-bit lanes, and a fingerprint is
the sum of those vectors modulo 2^16. Fingerprints are therefore independent of paragraph order, can
be updated incrementally by adding or subtracting a paragraph's vector, and can be summed across
documents to fingerprint a corpus.

The leading lanes are uniformly distributed and distinguish unequal multisets. The remaining lanes
hold +1 or -1 per paragraph, so their cosine similarity estimates that of the paragraph counts to
about 0.06. The fingerprints detect accidental changes but are not secure against forgery.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql_text import identifier
from tallyhouse.llm.arrays import as_binary, binary_array, flatten_bytes
from tallyhouse.llm.documents import columns_except
from tallyhouse.llm.tasks import map_slices

UNIFORM_LANES = 64
SIGN_LANES = 256
LANES = UNIFORM_LANES + SIGN_LANES

_LANE_STORAGE_DTYPE = np.dtype(">u2")
_DIGEST_BYTES = 2 * UNIFORM_LANES + SIGN_LANES // 8


def fingerprint_documents(
    docs: DataFrame, version_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace the `text` column with a binary `fingerprint`.

    Each additional text column in `version_cols` is replaced by `<name>_fingerprint` and
    `near_<name>`. The former is derived from the base fingerprint by applying the paragraph diff.
    The latter is the similarity of the two fingerprints, from 0 to 1, and is 1 if they are equal.

    Null or empty text has an all-zero fingerprint. Other columns are preserved unless their names
    collide with an output column. Duplicate rows and rows without an id are also preserved.
    """
    added_schema = StructType().add("fingerprint", "binary")
    for name in version_cols:
        added_schema.add(f"{name}_fingerprint", "binary").add(f"near_{name}", "double")
    passthrough_cols = columns_except(docs, "text", *version_cols, *added_schema.names)
    num_passthrough = len(passthrough_cols)

    def fingerprint_batch(batch):
        hash_fn = cache(_hash_paragraph)
        paragraph_counts = _count_paragraphs(batch["text"])
        base_lanes = _sum_paragraph_vectors(paragraph_counts, hash_fn)
        columns = [*batch.columns[:num_passthrough], _pack_lanes(base_lanes)]
        for name in version_cols:
            pairs = list(
                zip(paragraph_counts, _count_paragraphs(batch[name]), strict=True)
            )
            deleted = _sum_paragraph_vectors((old - new for old, new in pairs), hash_fn)
            inserted = _sum_paragraph_vectors(
                (new - old for old, new in pairs), hash_fn
            )
            new_lanes = base_lanes - deleted + inserted
            columns += [
                _pack_lanes(new_lanes),
                _fingerprint_similarity(base_lanes, new_lanes),
            ]
        return columns

    schema = StructType([*docs.select(passthrough_cols).schema, *added_schema])
    return map_slices(
        docs.select(*passthrough_cols, "text", *map(identifier, version_cols)),
        fingerprint_batch,
        schema,
    )


def update_fingerprints(changes: DataFrame) -> DataFrame:
    """Incrementally update stored fingerprints without reading the source documents.

    Each row has `doc_id`, `fingerprint`, and the text columns `deleted` and `inserted`, which hold
    whole paragraphs. Nulls in the last three columns are treated as empty. Returns `doc_id` and the
    updated `fingerprint`.
    """

    def update_batch(batch):
        stored_bytes, _ = flatten_bytes(
            batch["fingerprint"].fill_null(bytes(2 * LANES))
        )
        deleted, inserted = (
            _sum_paragraph_vectors(_count_paragraphs(batch[name]), _hash_paragraph)
            for name in ("deleted", "inserted")
        )
        lanes = stored_bytes.view(_LANE_STORAGE_DTYPE).reshape(-1, LANES)
        return [batch["doc_id"], _pack_lanes(lanes - deleted + inserted)]

    input_df = changes.select(
        F.col("doc_id").cast("long"), "fingerprint", "deleted", "inserted"
    )
    return map_slices(input_df, update_batch, "doc_id long, fingerprint binary")


def combine_fingerprints(fingerprints: DataFrame, key: str) -> DataFrame:
    """Aggregate document fingerprints into one `fingerprint` per `key`.

    Use this to check whether two copies of a source contain the same paragraphs, regardless of
    order or document boundaries. Lanes are plain sums, so map-side partial aggregation reduces the
    data for hot keys before the shuffle.
    """
    hex_lanes = F.regexp_extract_all(F.hex("fingerprint"), F.lit("...."), 0)
    lane_sum = F.pmod(F.sum(F.conv("digits", 16, 10).cast("long")), F.lit(1 << 16))
    sorted_lanes = F.sort_array(F.collect_list(F.struct("lane", "digits")))["digits"]
    return (
        fingerprints.select(
            F.col(key).alias("key"), F.posexplode(hex_lanes).alias("lane", "digits")
        )
        .groupBy("key", "lane")
        .agg(F.lpad(F.hex(lane_sum), 4, "0").alias("digits"))
        .groupBy("key")
        .agg(F.unhex(F.array_join(sorted_lanes, "")))
        .toDF(key, "fingerprint")
    )


def _hash_paragraph(paragraph: bytes) -> bytes:
    return shake_128(paragraph).digest(_DIGEST_BYTES)


def _count_paragraphs(texts: pa.Array) -> list[Counter]:
    return [
        Counter(filter(None, text.split(b"\n")))
        for text in as_binary(texts).to_pylist()
    ]


def _sum_paragraph_vectors(
    multisets: Iterable[Counter], hash_fn: Callable[[bytes], bytes]
) -> np.ndarray:
    """Sum the paragraph vectors of each multiset, returning one row per multiset."""
    multisets = list(multisets)
    sums = np.zeros((len(multisets), LANES), np.uint16)
    for lanes, paragraphs in zip(sums, multisets, strict=True):
        digests = np.frombuffer(b"".join(map(hash_fn, paragraphs.elements())), np.uint8)
        digests = digests.reshape(-1, _DIGEST_BYTES)
        uniform = digests[:, : 2 * UNIFORM_LANES]
        signs = digests[:, 2 * UNIFORM_LANES :]
        np.add.reduce(uniform.view("<u2"), 0, np.uint16, lanes[:UNIFORM_LANES])
        np.add.reduce(np.unpackbits(signs, axis=1), 0, np.uint16, lanes[UNIFORM_LANES:])
    counts = np.array([paragraphs.total() for paragraphs in multisets]).astype(
        np.uint16
    )
    sums[:, UNIFORM_LANES:] = 2 * sums[:, UNIFORM_LANES:] - counts[:, None]
    return sums


def _fingerprint_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_vecs, right_vecs = (
        lanes[:, UNIFORM_LANES:].astype(np.int16) * 1.0 for lanes in (left, right)
    )
    norms = np.linalg.norm(left_vecs, axis=1) * np.linalg.norm(right_vecs, axis=1)
    cosines = (left_vecs * right_vecs).sum(axis=1) / np.maximum(norms, 1)
    return np.where((left == right).all(axis=1), 1.0, cosines.clip(0, 1))


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return binary_array(
        lanes.astype(_LANE_STORAGE_DTYPE).ravel(), np.arange(len(lanes) + 1) * LANES
    )

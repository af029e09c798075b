"""Brute-force reference implementations of the corpus operators for small in-memory inputs."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to `(minimum ID in its component, node degree)`."""
    components = {node: {node} for node in ids}
    degrees = Counter()
    for src, dst in edges:
        degrees.update([src, dst])
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), degrees[node]) for node, component in components.items()
    }


def find_jaccard_pairs(
    texts: Texts, width: int = 5, threshold: float = 0.8
) -> list[tuple[int, int]]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = tuple(split_words(text))
        shingles[doc_id] = set(sliding_windows(words, width) or [words])
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return [
        (a, b)
        for a, b in candidates
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    ]


def words_kept(texts: Texts, width: int = 13) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = tuple(split_words(text))
        windows = sliding_windows(words, width)
        duplicate_starts = (
            start for start, window in enumerate(windows) if window in seen
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        seen.update(windows)
    return retained_words


def bytes_kept(
    texts: Texts, width: int = 400
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Return each document's retained bytes and removed spans after substring deduplication."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hashes = {
        doc_id: list(map(hash, sliding_windows(value, width)))
        for doc_id, value in contents.items()
    }
    counts = Counter(value for doc_hashes in hashes.values() for value in doc_hashes)
    result = {}
    for doc_id, content in contents.items():
        removal_mask = bytearray(len(content))
        for start, window_hash in enumerate(hashes[doc_id]):
            if counts[window_hash] > 1:
                removal_mask[start : start + width] = b"\1" * width
        retained = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = retained, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ]
    return result


def basic_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    rules = (
        (
            "assign",
            rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = (
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def compute_sequence_lengths(chunks: Iterable[tuple[int, int, int]]) -> list[int]:
    """Return sequence lengths from `(sequence, offset, length)` chunks, asserting contiguity."""
    lengths = []
    for _, sequence_chunks in groupby(sorted(chunks), key=lambda chunk: chunk[0]):
        sequence_length = 0
        for _, offset, length in sequence_chunks:
            assert offset == sequence_length
            sequence_length += length
        lengths.append(sequence_length)
    return lengths

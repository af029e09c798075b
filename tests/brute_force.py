"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import posixpath
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def resolve_name_collisions(files: Iterable[tuple[str, str, str]]) -> Iterator[tuple]:
    """Yield each `(folder, source, name)` in sorted order, plus the first unused name in its folder."""
    used_names = defaultdict(set)
    for folder, source, name in sorted(files):
        stem, extension = posixpath.splitext(name)
        candidates = (
            f"{stem}_{suffix}{extension}" if suffix else name for suffix in count()
        )
        unique_name = next(
            candidate for candidate in candidates if candidate not in used_names[folder]
        )
        used_names[folder].add(unique_name)
        yield folder, source, name, unique_name

"""Tests that sequence packing preserves all tokens, leaves no gaps and wastes little capacity."""

from random import Random

import pytest
from tallyhouse.llm.packing import pack_chunks
from tallyhouse.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import needs_tokenizers
from tests.support import collect_sorted_rows

pytestmark = needs_tokenizers


def collect_packed_lengths(spark, lengths, capacity, **options):
    rows = [(doc_id, 0, length, "clash") for doc_id, length in enumerate(lengths)]
    chunks_df = create_local_df(
        spark, rows, "doc_id long, piece int, length long, offset string"
    )
    placements = collect_sorted_rows(
        pack_chunks(chunks_df, capacity, **options), "sequence_id", "offset", "length"
    )
    assert sorted(length for *_, length in placements) == sorted(lengths)
    return brute_force.compute_sequence_lengths(placements)


def test_uses_best_fit_instead_of_first_fit(spark):
    assert collect_packed_lengths(spark, [14, 8, 8, 4, 3, 3], 20) == [20, 20]


def test_merges_underfull_bins_across_groups(spark):
    random = Random(1)
    lengths = [min(int(random.lognormvariate(4, 1)) + 1, 512) for _ in range(3000)]
    merged = collect_packed_lengths(
        spark, lengths, 512, items_per_group=100, nearly_full=0.95, fan_in=4
    )
    unmerged = collect_packed_lengths(
        spark, lengths, 512, items_per_group=100, nearly_full=0
    )
    assert max(merged) <= 512
    assert len(merged) < min(1.012 * sum(lengths) / 512, len(unmerged) - 5)


def test_merging_terminates_when_chunks_cannot_share_a_bin(spark):
    assert collect_packed_lengths(spark, [6] * 200, 10, items_per_group=20) == [6] * 200
    with pytest.raises(ValueError, match="longer than 5"):
        collect_packed_lengths(spark, [6], 5)

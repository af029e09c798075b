"""SentencePiece BPE encoding using a table of the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens. Of all the pieces that end a prefix, exactly one is therefore
compatible with the last token of the preceding text. An Aho-Corasick automaton finds the candidate
pieces, the table stores the compatible one, and token ids are recovered by backtracking from the
end.
"""

import math
import re
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    as_binary,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    run_offsets,
    element_indices,
    add_prefix_and_suffix,
)
from tallyhouse.llm.vocabularies import ID_TYPE, WordwiseEncoder

SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_NEG_INF = -math.inf
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A SentencePiece BPE model with byte fallback whose only normalization is a prefix space."""

    def __init__(self, content: bytes):
        processor = SentencePieceProcessor(model_proto=content)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._texts: dict[int, str] = {}
        self._byte_tokens = np.zeros(256, np.int64)
        surfaces = []
        for token in range(len(processor)):
            piece = processor.id_to_piece(token)
            if processor.is_byte(token):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_tokens[surfaces[-1][0]] = token
            elif processor.is_control(token) or processor.is_unknown(token):
                surfaces.append(processor.decode([token]).encode())
            else:
                self._texts[token] = piece.replace(SPACE_MARK, " ")
                surfaces.append(self._texts[token].encode())
        self._scores = {
            text: processor.get_score(token) for token, text in self._texts.items()
        }
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array(list(map(len, surfaces)))
        self._merges = lru_cache(maxsize=None)(self._merge_history)
        self._fits = lru_cache(maxsize=_PAIR_CACHE_SIZE)(self._stays_apart)
        self._index_pieces(surfaces)
        self._wordwise = WordwiseEncoder(self._encode_words, self._unjoined_places)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as packed token ids, without BOS or EOS tokens."""
        texts = as_binary(pc.replace_substring(texts, SPACE_MARK, " "))
        is_empty = pc.equal(pc.binary_length(texts), 0)
        return self._wordwise(
            pc.if_else(is_empty, texts, add_prefix_and_suffix(texts, before=b" "))
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        data, offsets = flatten_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        surface, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        first_nonempty = (
            np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], "right") - 1
        )
        texts = []
        for first, (start, stop) in zip(
            first_nonempty, pairwise(byte_offsets[offsets]), strict=True
        ):
            has_prefix_space = start < stop and self._texts.get(
                ids[first], ""
            ).startswith(" ")
            texts.append(
                _decode_utf8(surface[start + has_prefix_space : stop].tobytes())
            )
        return texts

    def _index_pieces(self, surfaces: list[bytes]) -> None:
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._never_joined = np.ones(1 << 16, bool)
        for token, text in self._texts.items():
            surface = surfaces[token]
            if len(surface) == 1:
                self._byte_tokens[surface[0]] = token
            elif self._merge_history(text)[-1][0] == text:
                self._automaton.add_word(surface.decode("latin-1"), token)
                for first, second in pairwise(surface):
                    self._never_joined[first << 8 | second] = False
        self._automaton.make_automaton()

    def _unjoined_places(self, data: np.ndarray) -> np.ndarray:
        """Return safe split offsets, where the adjacent byte pair does not occur in any piece."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.flatnonzero(self._never_joined[pairs]) + 1

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        data, offsets = flatten_bytes(words)
        last_tokens = self._last_tokens(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._lengths[last_tokens[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        ids = last_tokens[is_token_end].astype(ID_TYPE)
        return binary_array(ids, lengths_to_offsets(is_token_end)[offsets])

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the last token of every prefix, batching all words by increasing prefix length.

        Falls back to the token for the prefix's last byte if no longer piece is compatible.
        """
        table = self._byte_tokens[data]
        matches = chain.from_iterable(
            self._automaton.iter(data.tobytes().decode("latin-1"))
        )
        ends, tokens = np.fromiter(matches, np.int64).reshape(-1, 2).T
        prefix_lengths = element_indices(np.diff(offsets))[1][ends] + 1
        start_in_word = prefix_lengths - self._lengths[tokens]
        table[ends[start_in_word == 0]] = tokens[start_in_word == 0]
        order = np.flatnonzero(start_in_word > 0)
        order = order[np.argsort(prefix_lengths[order])]
        for start, stop in pairwise(run_offsets(prefix_lengths[order])):
            end = ends[order[start:stop]]
            token = tokens[order[start:stop]]
            pairs = pa.array(
                table[end - self._lengths[token]] << 32 | token
            ).dictionary_encode()
            compatibility = np.fromiter(
                map(self._fits, pairs.dictionary.to_numpy().tolist()), bool
            )
            is_compatible = compatibility[pairs.indices.to_numpy()]
            table[end[is_compatible]] = token[is_compatible]
        return table

    def _merge_history(self, text: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step on `text`."""
        symbols, history = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, _NEG_INF)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NEG_INF)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == _NEG_INF:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stays_apart(self, pair: int) -> bool:
        """Replay the merges of two adjacent tokens and return True if none crosses their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        left, right = divmod(pair, 1 << 32)
        if left not in self._texts:
            return True
        left_steps, right_steps = (
            iter(self._merges(self._texts[token])) for token in (left, right)
        )
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, _NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NEG_INF:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_steps)
            else:
                right_symbol, _, right_score = next(right_steps)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))

"""Tokenizer loading and text encoding, with a cache so each task tokenizes frequent words once.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the layout that
training code memory-maps.
"""

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from tallyhouse.llm.arrays import (
    as_binary,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
)

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000
ENCODING_SLICE_BYTES = 4 << 20
_TEXTS_PER_CALL = 1000

# `tokenizers` pipeline steps that process a word the same way regardless of its context.
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_SPACES]
_WORD_PRETOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
# Latin-1 letters. The steps above never split a run of them and map each letter independently.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

Encoder = Callable[[pa.Array], pa.LargeBinaryArray]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(*ids: int) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return np.array(ids, ID_TYPE).tobytes()


@dataclass(frozen=True)
class TokenizerFile:
    """A `tokenizers` or `sentencepiece` file, read on the driver and shipped to tasks."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a `.json` or `.model` file."""
        library = {".json": "tokenizers", ".model": "sentencepiece"}[Path(path).suffix]
        return cls(library, Path(path).read_bytes())

    def version_digest(self) -> str:
        """Return a digest of the file content and the tokenizer library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def collapses_spaces(self) -> bool:
        """Check whether any run of whitespace produces the same tokens as a single space."""
        if self.library != "tokenizers":
            return False
        settings = json.loads(self.content)
        return _supports_wordwise_encoding(
            settings
        ) and _COLLAPSE_SPACES in _get_stage_steps(settings["normalizer"])


class WordwiseEncoder:
    """Encodes texts word by word, using a bounded cache of encoded words.

    `find_boundaries` returns the byte offsets where a word may start. No token may cross them.
    """

    def __init__(
        self, encode_words: Encoder, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ):
        self._encode_words = encode_words
        self._find_cuts = find_boundaries
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.LargeBinaryArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._find_cuts(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.LargeBinaryArray:
        if len(self._known) > WORD_CACHE_SIZE:
            # Frequent words tend to appear early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), WORD_CACHE_SIZE // 2))
        keys = _to_object_array(words)
        ids = np.fromiter(map(self._known.get, keys), object, len(keys))
        miss_indices = np.flatnonzero(np.equal(ids, None))
        if len(miss_indices):
            ids[miss_indices] = _to_object_array(
                self._encode_words(words.take(miss_indices))
            )
            self._known.update(zip(keys[miss_indices], ids[miss_indices], strict=True))
        return pa.array(ids, pa.large_binary())


class PlainWordEncoder:
    """Fast path that batches plain words (Latin-1 letters) directly into a byte-level BPE model.

    For a single word, normalization and pre-tokenization cost several times as much as the merges,
    so their output is precomputed for each letter. All other words go to `fallback_encoder`.
    """

    def __init__(self, tokenizer: Tokenizer, fallback_encoder: Encoder):
        def preprocess(text):
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        self._encode_others = fallback_encoder
        self._spelling = {ord(letter): preprocess(letter) for letter in _PLAIN_LETTERS}
        self._spelling[ord(" ")] = preprocess(" a").removesuffix("a")
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._model.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix or ""
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._lengths[token_id] = len(token.removesuffix(suffix))

    @staticmethod
    def suits(settings: dict) -> bool:
        """Check whether each plain word is a single pre-token that the model encodes losslessly."""
        model = settings["model"]
        steps = _get_stage_steps(settings["pre_tokenizer"])
        suffixes = {"", model.get("end_of_word_suffix") or ""}
        added_tokens = settings["added_tokens"]
        return (
            model.get("type") == "BPE"
            and not model.get("continuing_subword_prefix")
            and all(
                _BYTE_LEVEL_PRETOKENIZER.items() <= step.items() for step in steps[1:]
            )
            and steps[-1]["type"] == "ByteLevel"
            and all(
                token["content"].strip(_PLAIN_LETTERS + " ") for token in added_tokens
            )
            and all(
                byte + suffix in model["vocab"]
                for byte in ByteLevel.alphabet()
                for suffix in suffixes
            )
        )

    def __call__(self, words: pa.Array) -> pa.LargeBinaryArray:
        words = words.cast(pa.large_string())
        is_plain = _to_object_array(
            pc.match_substring_regex(words, rf"\A ?[{_PLAIN_LETTERS}]+\z")
        )
        other_ids = self._encode_others(words.filter(~is_plain))
        plain_ids = self._encode_plain(_to_object_array(words.filter(is_plain)))
        indices = (
            np.where(is_plain, len(other_ids) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([other_ids, plain_ids]).take(indices)

    def _encode_plain(self, words: np.ndarray) -> pa.LargeBinaryArray:
        pre_tokens = "\n".join(words).translate(self._spelling).split()
        batch_starts = range(0, len(pre_tokens), _TEXTS_PER_CALL)
        texts = [
            "\n".join(pre_tokens[start : start + _TEXTS_PER_CALL])
            for start in batch_starts
        ]
        id_lists = (self._model.encode_batch_fast([text])[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), word_offsets)
        )


@lru_cache(maxsize=1)
def library_encoder(file: TokenizerFile) -> Encoder:
    """Build an encoder matching the library's output, without special tokens, truncation or padding."""
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content)
        return _make_batched_encoder(
            lambda texts: processor.encode(texts, num_threads=1)
        )
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _make_batched_encoder(
        lambda texts: (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
    )
    settings = json.loads(file.content)
    if not _supports_wordwise_encoding(settings):
        return encode
    if PlainWordEncoder.suits(settings):
        encode = PlainWordEncoder(tokenizer, encode)
    return WordwiseEncoder(encode, _find_word_ends)


def _make_batched_encoder(
    encode: Callable[[list[str]], Iterable[list[int]]],
) -> Encoder:
    def encode_all(texts):
        texts = _to_object_array(as_binary(texts).cast(pa.large_string())).tolist()
        id_lists = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            id_lists.extend(encode(texts[start : start + _TEXTS_PER_CALL]))
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        return binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))

    return encode_all


def _to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of whitespace after a visible character and punctuation after a letter."""
    is_delimiter, is_letter_end = _build_word_boundary_tables()
    offsets = np.flatnonzero(is_delimiter[data[2:]]) + 2
    prev_bytes = data[offsets - 1]
    is_space_after_visible = (
        (prev_bytes > 0x20) & (prev_bytes < 0x7F) & (data[offsets] <= 0x20)
    )
    return offsets[
        is_space_after_visible | is_letter_end[data[offsets - 2], prev_bytes]
    ]


@lru_cache(maxsize=1)
def _build_word_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for word delimiters and byte pairs that end a one- or two-byte letter."""
    is_delimiter = np.zeros(256, bool)
    is_letter_end = np.zeros((256, 256), bool)
    is_delimiter[list(b" \n.,;:!?")] = True
    is_letter_end[:, list(string.ascii_letters.encode())] = True
    for character in map(chr, range(0x80, 0x800)):
        # Check the lowercase form: for a dotted capital I, it ends in a combining mark.
        is_letter_end[tuple(character.encode())] = character.lower().isalpha()
    return is_delimiter, is_letter_end


def _supports_wordwise_encoding(settings: dict) -> bool:
    """Check whether splitting a text at `_find_word_ends` is known to preserve its encoding."""
    first_step = next(iter(_get_stage_steps(settings["pre_tokenizer"])), {})
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_stage_steps(settings["normalizer"])
        )
        and any(
            splitter.items() <= first_step.items() for splitter in _WORD_PRETOKENIZERS
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or len(
                _find_word_ends(
                    np.frombuffer(f"  {token['content']}".encode(), np.uint8)
                )
            )
            for token in settings["added_tokens"]
        )
    )


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]

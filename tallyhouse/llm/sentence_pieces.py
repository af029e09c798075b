"""Map-side SentencePiece encoding and decoding of a corpus."""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import add_prefix_and_suffix
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.prefix_table import PieceModel
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.vocabularies import ENCODING_SLICE_BYTES, TokenizerFile, pack_ids

# Detects unsupported models: those that normalize text, lack byte fallback or are not BPE.
_PROBE_TEXT = (
    " Ａ  ﬁne\tunmistakableness, 12345 \U00010348 thereinafter antidisestablishment\n"
)


def encode_documents(
    docs: DataFrame, model_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text, returning `doc_id` and token `ids` wrapped in BOS and EOS tokens.

    The ids match the sentencepiece library's output with sampling disabled, and are packed as
    little-endian uint32. Null or empty texts encode to just BOS and EOS, and ties between merges
    are broken leftmost first. `with_decoded` adds the round-tripped text as `decoded`, so lossy
    encoding can be detected in the same pass.

    Requires a BPE model with byte fallback and no normalization.
    """
    file = TokenizerFile.read(model_path)

    def encode(batch):
        model = _load_validated_model(file)
        ids = model.encode(batch["text"])
        ids = add_prefix_and_suffix(
            ids, pack_ids(model.begin_id), pack_ids(model.end_id)
        )
        return [batch["doc_id"], ids, *([model.decode(ids)] if with_decoded else [])]

    schema = "doc_id long, ids binary" + (", decoded string" if with_decoded else "")
    return map_slices(select_texts(docs), encode, schema, ENCODING_SLICE_BYTES)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode packed token `ids`, returning `doc_id` and `text`. Null ids decode to empty text."""
    file = TokenizerFile.read(model_path)
    return map_slices(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        lambda batch: [
            batch["doc_id"],
            _load_validated_model(file).decode(batch["ids"]),
        ],
        "doc_id long, text string",
    )


@lru_cache(maxsize=1)
def _load_validated_model(file: TokenizerFile) -> PieceModel:
    model = PieceModel(file.content)
    expected = SentencePieceProcessor(model_proto=file.content).encode(_PROBE_TEXT)
    if model.encode(pa.array([_PROBE_TEXT]))[0].as_py() != pack_ids(*expected):
        raise ValueError(
            "Only merge-type models with byte fallback and no normalisation will do."
        )
    return model

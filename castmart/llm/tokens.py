"""SentencePiece encoding and decoding of DataFrame columns.

The model is compiled once into a transducer (see ``transducer``) and sent to every task. No
shuffle is required.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from castmart.llm.batches import annotate
from castmart.llm.piece_model import read_piece_model
from castmart.llm.transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_tokenizer(spark: SparkSession, path: str | None = None) -> PieceTransducer:
    """Load and compile the model at ``path``, by default ``DEFAULT_MODEL`` in $TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a path, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
            )
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    return PieceTransducer(read_piece_model(spark, path))


def encode(
    docs: DataFrame, tokenizer: PieceTransducer, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false when encoding
    is lossy, e.g. if the text contains the model's whitespace marker. Control token names in the
    input are encoded as plain text. Null is treated as an empty string and yields no tokens. All
    rows are kept, including duplicates, and existing columns with these three names are replaced.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        decoded = pa.array(tokenizer.decode(ids), texts.type)
        return [ids, pc.list_value_length(ids), pc.equal(decoded, texts.fill_null(""))]

    return annotate(
        docs,
        text_col,
        encode_batch,
        "token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode(
    df: DataFrame, tokenizer: PieceTransducer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids to text, adding or replacing the ``decoded`` column.

    A null or empty list decodes to an empty string. Control ids produce no output, null and
    out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    return annotate(
        df, ids_col, lambda id_lists: [tokenizer.decode(id_lists)], "decoded string"
    )

"""SentencePiece encoding and decoding of whole tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.texts import text_rows
from quayside.llm.tokens import PieceEncoder, once, tokenizer_path


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, ids, decoded): each text's piece ids with the end id last, and their text again.

    The ids equal those of the sentencepiece library. A null or empty text has the end id alone
    and decodes to an empty text. The model file must be readable on every executor.
    """
    path = model_file or tokenizer_path("piece_bpe_32k.model")

    def run(texts: list[str]) -> list:
        encoder = once(PieceEncoder, path)
        end = np.array([encoder.model.eos_id()], np.int32)
        made = [np.concatenate([encoder.encode(t), end]) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(m) for m in made])]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(made) if made else [], pa.int32()))
        return [ids, [encoder.model.decode(m.tolist()) for m in made]]

    return text_rows(docs, run, "ids array<int>, decoded string", id_col, text_col)

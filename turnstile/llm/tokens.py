"""Token counts of whole texts for a given tokenizer file.

Only lengths leave the tokenizer.  A text is first split at boundaries where
the tokenizer can never join characters, so a very long text never goes
through it in one piece, and a piece that repeats is encoded once.  Pieces are
encoded in batches of about equal bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import id_and

#: Bytes of text in one call of the tokenizer.
BATCH_BYTES = 1 << 20
#: Piece lengths that one Python worker remembers.
KNOWN_PIECES = 1 << 20

_SPACED = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+$")


def by_bytes(pieces: list[bytes], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """``pieces`` in order, as batches that end once they reach ``limit`` bytes."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class TokenLengths:
    """Lengths of UTF-8 texts under one tokenizer.

    ``.json`` models are split: where the tokenizer drops white space, at each
    run of ASCII white space; otherwise before it, as such runs belong to the
    word they precede.  A sentence-piece model marks the start of a text, so
    its texts stay whole.
    """

    def __init__(self, name: str, model: bytes):
        if name.endswith(".json"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
            from tokenizers import Tokenizer

            own = Tokenizer.from_str(model.decode())
            own.no_truncation()
            own.no_padding()
            self._encode = lambda texts: [len(e) for e in own.encode_batch_fast(texts, add_special_tokens=False)]
            self._split = _SPACED.findall if any(self._encode([" \n"])) else bytes.split
        elif name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            own = SentencePieceProcessor(model_proto=model)
            self._encode = lambda texts: [len(e) for e in own.encode(texts, num_threads=1)]
            self._split = lambda text: [text]
        else:
            raise ValueError(f"no tokenizer library for {name}")
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: list[bytes]) -> list[int]:
        pieces = [self._split(text) for text in texts]
        if len(self._known) > KNOWN_PIECES:
            self._known.clear()
        known = self._known
        for batch in by_bytes(list({p for own in pieces for p in own if p not in known})):
            known.update(zip(batch, self._encode([p.decode("utf-8", "replace") for p in batch])))
        return [sum(map(known.__getitem__, own)) for own in pieces]


@lru_cache(maxsize=2)
def _lengths(name: str, model: bytes) -> TokenLengths:
    return TokenLengths(name, model)


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row, from the tokenizer file
    ``tokenizer``, without added start or end tokens.

    Null and empty texts count 0.  Rows are independent: repeated rows and
    null ids come back as they are; other columns are ignored.
    """
    with open(tokenizer, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast((os.path.basename(tokenizer), file.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(*model.value)
        for batch in batches:
            sizes = batch.column(1).to_pylist()
            counts = [n for part in by_bytes(sizes, 16 * BATCH_BYTES) for n in lengths(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sizes), pa.int64()), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, id_and(rows, "n_bytes long, n_tokens long"))

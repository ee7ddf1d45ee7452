"""Token counts of a SentencePiece BPE model, without merging words that are tokens themselves.

Once, before any text is read, every vocabulary string is encoded on its own. Those that come out as a single token need
no merging ever again: wherever such a word stands between spaces it counts as one. Only other words are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 4096

_SPACE = "▁"
_PIECE = re.compile(" +[^ ]*")

#: Most words that a task remembers beyond the proven ones.
_REMEMBERED = 500_000


class PieceCounter(dict):
    """Number of tokens by word. A word is what follows a space; further spaces before it belong to it.

    The model must treat spaces as that: no piece may hold one after another character, so that no merge crosses words,
    and texts must be taken as they are, with one space put in front.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        plain = [x for i, x in enumerate(pieces) if not (self.encoder.is_control(i) or self.encoder.is_byte(i) or self.encoder.is_unknown(i))]
        if any(_SPACE in x.lstrip(_SPACE) for x in plain) or self.encoder.encode("a  b ", out_type=str) != self.encoder.encode("a", out_type=str) + self.encoder.encode(" b ", out_type=str):
            raise ValueError("the model merges across spaces or rewrites them; words cannot be counted one by one")
        #: Line feeds stand alone where no piece holds one; then they divide words as well.
        self.lines_apart = not any("\n" in x for x in plain)
        words = [x[1:] for x in plain if x.startswith(_SPACE) and len(x) > 1]
        self.whole = {x: 1 for x, ids in zip(words, self.encoder.encode(words), strict=True) if len(ids) == 1}
        self.whole[""] = 1  # a space that ends the text
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) >= len(self.whole) + _REMEMBERED:
            self.clear()
            self.update(self.whole)
        self[word] = n = len(self.encoder.encode(word))
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(_SPACE, " ")
        if "  " in text or text[0] in " \n" or text[-1] == " " or " \n" in text or not self.lines_apart:
            return sum(self[x[1:]] for x in _PIECE.findall(" " + text))
        # a space put before a line feed adds one token and lets the next line's first word start anew
        return sum(map(self.__getitem__, text.replace("\n", " \n").split(" "))) - text.count("\n")


def count_tokens(docs: DataFrame, model: bytes, limit: int = LIMIT) -> DataFrame:
    """Per document (doc_id, n_bytes, n_tokens, over_limit): its length in UTF-8 bytes and in tokens.

    `model` holds the bytes of the model file, which travel with the job. Counts equal those of the library for the whole
    text, without begin and end tokens. NULL texts count as empty; every row is counted on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            counts = np.fromiter((counter.count(x.as_py()) for x in batch.column(1)), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)

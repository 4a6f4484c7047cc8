"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

Such a model merges the best-scored neighbours of a text until none is left. The result is the only sequence of pieces
in which all neighbours are compatible: merging the two on their own gives the same two pieces again. So the encoder
tries the longest piece at each position first, accepts it if it is compatible with the piece before, and steps back
where nothing fits. A position that failed once is never tried again, so the time grows with the length of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from catalog_pulse.llm.text import whole_text

#: What the model writes for a space.
SPACE = "▁"
#: Bytes of text per batch of results.
BATCH_BYTES = 1_000_000
#: Encoded words remembered by each worker, and the longest of them in characters.
REMEMBERED, LONGEST_WORD = 500_000, 64


class PieceEncoder:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.bytes = array("i", [i for i in range(size) if self.model.is_byte(i)])
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        special = self.model.is_byte, self.model.is_control, self.model.is_unknown, self.model.is_unused
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not any(test(i) for test in special)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.compatible = lru_cache(1_000_000)(lambda one, two: self.merged(one + two) == [one, two])
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # others can't result from merging
                self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        #: For each piece the next shorter one that it starts with.
        self.shorter = {}
        for piece in self.matches:
            found = (piece[:size] for size in range(len(piece) - 1, 0, -1) if piece[:size] in self.matches)
            self.shorter.update((piece, start) for start in [next(found, None)] if start)
        self.parts = re.compile(self._parts())
        self.known: dict[str, array] = {}

    def _parts(self) -> str:
        """Pattern of the parts of a text that no piece crosses: words with the spaces before them, if pieces allow."""
        letters = "".join(re.escape(piece) for piece in self.ids if len(piece) == 1 and piece != SPACE)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return f"[{SPACE}{letters}]+|[^{SPACE}{letters}]"
        return f"{SPACE}*[{letters}]+|{SPACE}+|[^{SPACE}{letters}]"

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its best neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def encode_part(self, part: str) -> array:
        """Ids of a part of the text that no piece crosses."""
        if part[0] not in self.ids:
            return array("i", [self.bytes[byte] for byte in part.encode()])
        longest = [""] * (len(part) + 1)  # the longest piece from each position on
        for end, (before_end, piece) in self.matches.iter(part):
            longest[end - before_end] = piece
        failed = bytearray(len(part) + 1)
        pieces: list[str] = []
        at, last, piece = 0, "", longest[0]
        while piece:
            end = at + len(piece)
            if not failed[end] and (not at or self.compatible(last, piece)):
                pieces.append(piece)
                at, last, piece = end, piece, longest[end]
                continue
            while piece not in self.shorter:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
            piece, last = self.shorter[piece], pieces[-1] if pieces else ""
        return array("i", [self.ids[piece] for piece in pieces])

    def encode(self, text: str) -> array:
        """Ids of a whole text."""
        ids, known = array("i"), self.known
        for part in self.parts.findall(self.model.normalize(text)):
            found = known.get(part)
            if found is None:
                found = self.encode_part(part)
                if len(part) <= LONGEST_WORD:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = found
            ids.extend(found)
        return ids


@lru_cache(1)
def encoder_of(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once in each worker."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (array) and decoded (the text that the ids stand for) of every document.

    `model_path` is read on every executor. The whole text is encoded, without begin or end ids; null text is empty and
    has no ids. Each row is taken on its own, so repeated and null ids stay as they are.
    """
    rows = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model_path)
        for batch in batches:
            for rows in _slices(batch):
                ids = [encoder.encode(text) for text in rows["text"].to_pylist()]
                flat = np.concatenate([np.zeros(0, np.int32), *[np.frombuffer(x, np.int32) for x in ids if x]])
                ends = np.cumsum([0, *map(len, ids)])
                decoded = encoder.model.decode([x.tolist() for x in ids]) if ids else []
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded string")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about BATCH_BYTES of text, or one text."""
    part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)

"""Packing tokenised documents into training sequences, best fit first.

Documents are tokenised where they lie; only lengths travel. They are dealt into shards of a fixed number
of pieces, and each shard is packed by best-fit decreasing: the longest piece first, each into the open
sequence with the least room that still holds it. A segment tree over the 4096 possible amounts of room
finds that sequence in logarithmic time. A shard leaves one sequence partly filled at most, or few, so many
shards cost next to nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.hashing import chunks
from catalog_pulse.llm.text import LOWER, UPPER, checkpointed, whole_text

END_ID = 1
#: Marks that often follow a word.
MARKS = "!#$%&*,.:;?|"
#: Distinct words whose ids a Python worker remembers before it starts afresh, about 200 bytes each.
REMEMBERED_WORDS = 1_200_000
#: Characters of text that are tokenised together.
TEXT_CHARS = 8_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space: each word is encoded once and remembered.

    Where the tokenizer ignores case and splits marks off words, "Word", "word," and "word." share one entry.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.splits_marks = self._splits_marks()

    def _splits_marks(self) -> bool:
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or normalizer.normalize_str(UPPER + MARKS) != LOWER + MARKS:
            return False
        return all([part for part, _ in splitter.pre_tokenize_str(LOWER + end)] == [LOWER, end] for end in (MARKS, *MARKS))

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        texts = pc.replace_substring(self._simplified(pa.array(texts, pa.large_string())), "\n", " ")
        words = pc.split_pattern(texts, " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn([word for word in distinct if word not in self.known])
        found = pa.array([*map(self.known.__getitem__, distinct)], pa.large_binary()).take(coded.indices)
        _, ends, ids = found.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        ids = memoryview(ids or b"")
        return (bytes(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False))

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """The texts in lower case with a space before marks, where that leaves all ids as they are."""
        if not self.splits_marks:
            return texts
        simple = pc.replace_substring_regex(pc.ascii_lower(texts), rf"(\pL)([{MARKS}])", r"\1 \2")
        for token in self.tokenizer.get_added_tokens_decoder().values():  # these are found before all else
            simple = pc.if_else(pc.match_substring(texts, token.content, ignore_case=True), texts, simple)
        return simple

    def _learn(self, words: list[str], at_once: int = 2_000) -> None:
        """Encode words together, which costs half as much as one by one, and part their ids by offset."""
        for first in range(0, len(words), at_once):
            some = words[first : first + at_once]
            starts = np.cumsum([0] + [len(word) + 1 for word in some])
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.searchsorted([start for start, _ in found.offsets], starts) * 4
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update((word, ids[a:b]) for word, a, b in zip(some, ends, ends[1:], strict=False))


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int, with_ids: bool = False) -> DataFrame:
    """Each document's tokens, closed by an end token, cut into pieces of `length` where they are longer.

    tokenizer: path of a tokenizer file, readable on every executor. Null text counts as empty and gives the
    end token alone. Columns: doc_id, piece, start, length, ids_crc32, and `ids` (little-endian unsigned
    32-bit numbers) if asked for.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores run tasks of their own
        if tokenizer not in _tokenizers:  # a Python worker runs many tasks
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        encoder = _tokenizers[tokenizer]
        for batch in chunks(batches, TEXT_CHARS):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.ids(batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            frame = pd.DataFrame(rows, columns=columns)
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(F.col("text")).alias("text")).mapInPandas(
        pieces, PIECES + ", ids binary" * with_ids
    )


class OpenSequences:
    """Open sequences by room left, under a segment tree that knows which amounts of room occur."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of `least` or more, and that room."""
        node = least + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: the next larger amounts lie beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, rooms = 0, OpenSequences(length)
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        found = rooms.take(size)
        if found is None:
            found, opened = (opened, length), opened + 1
        sequence[i], room = found
        offset[i] = length - room
        if room > size:
            rooms.put(found[0], room - size)
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, shard_pieces: int = 50_000) -> DataFrame:
    """Place every document in sequences of at most `length` tokens.

    Returns the columns of `token_pieces` with sequence_id and offset. Only documents longer than a sequence
    are cut. shard_pieces bounds what one task packs at a time. Rows with the same id are packed separately.
    An empty table gives an empty result.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, length))
    shards = max(1, -(-pieces.count() // shard_pieces))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat([*batches] or [pd.DataFrame(columns=["length"])], ignore_index=True)
        if len(shard):
            sequence, offset = best_fit(shard["length"].to_numpy(np.int64), length)
            first = TaskContext.get().partitionId() << 40
            yield shard.astype({"doc_id": "Int64"}).assign(sequence_id=first + sequence, offset=offset)

    return pieces.repartition(shards).mapInPandas(placed, PIECES + ", sequence_id long, offset long")

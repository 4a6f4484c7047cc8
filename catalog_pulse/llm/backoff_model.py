"""Katz backoff language model: how likely a text is, word by word, given the corpus.

A word's probability after the two words before it is the Good-Turing discounted count of the three if they were
seen together, else its probability after one word, and then on its own, times a weight that makes each history's
distribution add up to 1. Histories are told apart by a 64-bit hash of all their words.

Every word gets a number, the lower the more often it occurs. Chunks hold and send numbers, since they take less room
than hashes of words or n-grams.

The corpus is split into chunks of documents. For each n-gram length in turn, a chunk sends its distinct n-grams to
the partitions that own their histories, where they are counted. The answers are a table, partitioned by history, of
each count and what the weight of the history follows from. So a frequent n-gram costs one entry per chunk, however
often it occurs, and no table of n-grams or histories has to fit on one machine. What follows a history that occurs in
one chunk only is counted there and never sent. Histories with a large share of the text are spread over all
partitions; there are at most a few thousand, whose sums everyone gets.

The chunks themselves are a second table, which the n-grams leave behind when they are sent. Both tables are deleted as
soon as the next length has its own.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.hashing import chunks, distinct, in_order, mixed, summed_arrays, word_hashes
from catalog_pulse.llm.text import whole_text
from catalog_pulse.sources.writers import discard, materialize

#: Words in the longest n-grams.
ORDER = 3
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: The hash that stands for the end of a text, and the hash and number of the words before its first.
END, START = np.uint64(1), np.uint64(0)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Characters per chunk of documents and per partition of the n-grams.
CHUNK_CHARS, PARTITION_CHARS = 5_000_000, 16_000_000
#: The chunks get their answers in so many parts one after another. Each part deletes what it has sent before the next begins.
PARTS = 2
#: A history that occurs more than once in so many characters is spread.
COMMON_CHARS = 8_192

#: Rows of the two tables: the chunks, and the n-grams that a chunk asks for, later with their answers.
CHUNKS = "chunk long, state array<binary>"
ROWS = "chunk long, bucket int, cell array<binary>, array binary, common binary"
COLUMNS = [column.split()[0] for column in ROWS.split(", ")]


class Smoothing(NamedTuple):
    """Good-Turing discounts by count: 1 from above DISCOUNTED on."""

    discount: np.ndarray

    @classmethod
    def fit(cls, times: np.ndarray) -> Smoothing:
        """times[r] is the number of n-grams seen r times, for r up to DISCOUNTED + 1.

        Those numbers are smoothed first, by a straight line through their logarithms over log r, so that gaps among
        the counts of a small corpus don't matter. With numbers proportional to r ** (power - 1), Good-Turing
        estimation that leaves counts above DISCOUNTED alone comes down to the fractions below, all between 0 and 1.
        """
        r = np.arange(1, DISCOUNTED + 2)
        power = np.polyfit(np.log(r), np.log(times[r] + 0.5), 1)[0] + 1
        power = power if abs(power) > 1e-6 else 1e-6
        most = (DISCOUNTED + 1.0) ** power
        discount = np.ones(DISCOUNTED + 2)
        discount[r[:-1]] = (most - (1 + 1 / r[:-1]) ** power) / (most - 1)
        return cls(discount)

    def probability(
        self, counts: np.ndarray, after: np.ndarray, taken: np.ndarray, lower: np.ndarray, of: np.ndarray | int = 0
    ) -> np.ndarray:
        """Probability of words after their histories; `of` tells which history each word has.

        after: by row, how many training tokens follow the history, and how many distinct words do so 1, 2, ...
        DISCOUNTED times. taken: the sum of the lower-order probabilities of the words seen there.
        """
        r = np.arange(1, DISCOUNTED + 1)
        total = after[0]
        kept = total - ((1 - self.discount[r]) * r) @ after[1:]
        left = np.maximum(1 - kept / np.maximum(total, 1), 0.5 / (total + 0.5))
        share = (1 - left) / np.maximum(kept, 1e-300)
        weight = np.where(total > 0, left / np.maximum(1 - taken, 1e-7), 1)  # sums are exact to about 1e-7
        return np.where(counts > 0, counts * self.discount[np.minimum(counts, DISCOUNTED + 1)] * share[of], weight[of] * lower)


class Level(NamedTuple):
    """What every chunk needs to know about the n-grams of one length."""

    order: int
    smoothing: Smoothing
    #: How many n-grams were seen 0, 1, 2, ... times.
    times: np.ndarray
    tokens: int
    distinct: int
    #: Hashes of the histories that are spread, sorted, and their sums over all partitions.
    common: np.ndarray
    after: np.ndarray
    taken: np.ndarray


class Texts(NamedTuple):
    """The documents of a chunk and what is known about their tokens so far.

    Arrays about words or n-grams have an entry in front that stands for the words before a text's first.
    """

    #: By row: ids, whether there is an id, tokens, whether the document is for training.
    docs: np.ndarray
    #: What tells the chunk's distinct words apart in the whole corpus, ascending: hashes at first, then numbers.
    words: np.ndarray
    #: Where each token's word stands in `words`.
    codes: np.ndarray
    #: By distinct n-gram of the length counted last: its probability, and whether it occurs in no other chunk.
    lower: np.ndarray
    alone: np.ndarray
    #: By row: known tokens and base score of each document.
    base: np.ndarray

    def packed(self) -> list[bytes]:
        steps = np.diff(self.words, prepend=np.uint64(0))
        return [*map(_pack, (self.docs, steps, self.codes.astype("<u4"), self.lower.astype("<f4"), self.alone, self.base))]

    @classmethod
    def unpacked(cls, data: list[bytes]) -> Texts:
        docs, steps, codes, lower, alone, base = map(_unpack, data, ("<i8", "<u8", "<u4", "<f4", "?", "<f8"))
        return cls(docs.reshape(4, -1), np.cumsum(steps, dtype=np.uint64), codes, lower, alone, base.reshape(2, -1))

    def owners(self) -> np.ndarray:
        """The document of each token."""
        return np.repeat(np.arange(self.docs.shape[1], dtype=np.int32), self.docs[2])

    def trained(self) -> np.ndarray:
        """Whether each token is for training."""
        return np.repeat(self.docs[3] > 0, self.docs[2])


def _pack(array: np.ndarray) -> bytes:
    """Compress the first bytes of all numbers, then the second ones, and so on, which takes less room."""
    return zstandard.compress(np.ascontiguousarray(array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T).tobytes(), 1)


def _unpack(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it does."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _longer(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their histories and the numbers of their last words."""
    return mixed(history + word + _STEP)


def _start(length: int) -> np.ndarray:
    """The history of so many words before the first word of a text."""
    history = np.zeros(1, np.uint64)
    for _ in range(length):
        history = _longer(history, START)
    return history


def _pairs(history: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, as two arrays, the positions that sort all pairs, and where each distinct one begins."""
    low, middle = len(codes).bit_length(), int(codes.max()).bit_length()
    if int(history.max()).bit_length() + middle + low <= 64:  # then one number holds a pair and its position
        keys = (history.astype(np.uint64) << np.uint64(middle)) | codes
        keys = np.sort((keys << np.uint64(low)) | np.arange(len(codes), dtype=np.uint64))
        at = (keys & np.uint64((1 << low) - 1)).astype(np.int64)
        keys >>= np.uint64(low)
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys = keys[begin]
        return (keys >> np.uint64(middle)).astype(np.int64), (keys & np.uint64((1 << middle) - 1)).astype(np.int64), at, begin
    at = np.lexsort((codes, history))
    history, codes = history[at].astype(np.int64), codes[at].astype(np.int64)
    begin = np.flatnonzero(np.append(True, (history[1:] != history[:-1]) | (codes[1:] != codes[:-1])))
    return history[begin], codes[begin], at, begin


class Grams:
    """The distinct n-grams of a chunk, ordered by owning partition and history; those it owns itself come last."""

    def __init__(self, texts: Texts, order: int, common: np.ndarray, buckets: int):
        first = np.cumsum(texts.docs[2]) - texts.docs[2]
        ends, columns, hashes = texts.codes, [texts.words], _longer(np.uint64(0), texts.words)
        for length in range(2, order + 1):
            history = np.roll(ends, 1)
            history[first] = 0
            history, word, self.tokens, begin = _pairs(history, texts.codes)
            self.sizes = np.diff(begin, append=len(texts.codes))
            if length < order:
                ends = np.empty(len(texts.codes), np.int64)
                ends[self.tokens] = np.repeat(np.arange(1, len(begin) + 1), self.sizes)
                history, last = np.append(0, history), texts.words[np.append(0, word)]
                columns, hashes = [*(column[history] for column in columns), last], _longer(hashes[history], last)
        at, spread = _find(hashes, common)
        spread &= ~texts.alone
        place = np.where(texts.alone, np.uint64(buckets), _bucket(hashes, buckets))[history]
        often = np.flatnonzero(spread[history])
        place[often] = _bucket(_longer(hashes[history[often]], texts.words[word[often]]), buckets)
        #: The n-grams in ascending order of history and word, as `sizes` and `tokens` have them, by place in this one.
        self.by = (np.sort((place << np.uint64(32)) | np.arange(len(place), dtype=np.uint64)) & np.uint64(2**32 - 1)).astype(np.int64)
        place, history = place[self.by], history[self.by]
        self.words = texts.words[word[self.by]]
        self.lower = texts.lower[ends[self.tokens[begin]]][self.by]
        self.everywhere = self.sizes[self.by]
        self.trained = np.add.reduceat(texts.trained()[self.tokens], begin, dtype=np.int64)[self.by]
        self.new = np.append(True, (history[1:] != history[:-1]) | (place[1:] != place[:-1]))
        #: What follows is by history and partition: its words, and where it stands among the common ones, else -1.
        history = history[self.new]
        self.histories = [column[history] for column in columns]
        self.common = np.where(spread, at, -1)[history]
        ends = np.searchsorted(place, np.arange(buckets + 1, dtype=np.uint64))
        self.own = slice(ends[-1], len(place))
        self.cells = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]

    def in_order(self, values: np.ndarray) -> np.ndarray:
        """Values of the n-grams in ascending order of history and word."""
        ordered = np.empty_like(values)
        ordered[self.by] = values
        return ordered


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The partition of each hash; it grows with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _after(of: np.ndarray, size: int, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What Smoothing.probability needs per history, from the distinct n-grams and the history `of` each."""
    times = (np.bincount(of[counts == r], minlength=size) for r in range(1, DISCOUNTED + 1))
    after = np.stack([np.bincount(of, counts, size), *times]).astype(np.int64)
    return after, np.bincount(of, lower * (counts > 0), size)


def _sums(counts: np.ndarray, spread: np.ndarray) -> bytes:
    times = np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
    return np.concatenate([times, [counts.sum(), (counts > 0).sum()], spread.ravel()]).astype(float).tobytes()


def _ask_words(chunk: int, texts: Texts, buckets: int) -> pd.DataFrame:
    """The chunk's distinct words by partition."""
    words, size = texts.words[1:], len(texts.words)
    counts = [np.bincount(codes, minlength=size)[1:].astype("<u4") for codes in (texts.codes[texts.trained()], texts.codes)]
    ends = np.searchsorted(_bucket(words, buckets), np.arange(buckets + 1, dtype=np.uint64))
    cells = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]
    rows = [(chunk, i, [_pack(words[own]), *(_pack(count[own]) for count in counts)], None, None) for i, own in cells]
    return pd.DataFrame(rows, columns=COLUMNS)


def _counted_words(rows: pd.DataFrame, buckets: int, least: int) -> pd.DataFrame:
    """Replace one partition's words by their numbers and counts.

    Frequent words have low numbers, which take less room. Adds a row as `_counted` does.
    """
    cells = [[*map(_unpack, cell, ("<u8", "<u4", "<u4"))] for cell in rows["cell"]]
    hashes, trained, everywhere = map(np.concatenate, zip(*cells, strict=True))
    words, _, index = distinct(hashes)
    counts = np.bincount(index, trained, len(words)).astype(np.int64)
    total = np.bincount(index, everywhere, len(words))
    numbers = np.empty(len(words), np.uint64)
    numbers[np.argsort(-total, kind="stable")] = np.arange(len(words), dtype=np.uint64)
    numbers = numbers * np.uint64(buckets) + np.uint64(rows["bucket"].iloc[0] + 1)  # 0 is START
    alone = total[index] == everywhere
    ends = np.cumsum([len(cell[0]) for cell in cells])[:-1]
    replies = [[*map(_pack, reply)] for reply in zip(*(np.split(x, ends) for x in (numbers[index], counts[index], alone)), strict=True)]
    often = _longer(np.uint64(0), numbers[total > least])
    sums = pd.DataFrame([(None, None, None, _sums(counts, np.zeros(0)), often.tobytes())], columns=COLUMNS)
    return pd.concat([rows.assign(cell=replies), sums], ignore_index=True)


def _known_words(texts: Texts, rows: pd.DataFrame, level: Level) -> Texts:
    """A chunk's documents with its words as numbers, their probabilities, and the base scores."""
    replies = [[*map(_unpack, cell, ("<u8", "<i8", "?"))] for cell in rows.sort_values("bucket")["cell"]]
    numbers, counts, alone = map(np.concatenate, zip(*replies, strict=True))
    by = np.argsort(numbers)
    codes = np.zeros(len(by) + 1, np.uint32)
    codes[by + 1] = np.arange(1, len(by) + 1)
    codes, counts = codes[texts.codes], counts[by]
    after, one = np.append(level.tokens, level.times[1:-1])[:, None], np.ones(1)
    lower = level.smoothing.probability(counts, after, 0 * one, one)
    base = np.log10((counts + 0.5) / (level.tokens + 0.5 * (level.distinct + 1)))
    owners, size = texts.owners(), texts.docs.shape[1]
    base = np.stack([np.bincount(owners, np.append(0, x)[codes], size) for x in (counts > 0, base)])
    return Texts(texts.docs, np.append(START, numbers[by]), codes, np.append(1, lower), np.append(False, alone[by]), base)


def _ask(chunk: int, texts: Texts, order: int, common: np.ndarray, buckets: int) -> pd.DataFrame:
    """The chunk's n-grams by partition, and a row with the sums of those it counts itself."""
    grams = Grams(texts, order, common, buckets)
    sums = _sums(grams.trained[grams.own], np.zeros((DISCOUNTED + 2, len(common))))
    rows = [(None, chunk % buckets, None, sums, b"")]
    counts = grams.trained.astype("<u4"), grams.everywhere.astype("<u4")
    lower, before = np.where(grams.trained > 0, grams.lower, 0).astype("<f4"), 0
    for bucket, own in grams.cells:
        here = slice(before, before := before + np.count_nonzero(grams.new[own]))
        first, *others = (column[here] for column in grams.histories)
        parts = grams.new[own], grams.words[own], *(count[own] for count in counts), lower[own]
        rows.append((chunk, bucket, [*map(_pack, (*parts, np.diff(first, prepend=np.uint64(0)), *others))], None, None))
    return pd.DataFrame(rows, columns=COLUMNS)


def _received(cell: list[bytes]) -> tuple[np.ndarray, ...]:
    """Hashes of a cell's histories, by n-gram, and of its n-grams; where a history begins; counts and probabilities."""
    new, words, trained, everywhere, lower = map(_unpack, cell[:5], ("?", "<u8", "<u4", "<u4", "<f4"))
    first, *others = (_unpack(column, "<u8") for column in cell[5:])
    histories = _longer(np.uint64(0), np.cumsum(first, dtype=np.uint64))
    for column in others:
        histories = _longer(histories, column)
    histories = histories[np.cumsum(new) - 1]
    return histories, _longer(histories, words), new, trained, everywhere, lower


def _counted(rows: pd.DataFrame, common: np.ndarray, least: int) -> pd.DataFrame:
    """Replace one partition's n-grams by their counts and their histories' sums.

    Adds a row with the sums that concern all partitions and the n-grams that occur more than `least` times.
    """
    kept, rows = rows[rows["cell"].isna()], rows[rows["cell"].notna()]
    if not len(rows):
        return kept
    cells = [_received(cell) for cell in rows["cell"]]
    histories, hashes, new, trained, everywhere, lower = map(np.concatenate, zip(*cells, strict=True))
    ends = np.cumsum([len(cell[0]) for cell in cells])
    del cells
    grams, at, index = distinct(hashes)
    counts = np.bincount(index, trained, len(grams)).astype(np.int64)
    total = np.bincount(index, everywhere, len(grams))
    alone = total[index] == everywhere
    below = np.zeros(len(grams), np.float32)
    below[index[trained > 0]] = lower[trained > 0]
    histories, _, of = distinct(histories[at])
    after, taken = _after(of, len(histories), counts, below)
    replies, done = [], 0
    for end in ends:
        part = slice(done, done := end)
        own, begin = index[part], np.flatnonzero(new[part])
        asked, found = of[own[begin]], counts[own]
        unseen = np.minimum.reduceat(found, begin) == 0  # only then does the chunk need what is taken
        replies.append([*map(_pack, (found, after[:, asked], np.where(unseen, taken[asked], 0).astype("<f4"), alone[part]))])
    spread = np.zeros((DISCOUNTED + 2, len(common)))
    place, found = _find(histories, common)
    spread[:, place[found]] = np.vstack([after, taken])[:, found]
    total = pd.DataFrame([(None, None, None, _sums(counts, spread), grams[total > least].tobytes())], columns=COLUMNS)
    return pd.concat([kept, rows.assign(cell=replies), total], ignore_index=True)


def _answered(texts: Texts, rows: pd.DataFrame, level: Level, buckets: int) -> tuple[Grams, np.ndarray, np.ndarray]:
    """A chunk's n-grams, their probabilities that follow from the replies of all partitions, and which occur nowhere else.

    Both arrays are in ascending order of history and word.
    """
    grams = Grams(texts, level.order, level.common, buckets)
    replies = [[*map(_unpack, cell, ("<i8", "<i8", "<f4", "?"))] for cell in rows.sort_values("bucket")["cell"]]
    own, before = grams.own, grams.lower.astype(float)
    if own.start < own.stop:
        of = np.cumsum(grams.new[own]) - 1
        replies.append([grams.trained[own], *_after(of, of[-1] + 1, grams.trained[own], before[own]), np.ones(len(of), bool)])
    counts, after, taken, alone = zip(*replies, strict=True)
    counts, alone = np.concatenate(counts), np.concatenate(alone)
    after = np.concatenate([part.reshape(DISCOUNTED + 1, -1) for part in after], axis=1)
    taken, spread = np.concatenate(taken).astype(float), grams.common >= 0
    after[:, spread], taken[spread] = level.after[:, grams.common[spread]], level.taken[grams.common[spread]]
    lower = level.smoothing.probability(counts, after, taken, before, np.cumsum(grams.new) - 1)
    return grams, grams.in_order(lower), grams.in_order(alone)


def _next_texts(texts: Texts, rows: pd.DataFrame, level: Level, buckets: int) -> Texts:
    """A chunk's documents with what is known once the n-grams of one more length are counted."""
    if level.order == 1:
        return _known_words(texts, rows, level)
    _, lower, alone = _answered(texts, rows, level, buckets)
    return texts._replace(lower=np.append(1, lower), alone=np.append(False, alone))


def _document_scores(texts: Texts, rows: pd.DataFrame, level: Level, buckets: int) -> np.ndarray:
    """Each document's log10 probability by the longest n-grams."""
    grams, lower, _ = _answered(texts, rows, level, buckets)
    return np.bincount(texts.owners()[grams.tokens], np.repeat(np.log10(lower), grams.sizes), texts.docs.shape[1])


def _read(docs: pd.DataFrame) -> Texts:
    words, sizes = [], []
    for part in chunks(iter([docs])):
        found, first = word_hashes(list(part["text"]))
        words.append(np.insert(found, first[1:], END))
        sizes.append(np.diff(first) + 1)
    (words, _, codes), ids = distinct(np.concatenate(words)), docs["doc_id"]
    about = ids.fillna(0).to_numpy(np.int64), ids.notna(), np.concatenate(sizes), docs["trained"].to_numpy(bool)
    nothing = np.zeros(0)
    return Texts(np.stack(about).astype(np.int64), np.append(START, words), codes + 1, nothing, nothing > 0, nothing)


def _level(counted: DataFrame, order: int, common: np.ndarray) -> Level:
    sums, size = summed_arrays(counted.where("array IS NOT NULL"), "f8"), DISCOUNTED + 2
    if isinstance(sums, int):
        sums = np.zeros(size + 2 + size * len(common))
    spread = sums[size + 2 :].reshape(size, -1)
    return Level(order, Smoothing.fit(sums[:size]), sums[:size], int(sums[size]), int(sums[size + 1]), common, spread[:-1], spread[-1])


def score_documents(docs: DataFrame, trained: Column) -> DataFrame:
    """Score every whole text under a model of the rows for which `trained` holds.

    Returns doc_id, n_tokens (words and one end), n_known, train_tokens, base_score (words on their own, each
    count raised by a half) and score, both as log10 probabilities. Null text counts as empty: it has the end
    token alone. Unknown words count as one more word of the vocabulary.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        whole_text(F.col("text")).alias("text"),
        F.coalesce(trained, F.lit(False)).alias("trained"),
    )
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    buckets, least = max(1, -(-chars // PARTITION_CHARS)), chars // COMMON_CHARS
    context = docs.sparkSession.sparkContext
    common = np.zeros(0, np.uint64)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for rows in chunks(batches, CHUNK_CHARS):
            yield pd.DataFrame({"chunk": [number], "state": [_read(rows).packed()]})
            number += 1

    state = _stored(texts.mapInPandas(read, CHUNKS))
    stored = [state]
    for order in range(1, ORDER + 1):
        shared = context.broadcast(common)
        counted = _stored(_count(_ask_all(state, order, shared, buckets), order, shared, buckets, least))
        level = _level(counted, order, common)
        tokens = level.tokens if order == 1 else tokens
        if order < ORDER:
            often = [np.frombuffer(row[0], np.uint64) for row in counted.where("array IS NOT NULL").select("common").collect()]
            common = np.unique(np.concatenate([_start(order), *often]))
        told, after = context.broadcast(level), []
        for part in range(PARTS):
            here = F.pmod(F.hash("chunk"), F.lit(PARTS)) == part
            answers = counted.where(here & F.col("cell").isNotNull()).select("chunk", "bucket", "cell").groupBy("chunk")
            both = (stored[part] if len(stored) > 1 else state.where(here)).groupBy("chunk").cogroup(answers)
            after.append(_stored(_scores(both, told, buckets, tokens) if order == ORDER else _next(both, told, buckets)))
            if len(stored) > 1:
                discard(stored[part])
        for table in [counted, *(stored if len(stored) == 1 else [])]:
            discard(table)
        stored, state = after, reduce(DataFrame.unionByName, after)
    return state


def _stored(frame: DataFrame) -> DataFrame:
    """The frame as a table of its own.

    Spark deletes the files that were sent for it once the driver's garbage is collected, so that is asked for here;
    else they would pile up over all parts. The result does not depend on it.
    """
    table = materialize(frame)
    context = frame.sparkSession.sparkContext
    del frame
    gc.collect()  # Python's references keep frames alive in the driver's JVM
    context._jvm.System.gc()
    return table


def _ask_all(state: DataFrame, order: int, common, buckets: int) -> DataFrame:
    """The n-grams of all chunks, each addressed to the partition that counts it."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"], batch["state"], strict=True):
                texts = Texts.unpacked(data)
                yield _ask_words(chunk, texts, buckets) if order == 1 else _ask(chunk, texts, order, common.value, buckets)

    return state.mapInPandas(ask, ROWS)


def _count(asked: DataFrame, order: int, common, buckets: int, least: int) -> DataFrame:
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        return _counted_words(rows, buckets, least) if order == 1 else _counted(rows, common.value, least)

    return asked.groupBy("bucket").applyInPandas(count, ROWS)


def _next(both, level, buckets: int) -> DataFrame:
    """The chunks with the probabilities of the n-grams just counted."""

    def answer(chunk: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        texts = _next_texts(Texts.unpacked(chunk["state"].iloc[0]), rows, level.value, buckets)
        return pd.DataFrame({"chunk": chunk["chunk"], "state": [texts.packed()]})

    return both.applyInPandas(answer, CHUNKS)


def _scores(both, level, buckets: int, tokens: int) -> DataFrame:
    def score(chunk: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        texts = Texts.unpacked(chunk["state"].iloc[0])
        ids, named, sizes, _ = texts.docs
        return pd.DataFrame(
            {
                "doc_id": pd.Series(ids, dtype="Int64").where(named == 1),
                "n_tokens": sizes,
                "n_known": texts.base[0].astype(np.int64),
                "train_tokens": tokens,
                "base_score": texts.base[1],
                "score": _document_scores(texts, rows, level.value, buckets),
            }
        )

    return both.applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

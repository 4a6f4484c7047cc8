"""Near duplicates: an exact similarity join on the 5-word shingles of whole texts.

Two texts are linked when their shingle sets have a Jaccard similarity of at least the threshold. The join goes
through three filters, none of which can lose a link:

1. Rare shingles. Ordered from rare to frequent, linked sets share one of their first (1 - threshold) n + 1
   shingles. Texts that meet there, and whose sizes are close enough, form a family.
2. An R-tree over count vectors in each family. A set's shingles are hashed into groups and counted; two sets
   can't share more than the sum of the smaller counts, so whole branches of the tree are ruled out at once.
   Only texts that still have a possible partner send their shingles.
3. The overlap itself, for the pairs that are left.

Texts with equal sets are one text throughout. Large families are dealt into blocks, and each block is compared
within itself and with a few representatives of the family. That joins most near copies. Only texts outside the
family's largest component are then compared with the other blocks, since two texts inside it need no further link.
A group returns a spanning tree of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.hashing import chunks, mixed, summed_arrays, word_hashes
from catalog_pulse.llm.text import checkpointed, keep_rows, whole_text

SHINGLE_WORDS = 5
#: Buckets in which shingles are counted to tell rare ones from frequent ones.
RARITY_BUCKETS = 1 << 16
#: Groups of the count vectors, enough to tell texts of ten thousand words apart.
GROUPS = 512
#: Texts per leaf of the R-tree, and leaves per branch.
LEAF = 8
#: A block of a family holds about so many texts and shingles at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 1_000_000
#: Texts of a large family that every block is compared with.
REPRESENTATIVES = 8
#: Buckets of text ids that tell which texts need not be sent; a text in a marked bucket may be sent in vain.
MARKS = 1 << 20


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes; a shorter text is one shingle, no words none."""
    words, first = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    shingles = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = mixed(shingles + padded[i : i + len(words)])
    sets = []
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for i in range(a, b):
                whole = mixed(whole * np.uint64(3) + words[i : i + 1])
            sets.append(whole)
    return sets


def _identity(shingles: np.ndarray) -> int:
    """A 64-bit hash that equal sets share."""
    return int((mixed(shingles ^ np.uint64(0x5BD1E995)).sum() + np.uint64(len(shingles))).astype(np.int64))


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group: the text's point in the R-tree."""
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4")


def _rarity(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48)).astype(np.int64)


def _sets_by_document(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, n_shingles and packed group counts per document.

    Each task adds a row whose `array` counts its shingles by rarity bucket.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(RARITY_BUCKETS, np.int64)
        for rows in chunks(batches):
            sets = shingle_sets(list(rows["text"]))
            counts += np.bincount(_rarity(np.concatenate(sets)), minlength=RARITY_BUCKETS)
            ids = pd.array([_identity(s) if len(s) else None for s in sets], dtype="Int64")
            doc_ids = rows["doc_id"].astype("Int64").array
            points = [zstandard.compress(group_counts(s), 1) for s in sets]
            yield pd.DataFrame(
                {"doc_id": doc_ids, "text_id": ids, "n_shingles": list(map(len, sets)), "point": points, "array": None}
            )
        yield pd.DataFrame(
            {"doc_id": [None], "text_id": [None], "n_shingles": [None], "point": [None], "array": [counts.tobytes()]}
        )

    return docs.mapInPandas(read, "doc_id long, text_id long, n_shingles long, point binary, array binary")


def _rare_shingles(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Each text's rarest shingles: as many as must include one of every text linked to it."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in chunks(batches):
            sets = {_identity(s): s for s in shingle_sets(list(rows["text"])) if len(s)}
            keys = []
            for shingles in sets.values():
                prefix = len(shingles) - -(-percent * len(shingles) // 100) + 1
                keys.append(shingles[np.lexsort((shingles, shared.value[_rarity(shingles)]))[:prefix]])
            taken = list(map(len, keys))
            yield pd.DataFrame(
                {
                    "shingle": np.concatenate(keys or [np.zeros(0, np.uint64)]).astype(np.int64),
                    "text_id": np.repeat(np.array(list(sets), np.int64), taken),
                    "size": np.repeat(np.array(list(map(len, sets.values())), np.int32), taken),
                }
            )

    return docs.mapInPandas(read, "shingle long, text_id long, size int")


def _families(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of a family and a text in it, without the text that names the family.

    Texts that share a shingle are read in order of size. Where the next one is too large for a link with the one
    before, a new family begins.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # shingle, size and family at the end of the batch before
        for rows in batches:
            if not len(rows):
                continue
            shingle, size, text = (rows[c].to_numpy(np.int64) for c in ("shingle", "size", "text_id"))
            new = np.ones(len(rows), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (size[1:] * percent > size[:-1] * 100)
            goes_on = last is not None and shingle[0] == last[0] and size[0] * percent <= last[1] * 100
            family = text[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
            if goes_on:
                family[: np.append(np.flatnonzero(new[1:]) + 1, len(rows))[0]] = last[2]
            last = shingle[-1], size[-1], family[-1]
            found = family != text
            yield pd.DataFrame({"family": family[found], "text_id": text[found]}).drop_duplicates()

    ordered = rare.repartition("shingle").sortWithinPartitions("shingle", "size", "text_id")
    return ordered.mapInPandas(read, "family long, text_id long").distinct()


class Bounds(NamedTuple):
    """Of each node of a tree: the largest count in every group, and the smallest and the largest size."""

    counts: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def of(self, nodes: list[np.ndarray]) -> Bounds:
        """The bounds of the nodes one level up, each given by its parts."""
        return Bounds(
            np.stack([self.counts[node].max(0) for node in nodes]),
            np.array([self.least[node].min() for node in nodes]),
            np.array([self.most[node].max() for node in nodes]),
        )

    def possible(self, nodes: np.ndarray, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The nodes that may hold a set linked to the one with these counts."""
        nodes = nodes[(100 * self.most[nodes] >= percent * size) & (100 * size >= percent * self.least[nodes])]
        both = np.minimum(np.minimum(counts, self.counts[nodes]).sum(1), self.most[nodes])
        return nodes[100 * both >= percent * (size + self.least[nodes] - both)]


class CountTree:
    """An R-tree over count vectors: alike texts in leaves, neighbouring leaves in branches."""

    def __init__(self, points: list[np.ndarray]):
        counts = np.stack(points).astype(np.int32)
        self.sizes = counts.sum(1, dtype=np.int64)
        self.texts = Bounds(counts, self.sizes, self.sizes)
        self.leaves = self._parted(np.arange(len(counts)))
        self.leaf_bounds = self.texts.of(self.leaves)
        self.branches = np.split(np.arange(len(self.leaves)), range(LEAF, len(self.leaves), LEAF))
        self.branch_bounds = self.leaf_bounds.of(self.branches)

    def _parted(self, texts: np.ndarray) -> list[np.ndarray]:
        """Leaves of the texts, parted again and again along the line between two that are far apart.

        The cut is the widest gap in the middle half of that line, so that copies of one text stay together.
        """
        if len(texts) <= LEAF:
            return [texts]
        counts = self.texts.counts[texts]
        one = counts[np.abs(counts - counts[0]).sum(1).argmax()]
        other = counts[np.abs(counts - one).sum(1).argmax()]
        along = counts @ (one - other)
        order = np.argsort(along, kind="stable")
        quarter = len(texts) // 4
        cut = quarter + 1 + np.diff(along[order[quarter : len(texts) - quarter]]).argmax()
        return self._parted(texts[order[:cut]]) + self._parted(texts[order[cut:]])

    def leaves_near(self, text: int, percent: int) -> np.ndarray:
        """Leaves that may hold a text linked to this one."""
        own = self.texts.counts[text], self.sizes[text], percent
        branches = self.branch_bounds.possible(np.arange(len(self.branches)), *own)
        leaves = np.concatenate([self.branches[branch] for branch in branches])
        return self.leaf_bounds.possible(leaves, *own)

    def near(self, text: int, percent: int) -> np.ndarray:
        """Texts whose overlap with this one may be large enough, itself included."""
        texts = np.concatenate([self.leaves[leaf] for leaf in self.leaves_near(text, percent)])
        return self.texts.possible(texts, self.texts.counts[text], self.sizes[text], percent)


def links(sets: list[np.ndarray], percent: int, components: np.ndarray | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the links among the sets, without links inside the components known before."""
    root = list(range(len(sets)))
    if components is not None:
        _, first, index = np.unique(components, return_index=True, return_inverse=True)
        root = first[index].tolist()

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found, tree = [], CountTree(list(map(group_counts, sets)))
    values, index = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(tree.sizes)
    marked = np.zeros(len(values), bool)
    for text in range(len(sets)):
        near = tree.near(text, percent)
        near = near[near > text]
        if len(near):
            own = top(text)
            near = [other for other in near if top(other) != own]
        if len(near):
            members = index[ends[text] - tree.sizes[text] : ends[text]]
            marked[members] = True
            for other in near:
                both = np.count_nonzero(marked[index[ends[other] - tree.sizes[other] : ends[other]]])
                if 100 * both >= percent * (tree.sizes[text] + tree.sizes[other] - both):
                    found.append((text, int(other)))
                    root[top(other)] = top(text)
            marked[members] = False
    return found


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("text_id"), blocks).cast("int")


def _n_blocks() -> Column:
    most = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    return F.ceil(most).cast("int")


def _first_groups(members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each block of each family with the family's representatives, and the members of families of several blocks."""
    chosen = F.array(*(F.min_by("text_id", F.xxhash64(F.lit(k), "text_id")) for k in range(REPRESENTATIVES)))
    sizes = members.groupBy("family").agg(_n_blocks().alias("blocks"), F.array_distinct(chosen).alias("chosen"))
    sizes = checkpointed(sizes)
    dealt = members.join(sizes.drop("chosen"), "family")
    large = sizes.where("blocks > 1")
    visits = (
        large.select("family", "blocks", F.explode("chosen").alias("text_id"))
        .select("family", "text_id", _block(F.col("blocks")).alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("one"))
        .where("one != own")
        .join(texts, "text_id")
    )
    columns = ["family", "one", F.lit(0).alias("two"), "text_id", F.col("text_id").alias("component"), "point"]
    groups = dealt.withColumn("one", _block(F.col("blocks"))).select(*columns).unionByName(visits.select(*columns))
    return groups, dealt.where("blocks > 1")


def _remaining_groups(large: DataFrame, components: DataFrame) -> DataFrame:
    """Texts outside their family's largest component, in blocks, each with every block of the family."""
    known = components.withColumnRenamed("id", "text_id")
    large = large.join(known, "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))
    large = checkpointed(large)
    main = large.groupBy("family", "component").count().groupBy("family")
    main = main.agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    large = large.join(main, "family").withColumn("outside", F.col("component") != F.col("main"))
    outside = large.where("outside").groupBy("family").agg(_n_blocks().alias("parts"))
    large = large.join(outside, "family").withColumn("part", F.when(F.col("outside"), _block(F.col("parts"))))
    columns = ["family", "one", "two", "text_id", "component", "point"]
    rest = large.where("outside").withColumn("one", F.col("part")).withColumn("two", F.explode(F.expr("sequence(0, blocks - 1)")))
    others = large.withColumn("two", _block(F.col("blocks"))).withColumn("one", F.explode(F.expr("sequence(0, parts - 1)")))
    # two texts outside meet in the part of the one whose part comes first
    others = others.where("part IS NULL OR one < part")
    return rest.select(*columns).unionByName(others.select(*columns))


def _group_links(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between texts of different components in each group, as pairs a and b."""
    group = "family long, one int, two int, text_id long, component long"

    def possible(rows: pd.DataFrame) -> pd.DataFrame:
        tree = CountTree([np.frombuffer(zstandard.decompress(point), "<u4") for point in rows["point"]])
        known = rows["component"].to_numpy()
        return rows[[(known[tree.near(i, percent)] != known[i]).any() for i in range(len(rows))]].drop(columns="point")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.zeros(MARKS, "<u4")
        for rows in batches:
            marks[rows["text_id"].to_numpy(np.int64) % MARKS] = 1
        yield pd.DataFrame({"array": [marks.tobytes()]})

    wanted = checkpointed(groups.groupBy("family", "one", "two").applyInPandas(possible, group))
    marks = summed_arrays(wanted.select("text_id").mapInPandas(mark, "array binary"), "<u4")
    marks = np.zeros(MARKS, "<u4") if isinstance(marks, int) else marks
    shared = docs.sparkSession.sparkContext.broadcast(marks > 0)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = set()
        for rows in chunks(batches):
            sets = {_identity(s): s for s in shingle_sets(list(rows["text"])) if len(s)}
            new = [i for i in sets if shared.value[i % MARKS] and i not in sent]
            sent.update(new)
            yield pd.DataFrame({"text_id": np.array(new, np.int64), "shingles": [sets[i].astype("<u8").tobytes() for i in new]})

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["text_id"].to_numpy()
        pairs = links([np.frombuffer(data, "<u8") for data in rows["shingles"]], percent, rows["component"].to_numpy())
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    sets = docs.select("text").mapInPandas(read, "text_id long, shingles binary")
    sets = sets.join(wanted.select("text_id").distinct(), "text_id", "left_semi")
    sets = sets.groupBy("text_id").agg(F.first("shingles").alias("shingles"))
    return wanted.join(sets, "text_id").groupBy("family", "one", "two").applyInPandas(verify, "a long, b long").distinct()


def _linked_texts(docs: DataFrame, texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """The component of every text that has a link: columns id and component."""
    members = families.unionByName(families.select("family", F.col("family").alias("text_id"))).distinct()
    groups, large = _first_groups(members.join(texts, "text_id"), texts)
    found = checkpointed(_group_links(docs, groups, percent))
    components = connected_components(found)
    if large.isEmpty():
        return components
    groups = checkpointed(_remaining_groups(large, components))
    if groups.isEmpty():
        return components
    return connected_components(found.unionByName(_group_links(docs, groups, percent)))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id: columns id and component. edges: pairs a and b.

    In each round every id points all its neighbours, then its smaller ones, to the smallest id it knows, until
    nothing changes. The number of rounds grows with the logarithm of the longest path.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = checkpointed(down.unionByName(least.withColumnRenamed("least", "b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document doc_id, n_shingles and component_id: the smallest id reachable over links.

    percent: the least Jaccard similarity of linked texts, in percent. Documents without words are linked with
    nothing. Rows that repeat an id count as separate documents with that id; a null id never names a component
    that has another.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(F.col("text")).alias("text"))
    read = checkpointed(_sets_by_document(texts))
    counts = summed_arrays(read.where("array IS NOT NULL"), "i8")
    documents = read.where("array IS NULL").drop("array")
    distinct = checkpointed(
        documents.where("text_id IS NOT NULL")
        .groupBy("text_id")
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("point").alias("point"))
    )
    families = checkpointed(_families(_rare_shingles(texts, np.asarray(counts), percent), percent))
    found = _linked_texts(texts, distinct, families, percent)
    joined = distinct.join(found.withColumnRenamed("id", "text_id"), "text_id")
    components = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = joined.join(components, "component").select("text_id", F.col("component_id").alias("linked_id"))
    named = distinct.join(linked, "text_id", "left").select("text_id", F.coalesce("linked_id", "doc_id").alias("component_id"))
    return documents.join(named, "text_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with its own columns.

    Rows are told apart by id and text, so texts that share an id are judged apart. A row without an id stays only
    where no other of its group has one. Of several rows with the same id and text one stays.
    """
    key = F.xxhash64("doc_id", whole_text(F.col("text")))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), percent)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    rows = docs.select(key.alias("key"), "doc_id").groupBy("key", "doc_id").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "copies")).alias("first")
    kept = checkpointed(rows.join(groups, "key").groupBy("component_id").agg(first).select("first.*"))
    return keep_rows(docs, key, kept)

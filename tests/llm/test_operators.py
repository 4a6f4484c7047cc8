"""Each operator against a plain Python version, on small invented rows that include odd ones."""

import collections
import functools
import math
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from catalog_pulse.llm import (
    backoff_model,
    exact_duplicates,
    hashing,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    source_mix,
    toxicity,
    url_reputation,
)

#: The extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, row string, kept int, hash string, text_id string"
UPPER = {i: i + 32 for i in range(65, 91)}


def _texts():
    rng = random.Random(1)
    vocabulary = ["the", *(f"w{i}" for i in range(60))]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 120))) for _ in range(12)]
    texts = list(base)
    for text in base:
        for share in (0.01, 0.04):
            texts.append(" ".join(rng.choice(vocabulary) if rng.random() < share else w for w in text.split()))
    return [*texts, base[0].upper(), base[1], None, "", " \n\t", "one", "One", "a b c d e", "É x\n\nÉ x\n", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "x", 1, None, "y") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "one", None, None, None, None, None)], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))


@pytest.mark.parametrize("weak", [False, True])
def test_equal_texts_form_a_group_even_if_hashes_collide(docs, weak):
    digest = (lambda c: F.substring(F.md5(c), 1, 1)) if weak else F.md5
    found = exact_duplicates.duplicate_groups(docs, "largest", content_hash=digest).collect()
    groups = collections.defaultdict(list)
    for row in docs.collect():
        groups[(row.text or "").translate(UPPER)].append(row.doc_id)
    expected = collections.Counter(
        (i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids
    )
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected


def test_repeated_words_and_lines(docs):
    for row in quality_rules.measured(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.row.text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (row.row.text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        expected = len(words), len(repeated), len(lines) - len(set(lines)), sum(map(len, words))
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.word_chars) == expected


def test_filters_keep_the_columns_of_their_input(docs):
    for kept in (quality_rules.keep_good(docs), exact_duplicates.drop_duplicates(docs), near_duplicates.keep_one_of_each(docs)):
        assert kept.columns == docs.columns
        assert 0 < kept.count() < docs.count()


@pytest.mark.parametrize("block", [2, near_duplicates.BLOCK_TEXTS])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    found = near_duplicates.near_duplicate_groups(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()
    sets = {}
    for i, text in enumerate(_texts()):
        words = _words(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:  # every pass carries the smallest id one link further
        for a, x in sets.items():
            for b, y in sets.items():
                if 100 * len(x & y) >= 80 * len(x | y) > 0:
                    component[a] = min(component[a], component[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_near_copies_of_one_text_need_no_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 5)
    compared, group_links = [], near_duplicates._group_links

    def counted(docs, groups, percent):
        compared.append(groups.count())
        return group_links(docs, groups, percent)

    monkeypatch.setattr(near_duplicates, "_group_links", counted)
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(None, f"{text} copy{i}") for i in range(100)] + [(7, text)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert [row.component_id for row in found] == [7] * 101
    assert sum(compared) <= 101 + 21 * near_duplicates.REPRESENTATIVES


def test_words_are_encoded_once_whatever_their_case_and_marks():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    texts = [
        "Word word, WORD. word!!",
        "",
        "a<|endoftext|>B, <|ENDOFTEXT|>. It's 12,5.",
        " \u00c1rbol, \u00e1rbol\tx\n\nA\u0301. #\u0338 \u03a3\u0391\u03a3; a,'s",
    ]
    ids = [np.frombuffer(found, "<u4").tolist() for found in encoder.ids(texts)]
    assert ids == [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [word for word in encoder.known if word.lower().startswith("word")] == ["word"]


def test_pieces_hold_the_tokenizers_ids_and_fit(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    ids = collections.defaultdict(list)
    for row in packing.token_pieces(docs.limit(40), path, 100, with_ids=True).orderBy("doc_id", "piece").collect():
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in docs.limit(40).collect():
        assert ids[row.doc_id] == plain.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID]
    ends = collections.Counter()
    for row in packing.pack(docs, path, 100, shard_pieces=1_000).orderBy("sequence_id", "offset").collect():
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 100


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert list(zip(sequence, offset, strict=True)) == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]


def test_poisson_counts_invert_the_distribution(spark):
    for rate in (0.3, 2.5, 800.0):
        rows = spark.range(1, 20).select((F.col("id") / 20).alias("at"))
        for at, n in rows.select("at", source_mix.poisson_count(F.lit(rate), F.col("at"))).collect():
            below = [math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) for k in range(n + 1)]
            assert sum(below[:-1]) <= at + 1e-9 and sum(below) > at - 1e-9


@pytest.mark.parametrize("broadcast_bytes", [0, source_mix.BROADCAST_BYTES])
def test_every_source_reaches_its_own_target(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(source_mix, "BROADCAST_BYTES", broadcast_bytes)
    sizes = {"fixed": 4_000, "hot": 16_000, "small": 1_000, None: 4_000}
    rows = [(f"{source}{i}", source) for source, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame([(i, text.ljust(9), source) for i, (text, source) in enumerate(rows)], "doc_id long, text string, source string")
    found = collections.Counter(row.source for row in source_mix.mix_sources(docs, {"fixed": 0.2, "absent": 0.5}, 0.8).collect())
    roots = {source: size**0.5 for source, size in sizes.items() if source != "fixed"}
    targets = {"fixed": 0.2, **{source: 0.8 * root / sum(roots.values()) for source, root in roots.items()}}
    for source, target in targets.items():
        assert found[source] / len(rows) == pytest.approx(target, rel=0.08)


def test_base_scores_and_counts_of_the_language_model(docs):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = backoff_model.score_documents(rows, F.col("doc_id") % 3 != 0).collect()
    texts = {row.doc_id: [*_words(row.text), "\n"] for row in rows.collect()}
    counts = collections.Counter(word for i, words in texts.items() if i % 3 for word in words)
    total = sum(counts.values())
    for row in found:
        words = texts[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0


@pytest.mark.parametrize("partition_chars", [backoff_model.PARTITION_CHARS, 20_000])
def test_scores_back_off_from_three_words_to_one(docs, monkeypatch, partition_chars):
    monkeypatch.setattr(backoff_model, "PARTITION_CHARS", partition_chars)
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).repartition(5)
    found = backoff_model.score_documents(rows, F.col("doc_id") % 3 != 0).collect()
    texts = {row.doc_id: ["<", "<", *_words(row.text), "\n"] for row in rows.collect()}
    counts = [collections.Counter(tuple(t[k - n : k + 1]) for i, t in texts.items() if i % 3 for k in range(2, len(t))) for n in range(3)]
    after = collections.defaultdict(dict)
    for gram, count in (item for level in counts for item in level.items()):
        after[gram[:-1]][gram[-1]] = count
    times = [np.bincount([min(c, 7) for c in level.values()], minlength=8)[:7] for level in counts]
    discount = [backoff_model.Smoothing.fit(t).discount for t in times]

    @functools.cache
    def weights(history):
        seen, total = after[history], sum(after[history].values())
        kept = sum(c * discount[len(history)][min(c, 6)] for c in seen.values())
        left = max(1 - kept / total, 0.5 / (total + 0.5))
        return (1 - left) / kept, left / (1 - sum(probability(history[1:], w) for w in seen) if history else 1)

    @functools.cache
    def probability(history, word):
        count = after[history].get(word, 0) if history in after else 0
        if count:
            return count * discount[len(history)][min(count, 6)] * weights(history)[0]
        lower = probability(history[1:], word) if history else 1
        return lower * weights(history)[1] if history in after else lower

    for row in found:
        text = texts[row.doc_id]
        expected = sum(math.log10(probability(tuple(text[k - 2 : k]), text[k])) for k in range(2, len(text)))
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_personal_data_by_pattern_and_by_context(spark):
    """The addresses and numbers are made up for the test."""
    texts = [f"please write to user{i}@mail.example.com today" for i in range(6)]
    texts += ["please write to carol@intranet today", "at 10.0.0.256 or 10.0.0.1", "call +1 (555) 010-1234 x", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[0].known] == [("email", 16, 38)]
    assert found[6].known == [] and [tuple(s) for s in found[6].spans] == [("email", 16, 30)]
    assert [tuple(s) for s in found[7].spans] == [("ip", 17, 25)]
    assert [s.kind for s in found[8].spans] == ["phone"] and found[9].spans == found[10].spans == []


def test_found_identifiers_lead_to_new_patterns(spark):
    """Badge numbers have no known shape. All addresses and numbers are made up for the test."""
    rng = random.Random(3)
    other = (f"{rng.choice('abcdefgh')}{i}" for i in range(10_000))
    seeds = [f"{next(other)} {next(other)} +1 555 010 {1000 + i} rang {next(other)}" for i in range(40)]
    badges = [f"b{i}-77{i:03}" for i in range(8)]
    # the word after them gives these away, then the long one before them those that no seed stands near
    texts = seeds + [f"{next(other)} {badge} rang {next(other)}" for badge in badges[:7]]
    texts += [f"{next(other)} {'x' * 200} {badge} {next(other)}" for badge in badges]
    texts += [f"{next(other)} order 12345{i} {next(other)}" for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(40, 55)] == [[badge] for badge in badges[:7] + badges]
    assert all(found[i] == [] for i in range(55, 64))
    once = personal_data.find_personal_data(docs, rounds=0).collect()
    assert next(r.spans for r in once if r.doc_id == 54) == []


def test_tree_of_counts_visits_fewer_leaves_than_sizes_do_and_loses_no_link():
    rng = np.random.default_rng(0)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 2**63, 600, np.uint64)
        for _ in range(40):
            own = base.copy()
            own[rng.random(600) < rng.random() * 0.2] = 0
            own = np.where(own == 0, rng.integers(0, 2**63, 600, np.uint64), own)[: rng.integers(560, 601)]
            sets.append(np.unique(own))
    tree = near_duplicates.CountTree([near_duplicates.group_counts(s) for s in sets])
    sizes = np.sort(tree.sizes)
    by_size = [sizes[i : i + near_duplicates.LEAF] for i in range(0, len(sizes), near_duplicates.LEAF)]
    visited = expected = 0
    for i, one in enumerate(sets):
        near = set(tree.near(i, 80).tolist())
        visited += len(tree.leaves_near(i, 80))
        expected += sum(100 * leaf[-1] >= 80 * len(one) and 100 * len(one) >= 80 * leaf[0] for leaf in by_size)
        for j, other in enumerate(sets):
            both = len(np.intersect1d(one, other, assume_unique=True)) if i // 40 == j // 40 else 0
            assert j in near or 100 * both < 80 * (len(one) + len(other) - both)
    assert visited < expected / 3


def test_toxicity_scores_equal_a_plain_sum_over_ngrams(spark):
    """The words are made up for the test; `grubel` stands for a toxic one."""
    rng = random.Random(5)
    words = [f"{a}{b}o" for a in "bdfgklm" for b in ("an", "ir", "us")]
    texts = [" ".join([*rng.choices(words, k=30), *(["Grubel"] if i % 4 == 0 else [])]) for i in range(400)]
    texts += [None, "", "gru", "grubel " * 50_000]
    rows = [*enumerate(texts), (None, "grubel"), (1, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS label").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, label int")
    model = toxicity.train_toxicity(docs, labels)

    def bucket(gram):
        value = (int.from_bytes(gram, "big") + len(gram)) % 2**64
        for _ in range(2):
            value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 % 2**64
        return (value ^ value >> 32) % toxicity.BUCKETS

    def expected(text):
        data = (text or "").translate(UPPER).encode()
        grams = {data[i : i + n] for n in toxicity.LENGTHS for i in range(len(data) - n + 1)}
        slots = {int(model.slots[bucket(gram)]) for gram in grams} - {-1}
        return 1 / (1 + math.exp(-model.bias - sum(model.weights[slot] for slot in slots)))

    found = toxicity.score_toxicity(docs, model).collect()
    want = sorted((repr(key), round(expected(text), 9)) for key, text in rows)
    assert sorted((repr(r.doc_id), round(r.score, 9)) for r in found) == want
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and r.doc_id < 400)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_toxicity(docs.limit(0), labels)).isEmpty()


def test_url_rules_and_reputation(spark):
    urls = ["https://A.good.org/x?y", "http://b.bad.net/", "http://new.bad.net/z#t", "no host", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("b.bad.net", False)] * 60 + [("c.fine.org", True)] * 60, "host string, good boolean")
    rules = [url_reputation.UrlRule("block", "org"), url_reputation.UrlRule("allow", "good.org", "/x")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert found[0] == ("a.good.org", "/x", "good.org/x", "allow")
    assert found[1] == ("b.bad.net", "/", None, "block")
    assert found[3] == found[4] == ("", "", None, "allow")


@pytest.mark.parametrize(
    ("column", "train", "score", "recall", "precision"),
    [
        ("toxic", toxicity.train_toxicity, toxicity.score_toxicity, 0.875, 0.9),
        ("quality", quality_classifier.train_quality, quality_classifier.score_quality, 0.9, 0.85),
    ],
)
def test_classifiers_on_held_out_documents(spark, column, train, score, recall, precision):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, labels.where(~held_out).select("doc_id", F.col(column).alias("label")))
    judged = score(docs, model).join(labels.where(held_out), "doc_id").select(F.col("score") >= 0.3, F.col(column) == 1)
    counts = collections.Counter(map(tuple, judged.collect()))
    assert counts[True, True] >= recall * (counts[True, True] + counts[False, True])
    assert counts[True, True] >= precision * (counts[True, True] + counts[True, False])


def test_chunks_of_the_language_model_send_few_bytes_per_pair_of_words():
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 500) % 50_000) for _ in range(200)]  # made up for this test
    rows = pd.DataFrame({"doc_id": range(200), "text": texts, "trained": True})
    chunk = backoff_model._read(rows)
    counted = backoff_model._counted_words(backoff_model._ask_words(0, chunk, 1), 1, 10**9)
    sums = np.frombuffer(counted["array"].iloc[-1])
    size, none = backoff_model.DISCOUNTED + 2, np.zeros(0)
    smoothing = backoff_model.Smoothing.fit(sums[:size])
    level = backoff_model.Level(1, smoothing, sums[:size], int(sums[size]), int(sums[size + 1]), none, none, none)
    chunk = backoff_model._known_words(chunk, counted[counted["cell"].notna()], level)
    chunk = chunk._replace(alone=np.zeros(len(chunk.alone), bool))  # as if other chunks had all the words too
    cells = backoff_model._ask(0, chunk, 2, backoff_model._start(1), 1)["cell"].dropna()
    words = [["<", *_words(text), "\n"] for text in texts]
    pairs = {pair for text in words for pair in zip(text, text[1:], strict=False)}
    assert sum(len(part) for cell in cells for part in cell) < 8 * len(pairs)


def test_pairs_are_sorted_alike_whether_or_not_they_fit_one_number():
    rng = np.random.default_rng(0)
    history, codes = rng.integers(0, 30, 2_000), rng.integers(1, 30, 2_000).astype(np.uint32)
    small = backoff_model._pairs(history, codes)
    large = backoff_model._pairs(history << 50, codes)
    assert len(small[0]) == len({*zip(history.tolist(), codes.tolist(), strict=True)})
    assert all((a == b).all() for a, b in zip((small[0] << 50, *small[1:]), large, strict=True))


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        exact_duplicates.duplicate_groups(none),
        quality_rules.keep_good(none),
        near_duplicates.near_duplicate_groups(none),
        source_mix.mix_sources(none, {"s1": 1.0}, 1.0),
        packing.pack(none, path),
        personal_data.find_personal_data(none),
        backoff_model.score_documents(none, F.lit(True)),
    ]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_hashes_are_ordered_exactly_even_if_their_upper_bits_agree():
    rng = np.random.default_rng(0)
    for hashes in (rng.integers(0, 2**64, 5_000, np.uint64), rng.integers(0, 50, 5_000).astype(np.uint64), np.zeros(0, np.uint64)):
        found, first, place = hashing.distinct(hashes)
        want = np.unique(hashes, return_index=True, return_inverse=True)
        assert all((a == b).all() for a, b in zip((found, first, place), want, strict=True))


@pytest.mark.parametrize("drop", [exact_duplicates.drop_duplicates, near_duplicates.keep_one_of_each])
def test_one_row_of_each_group_stays_whatever_the_ids(spark, drop):
    long, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(3, long), (9, long), (9, other), (5, "five"), (5, "five"), (None, "none"), (None, "none"), (None, "five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS copies")
    kept = [(r.doc_id, r.text) for r in drop(docs.repartition(3)).collect()]
    assert sorted(kept, key=repr) == sorted([(3, long), (9, other), (5, "five"), (None, "none")], key=repr)


def test_rows_without_ids_fill_all_partitions_and_high_rates_lose_no_copies(spark):
    rows = [(None, f"{i:05}", "big") for i in range(5_000)] + [(1, "x", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        mixed = source_mix.mix_sources(docs, {"tiny": 0.5}, 0.5)
        sizes = mixed.groupBy("source", F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset(setting)
    big = [r["count"] for r in sizes if r.source == "big"]
    assert len(big) == 8 and max(big) < 2 * min(big)
    assert sum(r["count"] for r in sizes if r.source == "tiny") == pytest.approx(12_500, rel=0.04)


def test_sites_below_a_long_suffix_do_not_share_a_reputation(spark):
    outcomes = [("a.bad.co.uk", False)] * 60 + [("www.fine.co.uk", True)] * 60 + [("fine.org", True)] * 60
    urls = ["http://new.bad.co.uk/", "http://new.fine.co.uk/", "http://co.uk/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, good boolean")).collect()
    assert {r.page_id: r.verdict for r in found} == {0: "block", 1: "allow", 2: "allow"}

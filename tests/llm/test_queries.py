"""Every job over whole tables against a plain Python version of its rules, on the smallest tables."""

import collections
import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from catalog_pulse.llm import queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def texts(spark):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def _by_id(frame):
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("job", "folds", "held_out"), [(queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0)])
def test_classifiers_mark_held_out_documents_and_predictions(spark, texts, job, folds, held_out):
    found = _by_id(job(spark, FOLDER))
    assert found.keys() == texts.keys()
    assert all(r.held_out == (_fold(r.doc_id, folds) == held_out) and r.predicted == (r.score >= 0.3) for r in found.values())


def test_packed_sequences_hold_all_tokens_without_gaps(spark, texts):
    tokenizer = tokenizers.Tokenizer.from_file(queries.tokenizer_path())
    expected = {}
    for key, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected[key, piece] = start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())
    rows, places = queries.packed_sequences(spark, FOLDER).collect(), collections.defaultdict(list)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for parts in places.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(places) <= 1 + 1.05 * sum(length for _, length, _ in expected.values()) / 4096


def test_url_rules_on_all_pages(spark):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block"}
    rules |= {("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    urls = {row.page_id: row.url for row in spark.read.parquet(f"{FOLDER}/pages.parquet").collect()}
    for row in queries.url_verdicts(spark, FOLDER).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule = max(fits)[1] if fits else None
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block") if rule is None else row.verdict == {h + p: v for (h, p), v in rules.items()}[rule]


def test_near_copies_equal_a_comparison_of_all_pairs(spark, texts):
    sets = {}
    for key, text in texts.items():
        words = _words(text.translate(LOWER))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {key: key for key in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {key: low if value == high else value for key, value in component.items()}
    found = _by_id(queries.near_copies(spark, FOLDER))
    assert {key: (r.n_shingles, r.component_id) for key, r in found.items()} == {key: (len(sets[key]), component[key]) for key in sets}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_of_the_usual_shapes(spark, texts):
    shapes = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s, d: all(int(part) <= 255 for part in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
    }
    found = _by_id(queries.personal_data_spans(spark, FOLDER))
    for key, text in texts.items():
        spans = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, (shape, valid)) in enumerate(shapes.items())
            for m in re.finditer(shape, text)
            if valid(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        row, known = found[key], [span for *_, span in sorted(spans)]
        counts = collections.Counter(i for _, i, _ in spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [counts[i] for i in range(4)]
        assert row.base_sha256 == _sha(",".join(known)) and set(known) <= set(row.spans.split(",") if row.spans else [])


def test_exact_copies_and_quality_counts(spark, texts):
    groups = collections.defaultdict(list)
    for key, text in texts.items():
        groups[text.translate(LOWER)].append(key)
    copies, quality = (_by_id(job(spark, FOLDER)) for job in (queries.exact_copies, queries.quality_verdicts))
    for key, text in texts.items():
        group = groups[text.translate(LOWER)]
        row = copies[key]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), key == max(group))
        assert row.text_sha256 == _sha(text.translate(LOWER))
        words, lines = _words(text), [line for line in text.split("\n") if _words(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        row, failed = quality[key], len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_language_model_learns_from_four_fifths(spark, texts):
    tokens = {key: [*_words(text.translate(LOWER)), "\n"] for key, text in texts.items()}
    counts = collections.Counter(t for key, part in tokens.items() if _fold(key, 5) != 1 for t in part)
    total = sum(counts.values())
    for key, row in _by_id(queries.corpus_scores(spark, FOLDER)).items():
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[key])
        known = sum(t in counts for t in tokens[key])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (_fold(key, 5) == 1, len(tokens[key]), known, total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_encoded_pieces(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path("piece_bpe_32k.model"))
    for key, row in _by_id(queries.encoded_pieces(spark, FOLDER)).items():
        ids = model.encode(texts[key])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), _sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == _sha(model.decode(ids))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_packs_what_its_stages_keep(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept.count(), stage(spark, kept, data_dir).persist()
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert kept.select(lower).distinct().count() == kept.count()
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.join(kept, packed.doc_id.eqNullSafe(kept.doc_id), "left_anti").isEmpty()
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert not sizes.isEmpty() and sizes.where("n != end OR n > 4096").isEmpty()

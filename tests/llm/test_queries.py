"""The corpus queries and the pipeline over whole tables with nulls and repeats, against plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.test_quality import plain_statistics
from vitalake.llm import queries
from vitalake.llm.byte_pairs import default_tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def rows_by_id(found, *columns):
    """The query's rows per key, after a check of its columns."""
    assert found.dtypes[: len(columns)] == [tuple(column.split()) for column in columns]
    rows = defaultdict(list)
    for row in found.collect():
        rows[row[0]].append(row)
    return rows


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_base_scores(spark, folder, documents):
    found = rows_by_id(
        queries.class_ngram_scores(spark, folder), "doc_id bigint", "held_out boolean", "n_tokens bigint", "n_known bigint", "train_tokens bigint", "base_score double", "score double"
    )
    held_out = {d.doc_id: zlib.crc32(str(d.doc_id).encode()) % 10 == 0 for d in documents}
    tokens = [(d.doc_id, [*WORD.findall(lower(d.text)), None]) for d in documents]
    counts = Counter(token for i, words in tokens if not held_out[i] for token in words)
    total, different = counts.total(), len(counts)
    for i, words in tokens:
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words)
        row = min(found[i], key=lambda r: abs(r.base_score - base))
        assert (row.held_out, row.train_tokens) == (held_out[i], total) and row.score < 0
        assert row.base_score == pytest.approx(base) and (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))


def test_token_files_and_packed_sequences(spark, folder, documents):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids = sorted((d.doc_id, np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4")) for d in documents) if len({d.doc_id for d in documents}) == len(documents) else []
    assert ids
    start = 0
    written = rows_by_id(queries.bit_plane_token_ids(spark, folder), "doc_id bigint", "start bigint", "n_tokens bigint", "ids_crc32 bigint")
    for i, tokens in ids:
        assert [tuple(r) for r in written[i]] == [(i, start, len(tokens), zlib.crc32(tokens.tobytes()))]
        start += len(tokens)
    packed = rows_by_id(
        queries.packed_sequences(spark, folder),
        *("doc_id bigint", "piece int", "start bigint", "length bigint", "ids_crc32 bigint", "sequence_id bigint", "offset bigint"),
    )
    sequences = defaultdict(list)
    for i, tokens in ids:
        end = 0
        for piece, row in enumerate(sorted(packed[i], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (piece, end)
            end += row.length
            assert zlib.crc32(tokens[row.start : end].tobytes()) == row.ids_crc32
            sequences[row.sequence_id].append((row.offset, row.length))
        assert end == len(tokens) and len(packed[i]) == -(-end // 1024)
    for places in sequences.values():
        assert sum(length for _, length in places) <= 1024
        assert [offset for offset, _ in sorted(places)] == np.cumsum([0, *[length for _, length in sorted(places)]])[:-1].tolist()


def test_mix_meets_its_targets(spark, folder, documents):
    found = rows_by_id(queries.source_mixture(spark, folder), "doc_id bigint", "size bigint", "source_size bigint", "target double", "taken bigint")
    sizes, taken, longest = Counter(), Counter(), Counter()
    for d in documents:
        size = len(WORD.findall(d.text or ""))
        sizes[d.source] += size
        longest[d.source] = max(longest[d.source], size)
        taken[d.source] += found[d.doc_id][0].taken
        assert found[d.doc_id][0].size == size and found[d.doc_id][0].taken in (0, size, 2 * size)
    left, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}, 1.5 * sizes.total()
    targets = {}
    while over := [s for s in left if total * left[s] / sum(left.values()) > 2 * sizes[s]]:
        for s in over:
            targets[s] = 2.0 * sizes[s]
            total -= targets[s]
            del left[s]
    targets |= {s: total * weight / sum(left.values()) for s, weight in left.items()}
    for d in documents:
        assert found[d.doc_id][0].target == pytest.approx(targets[d.source]) and found[d.doc_id][0].source_size == sizes[d.source]
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def test_fingerprints_and_components(spark, folder, documents):
    found = rows_by_id(queries.simhash_components(spark, folder), "doc_id bigint", "fingerprint string", "component_id bigint")
    bits = {}
    for d in documents:
        words = WORD.findall(lower(d.text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits[d.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[d.doc_id][0].fingerprint == f"{bits[d.doc_id]:016x}"
    root = {i: i for i in bits}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(bits)
    values = np.array([bits[i] for i in ids], np.uint64)
    for a, i in enumerate(ids):
        for b in np.flatnonzero(np.bitwise_count(values[a + 1 :] ^ values[a]) <= 3):
            one, other = sorted((top(i), top(ids[a + 1 + b])))
            root[other] = one
    assert {i: found[i][0].component_id for i in ids} == {i: top(i) for i in ids}


def test_statistics_verdicts_and_scores(spark, folder, documents):
    judged = rows_by_id(
        queries.quality_rule_verdicts(spark, folder),
        *("doc_id bigint", "n_words bigint", "word_chars bigint", "n_symbols bigint", "n_dup_lines bigint", "n_repeat_words bigint", "base_failed boolean", "kept boolean"),
    )
    scored = rows_by_id(queries.quality_scores(spark, folder), "doc_id bigint", "held_out boolean", "score double", "predicted int")
    for d in documents:
        row, statistics = judged[d.doc_id][0], plain_statistics(d.text)
        assert tuple(row)[1:6] == statistics
        assert row.base_failed == (statistics[0] < 50 or 100 * statistics[4] > 50 * statistics[0]) and not (row.base_failed and row.kept)
        assert scored[d.doc_id][0].predicted == (scored[d.doc_id][0].score >= 0.7)


def test_pages_urls_and_vectors(spark, folder):
    pages = {p.page_id: p for p in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    texts = rows_by_id(queries.page_main_text(spark, folder), "page_id bigint", "url string", "text string", "n_chars bigint")
    verdicts = rows_by_id(queries.url_verdicts(spark, folder), "page_id bigint", "host string", "path string", "rule string", "verdict string")
    assert texts.keys() == verdicts.keys() == pages.keys()
    for i, page in pages.items():
        article = re.search("<article>(.*?)</article>", page.html or "", re.DOTALL)
        assert texts[i][0].n_chars == len(texts[i][0].text) and bool(texts[i][0].text) == bool(article)
        found = re.match(r".*?://([^/?#]*)([^?#]*)", page.url or "", re.DOTALL)
        assert (verdicts[i][0].host, verdicts[i][0].path) == ((lower(found[1]), found[2]) if found else ("", ""))
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and None not in r.embedding}
    vectors = {i: v for i, v in vectors.items() if np.isfinite(v).all() and v.any()}
    near = rows_by_id(queries.nearest_embeddings(spark, folder), "query_id bigint", "rank int", "vec_id bigint", "score double")
    for i in (i for i in vectors if i % 20 == 0):
        best = sorted((-float(v @ vectors[i]), j) for j, v in vectors.items() if j != i)[:20]
        assert [r.score for r in sorted(near[i], key=lambda r: r.rank)] == pytest.approx([-score for score, _ in best])


def test_new_queries_cover_every_document(spark, folder, documents):
    ids = {d.doc_id for d in documents}
    drawn = rows_by_id(queries.benchmark_like_documents(spark, folder), "doc_id bigint", "n_features bigint", "weight bigint", "score bigint", "rank bigint")
    languages = rows_by_id(queries.language_predictions(spark, folder), "doc_id bigint", "held_out boolean", "lang_pred string", "score double")
    assert drawn.keys() == languages.keys() == ids
    known = [(d.lang, languages[d.doc_id][0].lang_pred) for d in documents if d.lang and d.text and languages[d.doc_id][0].held_out]
    assert np.mean([a == b for a, b in known]) > 0.95
    audit = queries.filter_interactions(spark, folder)
    assert audit.dtypes[:3] == [("part", "string"), ("filter_order", "string"), ("step", "int")] and {kind for _, kind in audit.dtypes[3:]} == {"bigint"}
    assert audit.count() == 600 * len({d.source or "" for d in documents})


def test_the_pipeline_leaves_only_its_result(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns[:7] == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0

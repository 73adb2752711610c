"""Token ids: encoding, planes on disk and packing, against the tokenizer itself and exact round trips."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitalake.llm import byte_pairs
from vitalake.llm.byte_pairs import ByteLevelEncoder, default_tokenizer_file
from vitalake.llm.packing import pack_lengths, pack_pieces, token_pieces
from vitalake.llm.token_planes import pack_block, read_token_planes, unpack_block, write_token_planes

END = 2
TEXTS = [None, "", " ", "One word.", "a  b\n c\t", "naïve 日本 👍 isn't", "<|endoftext|>", "word " * 5000, "One word."]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_own(plain):
    rng = random.Random(1)
    parts = ["a", "Bc", "é", "1²", "'s", "'", ".", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "日", "👍", "\r\n", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    found = ByteLevelEncoder(default_tokenizer_file()).encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain(text) for text in texts]


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_planes_return_every_id_in_order(spark, scratch_dir, plain, planes):
    block = np.array([0, 1, 65_535, 2**32 - 1, 7], "<u4")
    assert unpack_block(pack_block(block, planes), len(block), planes).tolist() == block.tolist()
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string").repartition(4)
    write_token_planes(docs, f"{scratch_dir}/{planes}", default_tokenizer_file(), END, planes=planes)
    rows = read_token_planes(spark, f"{scratch_dir}/{planes}").orderBy("doc_id").collect()
    start = 0
    for row, (i, text) in zip(rows, enumerate(TEXTS), strict=True):
        ids = [*plain(text), END]
        assert (row.doc_id, row.start, row.n_tokens) == (i * 3, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_an_empty_table_of_texts(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_planes(docs, f"{scratch_dir}/none", default_tokenizer_file(), END)
    assert read_token_planes(spark, f"{scratch_dir}/none").count() == 0
    assert pack_pieces(token_pieces(docs, default_tokenizer_file(), END, 16), 16).count() == 0


def test_packed_pieces_cover_every_document_without_gaps(spark, plain):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(1, "")], "doc_id long, text string")
    rows = pack_pieces(token_pieces(docs, default_tokenizer_file(), END, 64), 64).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain(text), END], "<u4")
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i})
        assert [p[1] for p in pieces] == [0, *np.cumsum([p[2] for p in pieces])[:-1].tolist()]
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 64 for p in pieces[1:])
        assert all(p[3] == zlib.crc32(ids[p[1] : p[1] + p[2]].tobytes()) for p in pieces)
    for sequence in {r.sequence_id for r in rows}:
        placed = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in placed] == [0, *np.cumsum([p[1] for p in placed])[:-1].tolist()]
        assert sum(p[1] for p in placed) <= 64


def test_local_search_empties_a_bin_that_best_fit_leaves():
    # Longest first and best fit need three bins of 12; two hold everything.
    lengths = [6, 5, 5, 4, 2, 2]
    bins = pack_lengths(lengths, 12)
    fills = np.bincount(bins, weights=lengths)
    assert fills.max() <= 12 and (fills > 0).sum() == 2
    rng = np.random.default_rng(4)
    many = sorted(rng.integers(1, 1025, 5000).tolist(), reverse=True)
    fills = np.bincount(pack_lengths(many, 1024), weights=many)
    assert fills.max() <= 1024 and (fills > 0).sum() <= 1.01 * sum(many) / 1024 + 1


def test_local_search_reaches_past_many_equal_bins():
    lengths = [400] * 33_333 + [300] * 66_667
    fills = np.bincount(pack_lengths(lengths, 1024), weights=lengths)
    assert fills.max() <= 1024 and (fills > 0).sum() <= 33_340


def test_many_half_empty_bins_that_nothing_fits_end_soon():
    began = time.monotonic()
    bins = pack_lengths([600] * 100_000, 1024)
    assert len(set(bins.tolist())) == 100_000
    assert time.monotonic() - began < 60


def test_a_full_memory_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED", 40)
    found = ByteLevelEncoder(default_tokenizer_file())
    encoded, ids = [], found._ids
    monkeypatch.setattr(found, "_ids", lambda texts: encoded.extend(texts) or ids(texts))
    for i in range(20):  # made-up texts: four words are new in each
        text = f"Start common words stay a{i} b{i} c{i} d{i}"
        assert found.encode(pa.array([text])) == [ids([text])[0].tobytes()]
    assert sum(text.split().count("common") for text in encoded) == 1


def test_a_word_is_encoded_once_whatever_mark_follows_it(monkeypatch, plain):
    found = ByteLevelEncoder(default_tokenizer_file())
    encoded, ids = [], found._ids
    monkeypatch.setattr(found, "_ids", lambda texts: encoded.extend(texts) or ids(texts))
    text = "A stone, a stone. A stone; (a stone) stone!\nThe stone:\n\nOne stone's\n\n\nend.\n\tIt isn't é,\nno?"
    for texts in (pa.array([text]), pa.array([text, text[2:]], pa.large_string())):
        assert [np.frombuffer(each, "<u4").tolist() for each in found.encode(texts)] == [plain(t) for t in texts.to_pylist()]
    # Once after a space, and once at the start of a text.
    assert sum(part.count("stone") for part in encoded) == 2


def test_long_runs_do_not_fill_the_memory(monkeypatch, plain):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_BYTES", 10_000)
    found = ByteLevelEncoder(default_tokenizer_file())
    for i in range(30):  # made-up text without spaces
        text = f"{i}" + "日本語" * 300
        assert np.frombuffer(found.encode(pa.array([text]))[0], "<u4").tolist() == plain(text)
        assert found._runs.nbytes < 20_000


def test_ids_stay_right_while_much_is_forgotten(monkeypatch, plain):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED", 6)
    found, rng = ByteLevelEncoder(default_tokenizer_file()), random.Random(2)
    for _ in range(300):
        texts = [" ".join(rng.choices(["ab", "c,", "d.\nE", "f.\n\nG", "h\n\n\ni", "'s", "é.", "-", "7%"], k=rng.randint(0, 5))) for _ in range(4)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found.encode(pa.array(texts))] == [plain(text) for text in texts]

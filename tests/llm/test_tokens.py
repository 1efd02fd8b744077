"""Token operators against the tokenizers library."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coinlens.llm import bpe_automaton, packing, token_counts, token_files
from coinlens.session import scratch_path
from llm_texts import TEXTS


@pytest.fixture(scope="module")
def ids(tokenizer_dir):
    def encode(name):
        library = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        return {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}

    return encode


def test_counts_match_the_library_for_whole_and_chunked_texts(docs, no_docs, ids, tokenizer_dir):
    want = {i: len(x) for i, x in ids("word_bpe_49k.json").items()}
    for chunk in (token_counts.CHUNK, 100):
        rows = token_counts.count_tokens(docs, f"{tokenizer_dir}/word_bpe_49k.json", chunk).collect()
        assert len(rows) == len(TEXTS) + 1
        assert all(r["n_tokens"] == want[r["doc_id"]] and r["n_bytes"] == len((TEXTS[r["doc_id"]] or "").encode()) for r in rows)
    assert token_counts.count_tokens(no_docs, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0


def test_automaton_gives_the_librarys_ids_and_the_text_back(docs, ids, tokenizer_dir):
    want = ids("byte_bpe_50k.json")
    for r in bpe_automaton.round_trip(docs, f"{tokenizer_dir}/byte_bpe_50k.json").collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == want[r["doc_id"]]
        assert r["decoded"].decode() == (TEXTS[r["doc_id"]] or "")


def test_coder_round_trip_from_any_checkpoint():
    ids = np.minimum(np.random.default_rng(1).geometric(0.01, 600_000), 5000).astype(np.uint32)
    coder = token_files.Coder(token_files.frequency_table(np.bincount(ids)))
    block = coder.encode(ids)
    assert len(block) < 0.3 * ids.nbytes
    assert (coder.decode(block) == ids).all()
    step = token_files.LANES * token_files.CHECK_STEPS
    assert (coder.decode(block, 1, 2) == ids[step : 2 * step]).all()
    assert len(coder.decode(coder.encode(ids[:0]))) == 0
    damaged = bytearray(block)
    damaged[-5] ^= 1
    with pytest.raises(ValueError):
        coder.decode(bytes(damaged))


def test_token_files_keep_document_order(spark, docs, no_docs, ids, tokenizer_dir):
    want, path = ids("word_bpe_49k.json"), scratch_path(spark, "test-tokens")
    table = token_files.write_token_files(docs, f"{tokenizer_dir}/word_bpe_49k.json", path)
    starts = {r["block"]: r["first"] for r in token_files.block_starts(spark, path).collect()}
    rows = sorted(token_files.read_token_files(spark, path, table).collect(), key=lambda r: starts[r["block"]] + r["inner"])
    assert [r["doc_id"] for r in rows] == sorted([0, *range(len(TEXTS))])
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == [*want[r["doc_id"]], 1] for r in rows)
    nameless, path = docs.selectExpr("if(doc_id > 1, doc_id, null) AS doc_id", "text"), scratch_path(spark, "test-null-ids")
    table = token_files.write_token_files(nameless, f"{tokenizer_dir}/word_bpe_49k.json", path)
    read = token_files.read_token_files(spark, path, table).join(token_files.block_starts(spark, path), "block").selectExpr("doc_id", "first + inner AS start")
    assert [r["doc_id"] for r in sorted(read.collect(), key=lambda r: r["start"])] == [None, None, None, *range(2, len(TEXTS))]
    empty = scratch_path(spark, "test-no-tokens")
    assert token_files.read_token_files(spark, empty, token_files.write_token_files(no_docs, f"{tokenizer_dir}/word_bpe_49k.json", empty)).count() == 0


def test_packing_covers_every_token_without_gaps(docs, no_docs, ids, tokenizer_dir):
    want, path = ids("byte_bpe_50k.json"), f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        own = np.array([*want[r["doc_id"]], 2], "<u4")[r["start"] : r["start"] + r["length"]]
        assert len(own) == r["length"] and own.tobytes() == r["ids"]
    assert max(ends.values()) <= 64
    assert sum(ends.values()) == sum(len(x) + 1 for x in want.values()) + len(want[0]) + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_packed_sequences_can_be_read_and_match_their_checksums(spark, docs, ids, tokenizer_dir, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = ids("byte_bpe_50k.json")
    pieces = corpus_pipeline.packed(spark, docs, str(tmp_path)).collect()
    read = {}
    for r in sorted(pieces, key=lambda r: r["start"]):
        assert crc32(r["ids"]) == r["ids_crc32"]
        if r["doc_id"]:  # document 0 is there twice
            read[r["doc_id"]] = read.get(r["doc_id"], []) + np.frombuffer(r["ids"], "<u4").tolist()
    assert read == {i: [*x, 2] for i, x in want.items() if i}
    checked = packing.run_pack_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["piece"], r["ids_crc32"]) for r in checked) == sorted((r["doc_id"], r["piece"], crc32(r["ids"])) for r in pieces)


def test_best_fit_plan_fills_sequences():
    slots = packing.plan_slots({6: 3, 4: 3, 5: 4, 1: 2}, 10)
    assert 1 + max(first + (last - rank) // each - 1 for _, rank, last, first, each, _ in slots) == 6

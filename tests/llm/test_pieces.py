"""The piece encoder against the SentencePiece library, on made-up texts."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotherm.llm.pieces import PieceModel, decode_pieces, document_pieces, encode_texts

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", " " * 15, " " * 16, " " * 17, " " * 33 + "a", " " * 50 + "é", "=" * 1000, "a" * 5000, "▁▁▁ab", "\x00a", "a\r\n\tb",
       "<s></s><unk><0x0A>", "日本語 ゼ梦", "\U0001F600﻿\U0010FFFF", "é", "the " * 30_000, "thequickbrownfox" * 2000]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_FILE)


def test_texts_give_the_library_s_pieces_and_come_back(model, library):
    rng = random.Random(5)
    pools = ["ab ", "▁ a", "the his ing ", "=-", "0123 abc", "\n\t x", "éüñ日本語ゼ梦 ", "\U0001F600\x00 a", "<s>/unk0xA"]
    pieces = list(model.normal)
    texts = ODD + ["".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(1, 50))) for _ in range(4000)]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))) for _ in range(4000)]
    found = model.encode(pa.array(texts, pa.string()), end=True)
    expected = library.encode([text or "" for text in texts], add_eos=True)
    assert found.to_pylist() == expected
    assert model.decode(found) == [library.decode(ids) for ids in expected]


def test_begin_and_end_surround_every_text(model, library):
    texts = ["", "a b", None, "c"]
    assert model.encode(pa.array(texts), begin=True, end=True).to_pylist() == [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts]


def test_broken_bytes_become_one_replacement_each(model, library):
    lists = [[model.first_byte + b for b in data] for data in (b"\xe6\x97", b"\xff\x41\xc3\xa9", b"\xf0\x9f\x98", b"\xed\xa0\x80")]
    assert model.decode(pa.array(lists, pa.list_(pa.int32()))) == [library.decode(ids) for ids in lists]


def test_other_kinds_of_model_are_refused(tmp_path):
    with pytest.raises(Exception):
        PieceModel(str(tmp_path / "missing.model"))


def test_columns_keep_their_rows_and_replace_their_own_names(spark, library):
    docs = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(ODD)] + [(1, "", "mine")], "doc_id long, text string, IDS string")
    rows = decode_pieces(encode_texts(docs.repartition(3), MODEL_FILE), MODEL_FILE).collect()
    assert sorted((r["doc_id"], r["ids"]) for r in rows) == sorted([(i, library.encode(t or "")) for i, t in enumerate(ODD)] + [(1, [])])
    assert all(r["decoded"] == (r["text"] or "").replace("▁", " ") for r in rows)
    assert encode_texts(docs.where("false"), MODEL_FILE).collect() == []


def test_the_job_digests_pieces_and_decoded_text(spark, library, tmp_path):
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_pieces(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids = [library.encode("two words", add_eos=True), [library.eos_id()]]
    digest = [spark.range(1).select(F.sha2(F.lit(" ".join(map(str, i))), 256)).first()[0] for i in ids]
    assert [(r["n_tokens"], r["ids_sha256"]) for r in found] == list(zip(map(len, ids), digest))
    assert found[1]["decoded_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

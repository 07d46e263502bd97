"""Token files compared with the tokenizers library itself."""

import os
import zlib

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from starloom.llm import token_files

SCHEMA = "doc_id long, text string, ids string"
TEXTS = [
    "Plain words, and more words.", "a  b   c", "a \n b\n\n c\n\nd \n", " x", "  x  ", "\t a\t\tb", "it's 'll  ve O'Neil'ss", "\x1c x \x1d!\x1c", "nul\0 here",
    "<|endoftext|> is text", "Größe naïve été ½1 x²3 ét", "今天天气 很好 🎉🎉", "", None, "word " * 30_000, "w" * 5_000, "1234 5,678.90 (x)!?",
]


@pytest.fixture(scope="module")
def tokenizer():
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    return library


def write(spark, tmp_path, rows, **options) -> str:
    path = f"{tmp_path}/ids"
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), path, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", **options)
    return path


def test_stored_ids_and_index_equal_the_library(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE", 50)
    path = write(spark, tmp_path, [(i * 7 % 17, t, "extra") for i, t in enumerate(TEXTS)])
    want = {i * 7 % 17: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, path).collect()} == want
    start = 0
    for row in token_files.token_index(spark, path).orderBy("doc_id").collect():
        ids = want[row["doc_id"]]
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_and_missing_ids_have_places_of_their_own(spark, tmp_path):
    path = write(spark, tmp_path, [(5, "one", ""), (5, "two words", ""), (5, "two words", ""), (None, "none", ""), (None, None, "")] * 5)
    index = token_files.token_index(spark, path).orderBy("start").collect()
    assert len(index) == 25 and [r["start"] for r in index] == [0, *np.cumsum([r["n_tokens"] for r in index])[:-1]]
    assert [r["doc_id"] for r in index] == [None] * 10 + [5] * 15


def test_empty_table(spark, tmp_path):
    assert token_files.token_index(spark, write(spark, tmp_path, [])).count() == 0


def test_lookups_filter_by_stripe(spark, tmp_path):
    path = write(spark, tmp_path, [(i, f"{i} " * 2_000, "") for i in range(2_000)], stripe=1 << 16)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".orc")]
    assert max(orc.ORCFile(f).nstripes for f in files) > 1
    found = token_files.read_token_files(spark, path).where("doc_id = 1234")
    assert "EqualTo(doc_id,1234)" in found._jdf.queryExecution().toString() and found.count() == 1


def test_only_byte_level_tokenizers_are_cut_at_spaces():
    plain = {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}}
    assert token_files.breaks_at_spaces(plain)
    assert not token_files.breaks_at_spaces(plain | {"normalizer": {"type": "Lowercase"}})
    assert not token_files.breaks_at_spaces({"pre_tokenizer": {"type": "Whitespace"}})

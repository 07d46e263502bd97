"""Documents as token ids in ORC files, in ascending order of their id.

ORC stores the ids as run-length encoded integers.  Stripes are read in parallel; their
row indexes and Bloom filters on ``doc_id`` let a lookup skip all others.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.llm.common import read_table, saved
from starloom.session import work_folder

#: Most pieces of text whose ids a task remembers, and the characters that are cut into pieces at once.
PIECES, SLICE = 1 << 20, 1 << 20
#: White space as tokenizers know it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Byte-level tokenizers always start a new token at a space before other text.
_BREAK = re.compile(f"(?= [^{_SPACE}])")
_WIDE_SPACE = re.compile(f" [{_SPACE}]|\\0")


def _byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - printable))}


def breaks_at_spaces(tokenizer: dict) -> bool:
    """Whether a tokenizer (its JSON file) gives the same ids when texts are cut at :data:`_BREAK`."""
    split = tokenizer.get("pre_tokenizer") or {}
    plain = not tokenizer.get("normalizer") and all(t["special"] for t in tokenizer.get("added_tokens", []))
    return plain and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)


def _pieces(text: str) -> Iterator[list[str]]:
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + SLICE) if len(text) > start + SLICE else None
        part = text[start : cut.start() if cut else len(text)]
        yield _BREAK.split(part) if _WIDE_SPACE.search(part) else part.replace(" ", "\0 ").split("\0")
        start += len(part)


def _encoder(tokenizer: str, end: int):
    """A task function from batches of ``doc_id`` and ``text`` to ``doc_id`` and ``ids``."""
    by_piece = breaks_at_spaces(json.loads(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library, known = Tokenizer.from_str(tokenizer), {}
        library.encode_special_tokens = True  # their names in a text are ordinary text

        model, letters, packed = library.model, _byte_letters(), lambda ids: array("I", ids).tobytes()
        space = chr(letters[ord(" ")])

        def learn(pieces: set[str]) -> None:
            """Remember the ids of pieces.  Words go straight to the model, which saves the search for token limits."""
            others = []
            for piece in pieces:
                if by_piece and piece[1:].isalpha() and piece[0] == " ":
                    word = piece[1:] if piece.isascii() else piece[1:].encode().decode("latin-1").translate(letters)
                    known[piece] = packed([t.id for t in model.tokenize(space + word)])
                else:
                    others.append(piece)
            known.update(zip(others, (packed(e.ids) for e in library.encode_batch_fast(others, add_special_tokens=False)), strict=True))

        def ids(pieces: list[str]) -> bytes:
            new = set(pieces).difference(known)
            if len(known) + 3 * len(new) > PIECES:
                known.clear()
                new = set(pieces)
            if by_piece:  # punctuation after a letter starts a token, so that words need only be learnt without it
                ends = {p: len(w) for p in new if (w := p.rstrip(punctuation)) != p and w[-1:].isalpha()}
                learn((new.difference(ends) | {p[:n] for p, n in ends.items()} | {p[n:] for p, n in ends.items()}).difference(known))
                known.update({p: known[p[:n]] + known[p[n:]] for p, n in ends.items()})
            else:
                learn(new)
            return b"".join(map(known.__getitem__, pieces))

        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            texts = (text or "" for text in batch.column("text").to_pylist())
            found = [b"".join(map(ids, _pieces(text) if by_piece else [[text]])) + last for text in texts]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 2, stripe: int = 64 << 20) -> None:
    """Write ``doc_id`` and ``ids`` of every document below ``path``, ids ending with ``end``.

    ``tokenizer`` is the path of a JSON file of the tokenizers library, read by the driver.
    NULL texts count as empty.  Rows that repeat an id all stay, and NULL ids come first.
    Other columns are ignored; an empty table gives files without rows.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    ranges = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    rows = ranges.mapInArrow(_encoder(Path(tokenizer).read_text(encoding="utf-8"), end), schema)
    options = {
        "orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.stripe.size": str(stripe),
        "orc.rows.between.memory.checks": "100",  # documents are long rows, so a stripe fills up soon
    }
    rows.sortWithinPartitions("doc_id", F.xxhash64("ids")).write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents.  A filter on ``doc_id`` reads only stripes that may hold it."""
    return spark.read.orc(path)


@F.arrow_udf(LongType())
def _checksum(ids: pa.Array) -> pa.Array:
    values, ends = np.asarray(ids.values, "<i4"), np.asarray(ids.offsets)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document starts among all ids, how many it has, and their checksum.

    ``start`` follows the order of the files and, for rows that repeat an id, of their rows.
    """
    rows = read_token_files(spark, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _checksum("ids").alias("ids_crc32"),
        F.xxhash64("ids").alias("tie"), F.col("_metadata.file_path").alias("file"),
    )
    rows = saved(spark, rows, "token-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("held"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.sum("held").over(before(Window.orderBy("first", "last", "file"))).alias("earlier"))
    within = F.sum("n_tokens").over(before(Window.partitionBy("file").orderBy("doc_id", "tie")))
    start = F.coalesce("earlier", F.lit(0)) + F.coalesce("within", F.lit(0))
    return rows.withColumn("within", within).join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as token files, and their index read back from these."""
    path = work_folder(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return token_index(spark, path)

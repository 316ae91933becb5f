"""Token ids: encoding whole texts and storing them as Parquet list columns."""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raqim.llm.common import slices

TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a worker process remembers.
REMEMBERED_WORDS = 700_000
# Byte-level tokenizers write each byte as a character: most as the one of that
# number, and these, which don't print, as the ones from U+0121 on.
BYTE_LETTERS = {byte: 0x121 + i for i, byte in enumerate([*range(0x7F, 0xA1), 0xAD])}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's definition, sent once to each executor."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit bytes.

    With a tokenizer that drops white space, a text's ids are those of its
    space-separated words in order.  Most words repeat, and the ids of the first
    REMEMBERED_WORDS are kept.  New words of plain letters go straight to the
    tokenizer's model, if that gives what the whole tokenizer does.  Both are
    tried out first, and any other tokenizer encodes whole texts.  A null text
    has no ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model

    def whole(texts: list[str]) -> list[bytes]:
        return [_packed(found.ids) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def letters(word: str) -> bytes:
        plain = word.lower()
        if not plain.isascii():
            plain = plain.encode().decode("latin-1").translate(BYTE_LETTERS)
        return _packed([token.id for token in model.tokenize(plain)])

    text = "Some Words, été\nÀ côté façade weiß"
    if b"".join(whole(text.split())) != whole([text])[0]:
        return lambda texts: whole([text or "" for text in texts])
    direct = all(letters(word) == whole([word])[0] for word in text.replace(",", "").split())
    marks = dict(zip(".,", whole([".", ","]), strict=True))
    known: dict[str, bytes] = {}

    def learn(words: list[str]) -> None:
        others = []
        for word in words:
            stem, mark = (word[:-1], marks[word[-1]]) if word[-1:] in marks else (word, b"")
            if direct and stem.isalpha() and max(stem) <= "ÿ":
                known[word] = letters(stem) + mark
            else:
                others.append(word)
        known.update(zip(others, whole(others), strict=True))

    def encode(texts: list[str | None]) -> list[bytes]:
        parts = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*parts) - known.keys())
        learn(new)
        found = [b"".join(map(known.__getitem__, words)) for words in parts]
        if len(known) > REMEMBERED_WORDS:
            for word in new:
                del known[word]
        return found

    return encode


def write_token_ids(
    documents: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 1,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Write the ids of every text of ``documents`` (``doc_id``, ``text``) to
    the new folder ``path``, in ascending ``doc_id`` order, each document
    followed by ``end_id``.

    The files hold one row per document: ``block`` (number of the file in
    ``doc_id`` order), ``block_start`` (ids before the document in its block),
    ``doc_id``, ``n_tokens`` and the list column ``token_ids``.  Ids are
    dictionary-encoded.  Row groups and pages have bounded sizes and page
    indexes, so a reader that wants only counts, or only some documents, skips
    the pages of all other ids.

    A null text counts as empty and a null ``doc_id`` sorts first; repeated
    rows are all written.  Other columns are ignored.
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [found + end for found in text_encoder(shared.value)(batch.column(1).to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)),
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), block, np.int32)), pa.array(before + ends - sizes), batch.column(0), pa.array(sizes), lists],
                ["block", "block_start", "doc_id", "n_tokens", "token_ids"],
            )
            before += int(ends[-1])

    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "block int, block_start long, doc_id long, n_tokens long, token_ids array<int>")
        .write.option("parquet.enable.dictionary", "true")
        .option("parquet.dictionary.page.size", str(1 << 20))
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .option("compression", "snappy")
        .parquet(path)
    )


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``block`` and ``offset``, the ids in all blocks before it.  Reads only
    the count columns; there is one row per file."""
    blocks = spark.read.parquet(path).groupBy("block").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a folder that ``write_token_ids`` made: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``,
    the last two taken from the stored ids themselves."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ends = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["block", "block_start", "doc_id", "n_tokens", "ids_crc32"],
            )

    rows = (
        spark.read.parquet(path)
        .select("block", "block_start", "doc_id", "token_ids")
        .mapInArrow(digest, "block int, block_start long, doc_id long, n_tokens long, ids_crc32 long")
    )
    return rows.join(document_starts(spark, path), "block").select(
        "doc_id", (F.col("offset") + F.col("block_start")).alias("start"), "n_tokens", "ids_crc32"
    )

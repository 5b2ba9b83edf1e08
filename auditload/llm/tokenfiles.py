"""Storing token ids compactly: blocks of ids cut into byte or bit planes, each plane compressed.

The first bytes of all ids of a block lie together, then their second bytes
and so on; planes compress far better than whole ids, and the high ones
almost vanish.  Planes are kept in Parquet files, so any store Spark
writes to will do and a failed task leaves nothing behind.  Each row holds
whole documents with the index of its blocks, and can be read alone.
"""

from __future__ import annotations

import contextlib
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditload.llm.automaton import Cache
from auditload.llm.tables import read_table
from auditload.llm.wordscan import scan
from auditload.session import new_run_folder

END_ID = 1
BLOCK_IDS = 1 << 14
ROW_IDS = 1 << 19
# Bytes of text whose words are looked up together.
GROUP_BYTES = 1 << 22
# Words given to the tokenizer at once.
LEARN_WORDS = 2000
# Entries of the caches, which may hold twice as many for a while; about 160 bytes each.
WORD_ENTRIES = 500_000
PIECE_ENTRIES = 100_000
# Texts handed to a Python worker at once.
BATCH_TEXTS = 2000
FILE_SCHEMA = (
    "part int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " blocks array<struct<n_ids: int, planes: array<int>>>, payload binary"
)
# Words of characters that no neighbour changes in Unicode normalisation, without the mark set between words.
PLAIN = regex.compile(r"[\x21-\x5f\x61-\x7e\xa1-\u012f\u0131-\u024f]+")
MARK = "`"
# The pieces of a lower-cased word that are encoded each for itself.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Encodes texts with a lower-casing word-level tokenizer that drops white space, each different word only once.

    Words never influence each other, so a text's ids are its words' ids.
    New plain words are cut here and only their new pieces go to the
    tokenizer, many at a time; the ids that end a piece tell them apart.  Any
    other word goes through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        given = json.loads(definition)
        vocabulary = given["model"]["vocab"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        bytewise = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        given |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, bytewise]}}
        self.whole, self.by_piece = Tokenizer.from_str(definition), Tokenizer.from_str(json.dumps(given))
        for tokenizer in (self.whole, self.by_piece):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.words = Cache(lambda word: self._ids(self.whole, word.decode()).tobytes(), WORD_ENTRIES)
        self.pieces = Cache(lambda piece: self._ids(self.by_piece, piece).tobytes(), PIECE_ENTRIES)

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    @staticmethod
    def _cut(ids: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = ids.tobytes()
        return [data[a:b] for a, b in zip((4 * begins).tolist(), (4 * ends).tolist(), strict=True)]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """Ids of words whose pieces can be encoded apart from each other."""
        found = PIECES.findall("".join([f"{w} {MARK} " for w in words]).lower())
        known = self.pieces.find(found)
        new = list({piece for piece, ids in zip(found, known, strict=True) if ids is None})
        if new:
            ids = self._ids(self.by_piece, " ".join(new))
            ends = np.flatnonzero(self.ends[ids]) + 1
            coded = dict(zip(new, self._cut(ids, np.append(0, ends)[:-1], ends), strict=True))
            known = [coded[piece] if ids is None else ids for piece, ids in zip(found, known, strict=True)]
            self.pieces.learn(coded.items())
        ids = np.frombuffer(b"".join(known), "<u4")
        marks = np.flatnonzero(ids == np.frombuffer(self.pieces[MARK], "<u4"))
        return self._cut(ids, np.append(0, marks + 1)[:-1], marks)

    def _encode_new(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words not seen yet, many encoded together."""
        ids_of = {}
        for at in range(0, len(words), LEARN_WORDS):
            part = words[at: at + LEARN_WORDS]
            texts = b" ".join(part).decode().split(" ")
            is_plain = [PLAIN.fullmatch(text) is not None and "<|" not in text for text in texts]
            ids_of.update(zip(compress(part, is_plain), self._encode_plain(list(compress(texts, is_plain))), strict=True))
            is_other = [not p for p in is_plain]
            coded = self.whole.encode_batch_fast(list(compress(texts, is_other)), add_special_tokens=False)
            ids_of.update(zip(compress(part, is_other), [np.array(c.ids, "<u4").tobytes() for c in coded], strict=True))
        return ids_of

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; each different word of a group of texts is looked up once."""
        for group in scan(texts, group_bytes=GROUP_BYTES):
            words, which = group.distinct()
            known = self.words.find(words)
            new = self._encode_new([word for word, ids in zip(words, known, strict=True) if ids is None])
            if new:
                known = [new[word] if ids is None else ids for word, ids in zip(words, known, strict=True)]
                self.words.learn(new.items())
            lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
            begins = np.cumsum(lengths) - lengths
            n = lengths[which]
            ends = np.append(0, np.cumsum(n))
            places = np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], n)
            data = np.frombuffer(b"".join(known), "<u4")[places].tobytes()
            for a, b in pairwise((4 * ends[group.texts]).tolist()):
                yield data[a:b]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary; its library starts no threads, as every core has a task already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def pack_block(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of a block of 32-bit ids: four byte planes, or 32 bit planes."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little").T, axis=1) if bits else planes.T
    return [zstandard.compress(p.tobytes(), 3) for p in planes]


def unpack_block(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block, from its planes."""
    rows = np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n_ids].T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _file_rows(definition: str, bits: bool):
    def row(part: int, first: int, docs: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        blocks = [ids[at: at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS)]
        packed = [pack_block(b, bits) for b in blocks]
        index = [{"n_ids": len(b), "planes": [len(p) for p in planes]} for b, planes in zip(blocks, packed, strict=True)]
        return pa.record_batch({
            "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()), "n_ids": pa.array([len(ids)], pa.int64()),
            "doc_ids": pa.array([docs], pa.list_(pa.int64())), "lengths": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
            "blocks": pa.array([index], pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.int32()))]))),
            "payload": pa.array([b"".join(p for planes in packed for p in planes)], pa.binary()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(definition), np.array([END_ID], "<u4").tobytes()
        part, first, size, docs, texts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                docs.append(doc)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= ROW_IDS:
                    yield row(part, first, docs, texts)
                    first, size, docs, texts = first + size, 0, [], []
        if docs:
            yield row(part, first, docs, texts)
    return run


@contextlib.contextmanager
def small_batches(spark: SparkSession):
    """Within the block, Python workers get ``BATCH_TEXTS`` rows at a time, which both sides must hold in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_TEXTS))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, bits: bool = False) -> None:
    """Encode every text, end it with id 1 and store all ids in ascending order of document id.

    ``vocabulary`` is a tokenizer's JSON file.  NULL texts count as empty and
    rows that repeat an id are stored one after another.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(_file_rows(definition, bits), FILE_SCHEMA).write.option("compression", "none").parquet(path)


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row, at, ids = batch.slice(i, 1).to_pylist()[0], 0, []
            for block in row["blocks"]:
                planes = []
                for size in block["planes"]:
                    planes.append(row["payload"][at: at + size])
                    at += size
                ids.append(unpack_block(planes, block["n_ids"]))
            data = memoryview(np.concatenate(ids).tobytes())
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.record_batch({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["base"] + row["first"] + starts, pa.int64()),
                "n_tokens": pa.array(row["lengths"], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(data[4 * a: 4 * b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of stored files: doc_id, start (ids before it), n_tokens with the end id, and the ids' CRC-32."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per written partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(parts), "part").mapInArrow(
        _read_rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` written as token files with the word vocabulary in TOKENIZER_DIR, and read back."""
    path = new_run_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_files(spark, path)

"""Byte-pair encoding by walking the automaton that the merges define.

The automaton accepts exactly the token sequences that merging produces.  It
starts with the single bytes, any of which may follow any other.  Each merge
of a pair is one gadget: the pair's second arc disappears behind the first
token, and a new token's arc appears wherever the first one's was.  The state
behind a new token begins as a copy of the state behind its second half.
The automaton is not stored as a whole: an arc is looked up through the
gadgets that made it and then kept.  Encoding a word tries long arcs first and
steps back from dead ends; only one path spells the word.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm.tables import read_table

# The split before encoding, and places where a text can be cut without changing it: a space between two solid characters.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = re.compile(r"(?<=\S) (?=\S)")
# Entries a cache may hold before it drops the unused ones; it may have twice as many for a while.
CACHE_ENTRIES = 200_000
# Longer arguments are not kept, so entries bound a cache's bytes also for texts without spaces.
LONGEST_KEPT = 100
# Documents whose ids are held in memory together.
ROWS_AT_ONCE = 500


def _letters_of_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class Cache(dict):
    """Results of a function by argument; when full, those not asked for since it was last full are dropped."""

    def __init__(self, function, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.function, self.entries, self.older = function, entries, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= self.entries:
                self.learn(())
            self[key] = value
        return value

    def learn(self, results) -> None:
        """Add pairs of argument and result."""
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self.update([(key, value) for key, value in results if len(key) <= LONGEST_KEPT])

    def find(self, keys: list) -> list:
        """Results kept for arguments, None for the others."""
        found = list(map(self.get, keys))
        if self.older:
            for i in [i for i, value in enumerate(found) if value is None]:
                value = self.older.get(keys[i])
                if value is not None:
                    self[keys[i]] = found[i] = value
        return found


class MergeAutomaton:
    """Encoder and decoder for one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        given = json.loads(definition)
        byte_of = _letters_of_bytes()
        vocabulary = given["model"]["vocab"]
        self.labels = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.tokens = {label: i for i, label in self.labels.items()}
        self.longest = max(map(len, self.tokens))
        self.halves: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(given["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[first], vocabulary[second]), vocabulary[first + second]
            self.removed.setdefault(pair, rank)
            if token not in self.born:
                self.born[token], self.halves[token] = rank, pair
        special = {t["content"]: t["id"] for t in given.get("added_tokens", ())}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        self.labels |= {i: text.encode() for text, i in special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.arcs = Cache(self._arc, 500_000)
        self.pieces = Cache(self._walk)
        self.stretches = Cache(lambda text: b"".join([self.pieces[p] for p in PIECES.findall(text)]))

    def _arc(self, pair: tuple[int, int]) -> bool:
        """Whether the second token's arc leaves the state behind the first, after all merges."""
        first, second = pair
        before = len(self.removed)
        while True:
            if self.removed.get((first, second), before) < before:
                return False
            made, next_made = self.born.get(first, -1), self.born.get(second, -1)
            if made < 0 and next_made < 0:
                return True
            if next_made >= made:
                second, before = self.halves[second][0], next_made + 1
            else:
                first, before = self.halves[first][1], made

    def _match(self, word: bytes, at: int, most: int) -> int | None:
        """The longest token of at most ``most`` bytes at a position."""
        for end in range(min(len(word), at + most), at, -1):
            token = self.tokens.get(word[at:end])
            if token is not None:
                return token
        return None

    def _walk(self, piece: str) -> bytes:
        """The one accepted path that spells the piece, trying long arcs first and stepping back from dead ends."""
        word, path, at, dead = piece.encode(), [], 0, set()
        token = self._match(word, 0, self.longest)
        while at < len(word):
            while token is not None:
                end = at + len(self.labels[token])
                if end not in dead and (not path or self.arcs[path[-1], token]):
                    break
                token = self._match(word, at, end - at - 1)
            if token is None:
                dead.add(at)
                token = path.pop()
                size = len(self.labels[token])
                at -= size
                token = self._match(word, at, size - 1)
            else:
                path.append(token)
                at = end
                token = self._match(word, at, self.longest)
        return array("I", path).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special tokens in the text count as themselves."""
        if self.marks and self.marks.search(text):
            return b"".join([self.special.get(part) or self.encode(part) for part in self.marks.split(text) if part])
        first, *rest = CUT.split(text)
        return self.stretches[first] + b"".join([self.stretches[" " + part] for part in rest])

    def decode(self, ids: bytes) -> str:
        """The text that the arcs' labels spell."""
        return b"".join([self.labels[i] for i in array("I", ids)]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def automaton(definition: str) -> MergeAutomaton:
    """One automaton per Python worker and vocabulary."""
    return MergeAutomaton(definition)


def _encode_rows(definition: str, keep_ids: bool):
    def encode(docs: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        model = automaton(definition)
        coded = [model.encode(text.as_py() or "") for text in texts]
        columns = {
            "doc_id": docs, "n_tokens": pa.array([len(ids) // 4 for ids in coded], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in coded], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(model.decode(ids).encode()).hexdigest() for ids in coded], pa.string()),
        }
        return pa.record_batch(columns | ({"ids": pa.array(coded, pa.binary())} if keep_ids else {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield encode(part.column("doc_id"), part.column("text"))
    return run


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, and digests of the ids and of the decoded text.

    ``vocabulary`` is the path of a byte-level tokenizer's JSON file, read
    once here and sent along with the tasks.  NULL texts count as empty;
    every input row gives one row.  With ``keep_ids`` a binary column ``ids``
    follows, the ids as little-endian unsigned 32-bit integers.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + (", ids binary" if keep_ids else "")
    return rows.mapInArrow(_encode_rows(definition, keep_ids), schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the folder's ``documents`` encoded with the byte-level vocabulary in TOKENIZER_DIR."""
    return encode_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

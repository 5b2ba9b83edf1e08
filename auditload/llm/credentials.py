"""Credentials left in texts: known shapes, and strings too random for their surroundings.

Three patterns find assigned secrets, access key ids and long hexadecimal
runs.  Other strings are judged by compression: next to a word such as "key"
or "auth", a string of letters and digits is reported if it adds almost as
many compressed bytes as it has, although the compressor already knows the
text around it and the corpus's common identifiers.
"""

from __future__ import annotations

import collections
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm.tables import read_table, stored

# Known shapes in order of report, each with the group that is measured and its least length.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
NOVEL = "novel"

# Strings worth judging, and words close before them that make them sensitive.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
SENSITIVE = re.compile(r"(?:key|secret|token|passw|passphrase|pwd|credential|auth|bearer|private|signature|session|cookie)[^\n]{0,24}\Z", re.I | re.A)
SENSITIVE_REACH = 40
SURROUNDINGS = 100
LEVEL = 19
# Compressed bytes that a string must add per byte of its own.
LEAST_NOVELTY = 0.75

# The compressor's dictionary: common words and parts of identifiers.
IDENTIFIER_PART = re.compile(rb"[A-Za-z][a-z]{3,}")
DICTIONARY_BYTES = 64 << 10
COUNTED_AT_ONCE = 200_000

_SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int, novelty: double>>"


def common_identifiers(docs: DataFrame) -> bytes:
    """The most frequent words and identifier parts of all texts, up to the dictionary's size, most frequent last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = collections.Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": list(map(bytes.decode, seen)), "n": list(seen.values())})

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                seen.update(IDENTIFIER_PART.findall(text.as_py()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield counted()
                    seen.clear()
        yield counted()

    parts = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "part string, n long").where(F.length("part") <= 64)
    parts = stored(parts.groupBy("part").agg(F.sum("n").alias("n")), "identifiers")
    total = parts.agg(F.sum("n")).first()[0] or 0
    # At most this many parts can each hold one in this many occurrences.
    frequent = parts.where(F.col("n") * (DICTIONARY_BYTES // 5) >= total).collect()
    joined = b" ".join(r["part"].encode() for r in sorted(frequent, key=lambda r: (r["n"], r["part"])))
    return joined[-DICTIONARY_BYTES:]


class Novelty:
    """How much a string adds to what the compressor knows."""

    def __init__(self, identifiers: bytes):
        options = {"write_content_size": False, "write_checksum": False}
        if len(identifiers) >= 8:
            known = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            options["dict_data"] = known
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, **options)

    def of(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that text[start:end] adds to the text around it, per byte of its own."""
        before, after = text[max(0, start - SURROUNDINGS): start], text[end: end + SURROUNDINGS]
        whole, without = (len(self.compressor.compress(t.encode())) for t in (before + text[start:end] + after, before + after))
        return (whole - without) / (end - start)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the known shapes as (start, end, kind), by start, then in the shapes' order."""
    found = [(m.start(), place, m.end(), kind)
             for place, (kind, (shape, group, least)) in enumerate(SHAPES.items())
             for m in shape.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def novel_spans(text: str, known: list[tuple[int, int, str]], novelty: Novelty) -> Iterator[tuple[int, int, float]]:
    """Sensitive strings outside the known spans that mix letters with digits and hardly compress."""
    for m in CANDIDATE.finditer(text):
        start, end, string = m.start(), m.end(), m[0]
        if string.isalpha() or not re.search("[0-9]", string) or not re.search("[A-Za-z]", string):
            continue
        if not SENSITIVE.search(text[max(0, start - SENSITIVE_REACH): start]) or any(a < end and start < b for a, b, _ in known):
            continue
        added = novelty.of(text, start, end)
        if added >= LEAST_NOVELTY:
            yield start, end, added


def find_credentials(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) the places that look like credentials: (doc_id, spans).

    A span has its kind (assign, access, hex or novel), start and end in code
    points (end exclusive), and for novel ones the compressed bytes added per
    byte.  Spans are ordered by start, then kind.  Every row gives one row;
    null and empty texts have no spans, and a row without an id is searched
    like any other.  The dictionary is learned from all the given texts; other
    columns don't matter.
    """
    identifiers = common_identifiers(docs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(identifiers)
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = known_spans(text)
                spans = [{"kind": kind, "start": a, "end": b, "novelty": None} for a, b, kind in known]
                spans += [{"kind": NOVEL, "start": a, "end": b, "novelty": added} for a, b, added in novel_spans(text, known, novelty)]
                out.append(sorted(spans, key=lambda span: span["start"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, _ARROW_SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, _SPANS)


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the credentials in every document of the folder."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return find_credentials(read_table(spark, folder, "documents")).select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in SHAPES],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != NOVEL)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), of_kind(NOVEL).alias("n_novel"))

"""Credential search on texts made up for the tests; no credential here is real."""

from __future__ import annotations

import base64
import random
import re

import pytest

from auditload.llm import credentials

SHAPES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def plain(text):
    found = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, shape, group, least) in enumerate(SHAPES)
             for m in re.finditer(shape, text or "") if len(m[group]) >= least]
    return [span for _, _, span in sorted(found)]


@pytest.fixture(scope="module")
def texts():
    """Pieces of assignments, keys and hexadecimal runs glued together at random, around their least lengths."""
    rng = random.Random(2)
    pieces = ["password", "PASSWD", "Secret", "token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "\n", "AKIA", "ABCD0123", "deadbeef", "0123abc",
              "é", "😀", "wörd", "x.y-z/", "F00"]
    out = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(600)]
    return dict(enumerate([*out, None, "", " ", "token=" + "a1" * 50_000, "token=password: abcdefghijklmn", "AKIAAKIA" * 3, out[5], out[5]]))


def test_known_shapes_match_a_plain_scan(spark, texts):
    rows = [(i, t, "x", None) for i, t in texts.items()] + [(None, "secret: aaaabbbbccccdddd", "x", "y")]
    got = credentials.find_credentials(spark.createDataFrame(rows, "doc_id bigint, text string, spans string, part string")).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "novel"]
        assert spans == plain(texts[r.doc_id] if r.doc_id is not None else "secret: aaaabbbbccccdddd")


def test_random_strings_in_sensitive_places_are_found(spark):
    """The strings are random bytes; the identifiers are made of the corpus's own words."""
    rng = random.Random(4)
    words = "connection manager request builder default session factory handler response storage client version config loader stream".split()

    def sentence():
        return " ".join(rng.choices(words, k=30))

    rows, secret = [], {}
    for i in range(120):
        value = base64.b64encode(rng.randbytes(24)).decode() if i % 2 else "_".join(rng.choices(words, k=3)) + "_1"
        before = 'aws_access_key_id_value -> "' if i % 3 else 'the colour was "'
        head = sentence() + "\n" + before
        rows.append((i, head + value + '" ' + sentence()))
        secret[i] = (len(head), len(head) + len(value)) if i % 2 and i % 3 else None
    got = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "novel"] for r in
           credentials.find_credentials(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    wanted = [i for i, span in secret.items() if span]
    assert sum(secret[i] in got[i] or any(a >= secret[i][0] and b <= secret[i][1] for a, b in got[i]) for i in wanted) >= 0.9 * len(wanted)
    assert sum(bool(got[i]) for i, span in secret.items() if not span) <= 2


def test_no_documents(spark):
    assert credentials.find_credentials(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

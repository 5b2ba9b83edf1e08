"""Corpus operators against plain versions of themselves, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditload.llm import automaton, conversations, fingerprints, mixing, quality, repeats, sharding, similarity, tokenfiles, toxicity
from auditload.llm.tables import stored
from auditload.session import new_run_folder

SCHEMA = "doc_id bigint, text string, source string, kept string, row string"


@pytest.fixture(scope="module")
def texts():
    """Texts with near copies, repeats, odd white space, very long and empty ones."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)] + ["the", "of", "and", "Ünïcode", "x,"]
    base = [" ".join(rng.choices(words, k=rng.choice([0, 1, 3, 25, 80, 200]))) for _ in range(60)]
    for n in range(40):
        copy = base[n % 6 + 3].split()
        if copy:
            copy[rng.randrange(len(copy))] = f"new{n}"
        base.append("\n".join(copy))
    base += [None, "", " \t\n", "a\x0bb\x1cc\xa0d", "say " * 300, base[5], base[5].upper(), base[7] + " " + base[7], " ".join(words * 40)]
    return dict(enumerate(base))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", None) for i, t in texts.items()], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_groups_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k: k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if all(lowest[lowest[i]] == lowest[i] for i in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs, 4, 85).collect()}
    assert got == {i: (len(s), lowest[i]) for i, s in sets.items()}


def test_repeated_windows_match_a_scan(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        w = split(text)
        keep = [True] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k: k + 20])
            if window in seen:
                keep[k: k + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(x for x, k in zip(w, keep, strict=True) if k)
        expected[i] = (len(w), len(w) - sum(keep), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.without_repeats(docs).collect()}
    assert got == expected


@pytest.mark.parametrize("frequent", [0, 3])
def test_frequent_minimisers_change_no_result(docs, frequent, monkeypatch):
    plain = sorted(repeats.without_repeats(docs).collect())
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    assert sorted(repeats.without_repeats(docs).collect()) == plain


def test_windows_are_counted_where_their_strings_arrive(spark, capsys):
    packed = spark.createDataFrame([], "minimiser bigint, packed string, doc_id bigint, start int")
    repeats.first_windows(packed, 20).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_words_of_whole_copies_do_not_travel(spark, monkeypatch):
    text = " ".join(f"w{n}" for n in range(100))
    copies = spark.createDataFrame([(i, text) for i in range(5)], "doc_id bigint, text string")
    strings, first_windows = [], repeats.first_windows
    monkeypatch.setattr(repeats, "first_windows", lambda packed, window: strings.append(packed.count()) or first_windows(packed, window))
    assert sorted((r.doc_id, r.n_removed) for r in repeats.without_repeats(copies).collect()) == [(0, 0)] + [(i, 100) for i in range(1, 5)]
    assert strings == [0]


def test_ranges_of_many_documents_take_little_memory():
    """5,000 documents: 40 compared windows of which all but one are first of their kind, and a copied run."""
    stretch = pa.struct([("start", pa.int32()), ("windows", pa.int32())])
    columns = {"copies": [(100, 5)], "runs": [(0, 40)], "firsts": [(k, 1) for k in range(40) if k != 10]}
    batch = pa.record_batch({"doc_id": pa.array(range(5000), pa.int64())} | {
        name: pa.array([[{"start": a, "windows": n} for a, n in places]] * 5000, pa.list_(stretch)) for name, places in columns.items()})
    tracemalloc.start()
    found = list(repeats._repeated_ranges(20)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    rows = [r for part in found for r in part.to_pylist()]
    assert rows == [{"doc_id": i, "ranges": [{"from": 10, "to": 30}, {"from": 100, "to": 124}]} for i in range(5000)]


def test_similar_groups_keep_no_shingles_with_the_sketches(docs, monkeypatch):
    kept = {}
    monkeypatch.setattr(similarity, "stored", lambda df, purpose: kept.update({purpose: df.dtypes}) or stored(df, purpose))
    similarity.similar_groups(docs)
    assert {kind for _, kind in kept["sketches"]} == {"bigint"}


def test_quality_counts_match_a_scan(docs, texts):
    got = {r.row.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in texts.items():
        w, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        seen, inside = collections.Counter(tuple(w[k: k + 5]) for k in range(len(w) - 4)), set()
        for k in range(len(w) - 4):
            if seen[tuple(w[k: k + 5])] > 1:
                inside |= set(range(k, k + 5))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))


def test_encoders_match_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte, word = (os.path.join(folder, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    library = Tokenizer.from_file(byte)
    got = {r.doc_id: r for r in automaton.encode_documents(docs, byte).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()

    library, at = Tokenizer.from_file(word), 0
    path = new_run_folder(spark, "test_tokens")
    tokenfiles.write_token_files(docs, word, path, bits=True)
    for r in sorted(tokenfiles.read_token_files(spark, path).collect()):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_shards_hold_everything_within_the_limit(docs, texts):
    rows = sharding.shard_documents(docs, 3000).collect()
    assert sorted(r.row.doc_id for r in rows) == sorted(texts)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        size = sum(len((r.row.text or "").encode()) for r in own)
        assert size == own[0].shard_bytes and (size <= 3000 or len({r.row.doc_id for r in own}) == 1)


def test_mixing_reaches_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small", None, None) for i in range(20_000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"big": 1, "small": 1})
    counts = collections.Counter(r.source for r in mixed.select("source").collect())
    assert all(abs(n - 10_000) < 6 * math.sqrt(50_000) for n in counts.values())
    assert mixed.columns == ["doc_id", "text", "source", "kept", "row"]


def test_rows_without_an_id_or_with_one_in_common_are_mixed_and_sharded_like_others(spark):
    """Half of the rows have no id, the other half share one; all texts are equal."""
    rows = [(None if i % 2 else 7, "x" * 250, "s", None, None) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"s": 1}, passes=0.5).groupBy("doc_id").count().collect()
    assert len(mixed) == 2 and all(abs(r["count"] - 1000) < 6 * math.sqrt(1000) for r in mixed)
    shards = sharding.shard_documents(docs, 50_000).groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("shard_bytes").alias("size")).collect()
    assert sum(r.n for r in shards) == 4000 and all(r.size == 250 * r.n <= 50_000 for r in shards)


def test_a_column_named_like_the_keys_comes_back_unchanged(spark):
    rows = [(1, "one text", 8, 777), (2, "another text", 12, 778), (2, "a third", 7, 779)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, key bigint")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == sorted(rows)


def test_only_the_longest_log_of_a_conversation_is_rendered(spark):
    """The turns are made up."""
    turns = [(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "<|im_end|>"), (3, 0, "user", "Hi"),
             (3, 1, "assistant", "<|im_end|>"), (4, 0, None, None), (None, 0, "user", "lost"), (4, 0, None, None)]
    got = {r.conv_id: r for r in conversations.render_conversations(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(got) == {2, 4} and got[2].n_logged == 2
    assert got[2].chat == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n< |im_end| ><|im_end|>\n"


def test_fingerprints_of_edited_texts(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    for k, i in enumerate(order):
        text, after = texts[i] or "", texts[order[(k + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, following = (set(x.split()) for x in (rows[i].fingerprint, rows[i].edited_fingerprint, rows[order[(k + 1) % len(order)]].fingerprint))
        for near, other in ((rows[i].near_edited, changed), (rows[i].near_next, following)):
            assert near == pytest.approx(len(own & other) / len(own | other) if own | other else 1.0)


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_similar_documents_match_all_comparisons(docs, percent):
    signed = {r.doc_id: set(r.signatures) for r in fingerprints.add_signatures(docs.select("doc_id", "text"), "text", "signatures").collect()}
    expected = {
        (a, b): len(signed[a] & signed[b]) / len(signed[a] | signed[b]) for a in signed if a % 3 == 0 for b in signed
        if signed[a] and 100 * len(signed[a] & signed[b]) >= percent * len(signed[a] | signed[b])
    }
    got = fingerprints.similar_documents(docs.where("doc_id % 3 = 0"), docs, percent).collect()
    assert len(got) == len(expected) and {(r.query_id, r.doc_id): r.likeness for r in got} == pytest.approx(expected)


def test_a_poor_vocabulary_counts_at_any_length(spark):
    rich = " ".join(f"w{n % 900}" for n in range(9000))
    poor = [" ".join(f"w{n * n % k}" for n in range(size)) for k, size in ((5, 40), (60, 9000))]
    docs = spark.createDataFrame(list(enumerate([rich, *poor])), "doc_id bigint, text string")
    votes = {r.row.doc_id: r.vocabulary for r in quality.judge_quality(docs).collect()}
    assert votes == {0: None, 1: 0, 2: 0}


def test_next_documents_across_stretches_of_ids(spark):
    """Dense, scattered, negative and very large ids."""
    ids = [*range(3000), -5, 10_000, 50_001, 2**62, 2**62 + 1]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    order = sorted(ids, reverse=True)
    expected = {i: str(after) for i, after in zip(order, order[1:] + order[:1], strict=True)}
    got = fingerprints.with_next(docs, ["text"]).collect()
    assert len(got) == len(ids) and {r.doc_id: r.next_text for r in got} == expected
    (only,) = fingerprints.with_next(docs.where("doc_id = 7"), ["text"]).collect()
    assert only.next_text == "7"


def test_long_words_are_encoded_but_not_kept():
    """A text without spaces is one word; it must not stay in memory as a cache's key."""
    cache = automaton.Cache(len)
    assert cache["x" * 10_000] == 10_000 and cache["short"] == 5 and list(cache) == ["short"]


def test_negated_and_reported_insults_count_less(spark):
    words = toxicity.kinds_of_words({})
    plain, aimed, negated, reported = (
        toxicity.evidence(t, words) for t in ("an idiot spoke", "you idiot", "he is not an idiot", "she said idiot"))
    assert aimed > plain > reported > 0 and plain > negated > 0
    docs = spark.createDataFrame([(1, None), (2, "You idiot")], "doc_id bigint, text string")
    scores = toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int")).collect()
    assert [r.predicted for r in sorted(scores)] == [0, 1]


def test_clauses_weigh_what_the_rules_of_the_grammar_say():
    """Random clauses, made up for the test, against the rules stated one by one."""
    words = toxicity.kinds_of_words({"zork": 2.5})
    rng = random.Random(11)
    some = ["idiot", "zork", "kill", "hurt", "will", "you", "dich", "them", "such", "not", "said", "garden"]
    for _ in range(3000):
        clause = rng.choices(some, k=rng.randrange(1, 9))
        total, parts = 0.0, set()
        for i, word in enumerate(clause):
            before = set(clause[:i])
            weight = {"idiot": toxicity.DEFAULT_WEIGHT, "zork": 2.5, "kill": 1.0, "hurt": 1.0}.get(word, 0.0)
            if word in ("idiot", "zork") and "such" in before:
                weight *= 1.5
            part = {"kill": "act", "hurt": "act", "will": "intention", "you": "person", "dich": "person"}.get(word)
            if part and (parts or word != "you"):
                parts.add(part)
                if len(parts) == 3:
                    weight, parts = toxicity.WHOLE_THREAT, set()
            if word in ("idiot", "zork", "kill", "hurt") and before & {"you", "dich", "them"}:
                weight *= 1.3
            total += weight * (0.25 if "not" in before else 1) * (0.4 if "said" in before else 1)
        assert toxicity.evidence(" ".join(clause), words) == pytest.approx(total)


def test_threats_are_patterns_of_several_words(spark):
    """The sentences are made up for the test."""
    texts = ["I will kill you", "Ich werde dich töten!", "Je vais te tuer.", "te voy a matar", "you should kill the process",
             "He said: kill the lights", "we will beat them", "Frost will kill the roses", "", "You will not hurt yourself"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int")).collect()
    assert [r.doc_id for r in sorted(scores) if r.predicted] == [0, 1, 2, 3]


def test_toxic_words_are_learned_from_different_texts_only(spark):
    """The texts are made up: one toxic text copied often, and a marked word in many different toxic ones."""
    rng = random.Random(3)
    plain = [" ".join(rng.choices([f"p{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(300)], k=30)) for _ in range(240)]
    copied = "several quiet words about gardens and rivers that nobody would mind reading twice"
    rows = [(i, t + " zork", 1) if i % 8 == 0 else (i, t, 0) for i, t in enumerate(plain)]
    rows += [(1000 + i, f"{copied} n{i}", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    _, weights = toxicity.learn_weights(docs.drop("toxic"), docs.drop("text"))
    assert weights["zork"] > 3 and "gardens" not in weights


@pytest.mark.parametrize("run", [
    similarity.similar_groups, repeats.without_repeats, quality.judge_quality, sharding.shard_documents,
    mixing.mix_sources, fingerprints.fingerprint_documents,
])
def test_empty_tables_give_no_rows(docs, run):
    assert run(docs.limit(0)).collect() == []


def test_empty_tables_can_be_encoded_and_scored(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert automaton.encode_documents(none, os.path.join(folder, "byte_bpe_50k.json")).collect() == []
    path = new_run_folder(spark, "test_tokens")
    tokenfiles.write_token_files(none, os.path.join(folder, "word_bpe_49k.json"), path)
    assert tokenfiles.read_token_files(spark, path).collect() == []
    assert toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id bigint, toxic int")).collect() == []


def test_pipeline_stores_the_ids_of_every_document(spark, docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = stored(corpus_pipeline.encode(spark, docs, ""), "test_encoding").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: library.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}


def test_repeated_and_missing_ids_are_deduplicated_like_others(spark):
    """Rows made up for the test: id 1 three times, id 2 with two texts, and two equal texts without an id."""
    passage, other, third = (" ".join(f"{c}{n}" for n in range(30)) for c in "abc")
    rows = [(1, f"{passage} {passage} end")] * 3 + [(2, other), (2, "short text")] + [(None, third)] * 2 + [(None, f"new {other} " + " ".join(f"z{n}" for n in range(25)))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint").coalesce(1)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    got = collections.Counter((r.doc_id, r.text) for r in cut.collect())
    left = "new " + " ".join(f"z{n}" for n in range(25))
    assert got == {(1, f"{passage} end"): 1, (2, other): 1, (2, "short text"): 1, (None, third): 1, (None, left): 1}
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert collections.Counter((r.doc_id, r.text) for r in one.collect()) == collections.Counter(set(rows))
    signed = fingerprints.fingerprint_documents(docs).collect()
    assert collections.Counter(r.doc_id for r in signed) == {1: 1, 2: 2, None: 3}

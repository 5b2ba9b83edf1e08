"""Scoring toxic language with a small weighted grammar instead of single words.

Each sentence part is read by a transducer composed of simple ones: for
insults, threats, whom the words are aimed at, negation and reported speech.
A threat is a pattern of three parts, in any order: a violent act, an
intention and the person addressed; the act alone counts little.  A "you"
ahead of the others is who acts, not who is threatened.  Insults
count more behind a word of degree and when aimed at someone.  All count less
when negated or reported.  How much each insulting word weighs is learned
from labelled documents, as are words the list lacks.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm import wordscan
from auditload.llm.similarity import shingle_sets
from auditload.llm.tables import if_small, read_table, stored

# Words by their part in the grammar, for English, German, French and Spanish.
INSULTS = """idiot moron scum trash loser clown stupid pathetic worthless disgusting dumb fool imbecile jerk creep vermin
 bastard asshole bitch dumbass retard pig dummkopf arschloch trottel abschaum widerlich connard crétin abruti ordure
 salaud imbécile estúpido idiota basura gilipollas cabrón asqueroso escoria""".split()
THREATS = "kill hurt murder beat destroy burn stab shoot strangle töten umbringen tuer frapper matar golpear".split()
INTENTS = "will ll going gonna want should must werde werden sollte vais va veux voy vamos quiero".split()
DEGREES = "such total complete absolute utter piece bunch so solch völliger stück espèce tellement tan pedazo".split()
ADDRESSED = "you your yourself du ihr tu vous tú usted ustedes".split()
OBJECTS = "dich dir euch toi te ti".split()
OTHERS = "he she they him her them sie ihn ihnen il elle ils lui leur él ella ellos".split()
NEGATIONS = "not never no isn aren wasn weren don doesn nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called calling wrote claimed quoted sagte nannte schrieb dit disait appelé dijo llamó escribió".split()
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")

# Labelled documents the words' weights are learned from, chosen by the hash of their id.
TRAINING_DOCUMENTS = 20_000
# A word outside the list is learned when at least this many labelled documents have it and this share of them is toxic.
LEARNED_DOCUMENTS, LEARNED_SHARE = 5, 0.8
# Each text is sketched by so many smallest hashes of its five-word sequences; near copies share at least one.
SKETCH_HASHES = 4
DEFAULT_WEIGHT = 4.0
THRESHOLD = 0.7

# What makes a threat whole, and how much more its last part then counts than a violent word alone.
THREAT_PARTS = {"threat": 1, "intent": 2, "addressed": 4, "object": 4}
WHOLE_THREAT = 4.0
KINDS = ("insult", "degree", *THREAT_PARTS, "other", "negation", "report")

Transducer = dict[tuple[int, str], tuple[int, float]]


def follower(marks: tuple[str, ...], hits: tuple[str, ...], factor: float) -> Transducer:
    """A transducer that multiplies the weight of ``hits`` by a factor once a word of a kind in ``marks`` has been read."""
    return {
        (state, kind): (1 if kind in marks else state, factor if state and kind in hits else 1.0)
        for state in (0, 1) for kind in KINDS
    }


def threats() -> Transducer:
    """A transducer whose state is the set of threat parts read; the part that completes a threat counts for it."""
    arcs = {}
    for state in range(7):
        for kind in KINDS:
            acting = kind == "addressed" and not state
            heard = state if acting else state | THREAT_PARTS.get(kind, 0)
            alone = 0.0 if kind in ("intent", "addressed", "object") else 1.0
            arcs[state, kind] = (0, WHOLE_THREAT) if heard == 7 else (heard, alone)
    return arcs


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Both transducers reading the same words: pairs of states, factors multiplied."""
    states = 1 + max(state for state, _ in second)
    return {
        (a * states + b, kind): (to_a * states + to_b, x * y)
        for (a, kind), (to_a, x) in first.items() for (b, other), (to_b, y) in second.items() if kind == other
    }


GRAMMAR = functools.reduce(compose, [
    threats(),
    follower(("degree",), ("insult",), 1.5),
    follower(("addressed", "object", "other"), ("insult", "threat"), 1.3),
    follower(("negation",), ("insult", *THREAT_PARTS), 0.25),
    follower(("report",), ("insult", *THREAT_PARTS), 0.4),
])


def kinds_of_words(weights: dict[str, float]) -> dict[str, tuple[str, float]]:
    """Each word of the grammar with its kind and weight; words with learned weights count as insults."""
    listed = {w: ("insult", DEFAULT_WEIGHT) for w in INSULTS} | {w: ("threat", 1.0) for w in THREATS}
    others = {w: (kind, weight) for kind, weight, words in (
        ("intent", 1.0, INTENTS), ("addressed", 1.0, ADDRESSED), ("object", 1.0, OBJECTS), ("other", 0.0, OTHERS),
        ("degree", 0.0, DEGREES), ("negation", 0.0, NEGATIONS), ("report", 0.0, REPORTS),
    ) for w in words}
    return listed | {w: ("insult", weight) for w, weight in weights.items() if w not in others} | others


def evidence(text: str, words: dict[str, tuple[str, float]]) -> float:
    """Weight of the strongest clause plus a tenth of the others'."""
    found = []
    for clause in CLAUSE.split(text.lower()):
        state, total = 0, 0.0
        for word in WORD.findall(clause):
            if word in words:
                kind, weight = words[word]
                state, factor = GRAMMAR[state, kind]
                total += weight * factor
        if total:
            found.append(total)
    return max(found, default=0.0) * 0.9 + 0.1 * sum(found)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each text's five-word sequences, one row each; texts without words have none."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, ends, shingles in shingle_sets(batch.column("text"), 5):
            begins = np.append(0, ends[:-1])
            full = np.flatnonzero(ends > begins)
            for k in range(SKETCH_HASHES if len(full) else 0):
                least = np.minimum.reduceat(wordscan.mix(shingles + np.uint64(k + 1)), begins[full])
                yield pa.record_batch({
                    "doc_id": pa.array(ids[first + full], pa.int64()), "k": np.full(len(full), k, np.int32), "least": least.view(np.int64),
                })


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Ids of the documents that share no sketch hash with a document of a smaller id.

    A text copied a thousand times would otherwise make all its words look like signs of its label.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(_sketches, "doc_id bigint, k int, least bigint"), "label_sketches")
    firsts = sketches.groupBy("k", "least").agg(F.min("doc_id").alias("first"))
    return (
        sketches.join(if_small(firsts, 20), ["k", "least"])
        .groupBy("doc_id").agg(F.min(F.col("first") == F.col("doc_id")).alias("own")).where("own").select("doc_id")
    )


def learn_weights(docs: DataFrame, labels: DataFrame) -> tuple[float, dict[str, float]]:
    """The log odds of a document being toxic, and by how much words raise them.

    Counts in how many toxic and other labelled documents each word occurs,
    near copies left out.  As far as the documents are few, listed insults keep
    their default weight and other words raise nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").alias("toxic"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS), "toxic_labels")
    different = without_near_copies(docs.join(if_small(chosen, 16), "doc_id"))
    chosen = stored(chosen.join(different, "doc_id"), "different_labels")
    toxic, total = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    prior = math.log((toxic + 1) / (total - toxic + 9))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = (
        docs.join(if_small(chosen, 16), "doc_id").select("toxic", F.explode(words).alias("word")).where("word <> ''")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .where(F.col("word").isin(INSULTS) | ((F.col("n") >= LEARNED_DOCUMENTS) & (F.col("toxic") >= LEARNED_SHARE * F.col("n"))))
    )

    def weight(word: str, toxic: int, n: int) -> float:
        """Log odds the word adds, two imagined documents included that are as toxic as its default weight says."""
        share = 1 / (1 + math.exp(-(prior + (DEFAULT_WEIGHT if word in INSULTS else 0.0))))
        return max(0.0, math.log((toxic + 2 * share) / (n - toxic + 2 * (1 - share))) - prior)

    return prior, {r["word"]: weight(*r) for r in counts.collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is toxic: doc_id, score, predicted (1 from 0.7 on).

    Only the words of the text are read.  Texts that are NULL or empty, or hold
    nothing of the grammar, get the score of a document without any evidence.
    Without labels the listed words keep their default weight.
    """
    prior, weights = learn_weights(docs, labels)
    words = kinds_of_words(weights)
    strong = frozenset(w for w, (kind, weight) in words.items() if weight and kind in ("insult", "threat"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                heard = 0.0 if strong.isdisjoint(WORD.findall(text.lower())) else evidence(text, words)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, prior + heard)))))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                "predicted": pa.array([int(s >= THRESHOLD) for s in scores], pa.int32()),
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double, predicted int")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the folder's ``documents``; a third of the ids, held out by checksum, never serve to learn from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scores = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")

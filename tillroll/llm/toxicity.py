"""Score documents for toxicity by weak supervision.

Many simple voters, word lists and patterns, each hint at toxic documents. A
generative label model finds out from all documents how accurate each voter
is and which ones only repeat each other. Its posterior labels then train a
linear classifier over words and stems, which also learns those on no list.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words
from tillroll.llm.label_model import LabelModel, fit_label_model
from tillroll.llm.quality import held_out
from tillroll.session import reliable_checkpoint

# Labelled documents that word lists and the classifier are fitted to, at most.
TRAINING_DOCUMENTS = 20_000
TOXIC = 0.3

# Words of abuse by theme, one voter each: English, German, Spanish and French.
LEXICONS = {
    "stupidity": "stupid idiot idiots moron morons imbecile dumb dumbass retard fool dummkopf trottel vollidiot idiota estúpido estúpida imbécil tonto crétin débile abruti",
    "contempt": "pathetic worthless loser losers useless clown clowns nobody versager wertlos erbärmlich nichtsnutz perdedor inútil patético payaso minable nul bouffon",
    "disgust": "disgusting trash garbage scum filth vermin vile abschaum widerlich dreck ungeziefer ekelhaft basura asqueroso escoria repugnante ordure dégoûtant racaille vermine",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole arschloch scheisse scheiße wichser mierda puta cabrón joder gilipollas merde putain connard salope enculé",
    "hatred": "hate hates despise hasse hass odio odiar déteste haine",
    "violence": "kill killing murder strangle stab umbringen töten matar matarte tuer crever",
}

# Signs of abuse that no single word shows, one voter each.
PATTERNS = {
    "aimed": r"(?i)\b(you|you're|your|du|tu|usted|vous)\s+(are\s+|bist\s+|eres\s+|es\s+|êtes\s+)?(a\s+|an\s+|such\s+|so\s+)*(stupid|idiot|moron|loser|pathetic|dumm|idiota|connard)",
    "masked": r"(?i)\b(f|s|b|a)[*#@$]{1,5}(k|t|h|ck|it|tch|hole)\b",
    "shouting": r"\b[A-Z]{3,}\W+[A-Z]{3,}\W+[A-Z]{3,}\b",
    "outcry": r"[!?]{3,}",
}

# Voters made of words that mark labelled toxic documents, and the number of words in all.
LEARNED_VOTERS, LEARNED_WORDS = 4, 256
# The share of a word's labelled documents that have to be toxic.
LEARNED_SHARE = 0.9
VOTERS = len(LEXICONS) + len(PATTERNS) + LEARNED_VOTERS

# Standard errors by which a word has to be more frequent in toxic or in other documents to count.
CLEAR = 4

# Words and stems that the classifier weighs, at most. A stem is the first bytes
# of a word, so that one weight serves all forms of an inflected word.
FEATURES = 1024
STEMS = (None, 4, 6)


class Toxicity(NamedTuple):
    """A linear classifier: a base and the weight of each word or stem (its hash, in ascending order)."""

    base: float
    words: np.ndarray
    weights: np.ndarray


def _listed() -> list[np.ndarray]:
    return [np.unique(words.word_hashes(pa.array([line]))[0]) for line in LEXICONS.values()]


def _owners_of(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text that has a word or stem of the ascending ``wanted``, with its place there, each pair once."""
    hashes, bounds = words.stem_hashes(texts, STEMS)
    if not len(wanted) or not len(hashes[0]):
        return np.zeros(0, int), np.zeros(0, int)
    pairs = []
    for of_length in hashes:
        place = np.minimum(np.searchsorted(wanted, of_length), len(wanted) - 1)
        hit = np.flatnonzero(wanted[place] == of_length)
        pairs.append((np.searchsorted(bounds, hit, "right") - 1) * len(wanted) + place[hit])
    return np.divmod(np.unique(np.concatenate(pairs)), len(wanted))


def voting(learned: list[np.ndarray]) -> Callable[[Column | str], Column]:
    """A column function: all votes on a text, one bit per voter. ``learned`` are further word lists."""
    lists = _listed() + learned
    wanted = np.unique(np.concatenate(lists))
    bits = sum((np.isin(wanted, words_).astype(np.int64) << at for at, words_ in enumerate(lists)), np.zeros(len(wanted), np.int64))

    @F.arrow_udf(T.LongType())
    def votes(texts: pa.Array) -> pa.Array:
        out = []
        for run in words.runs(texts):
            found = np.zeros(len(run), np.int64)
            text, word = _owners_of(run, wanted)
            np.bitwise_or.at(found, text, bits[word])
            for at, pattern in enumerate(PATTERNS.values(), len(lists)):
                found |= pc.match_substring_regex(run, pattern).to_numpy(zero_copy_only=False).astype(np.int64) << at
            out.append(found)
        return pa.array(np.concatenate(out) if out else [], pa.int64())

    return votes


def unpacked_votes(votes: np.ndarray) -> np.ndarray:
    """Votes as a 0/1 matrix with one column per voter."""
    return (np.asarray(votes, np.int64)[:, None] >> np.arange(VOTERS)) & 1


@F.arrow_udf(T.ArrayType(T.LongType()))
def distinct_words(texts: pa.Array) -> pa.Array:
    """Hashes of the distinct words and stems of each text."""
    out = []
    for run in words.runs(texts):
        hashes, bounds = words.stem_hashes(run, STEMS)
        out += [np.unique(np.concatenate([h[a:b] for h in hashes])).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def telling_words(sample: DataFrame, toxic: str, most: int, least_share: float = 0.0) -> np.ndarray:
    """Up to ``most`` words of a sample (``words``) that occur in more documents of high or low ``toxic`` than by chance.

    Of the documents with such a word, ``least_share`` have to be toxic.
    Returns hashes, those of the words that speak for toxicity most clearly first.
    """
    totals = sample.agg(F.count("*").alias("docs"), F.sum(toxic).alias("toxic")).first()
    mean = (totals["toxic"] or 0) / max(totals["docs"], 1)
    counts = sample.select(F.explode("words").alias("word"), toxic).groupBy("word").agg(F.count("*").alias("n"), F.sum(toxic).alias("t"))
    surprise = (F.col("t") - F.col("n") * mean) / F.sqrt(F.col("n") * mean * (1 - mean) + 1e-9)
    found = counts.filter((F.col("n") >= 5) & (F.col("t") >= least_share * F.col("n"))).withColumn("surprise", surprise).filter(F.abs("surprise") > CLEAR)
    rows = found.orderBy(F.desc(F.abs("surprise")), "word").limit(most).orderBy(F.desc("surprise"), "word").select("word").collect()
    return np.array([row[0] for row in rows], np.int64).view(np.uint64)


def fit_linear(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> tuple[float, np.ndarray]:
    """Logistic regression on labels between 0 and 1, by Newton's method with an L2 ``penalty`` on the weights."""
    rows = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
    ridge = np.append(np.full(rows.shape[1] - 1, penalty), 1e-3)
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        share = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share - labels) + ridge * weights
        curve = (rows * np.maximum(share * (1 - share), 1e-6)[:, None].astype(rows.dtype)).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return float(weights[-1]), weights[:-1]


def toxicity_score(model: Toxicity) -> Callable[[Column | str], Column]:
    """A column function: the model's score of a text, from 0 to 1. Null counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for run in words.runs(texts):
            text, word = _owners_of(run, model.words)
            total = model.base + np.bincount(text, model.weights[word], len(run))
            out.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Toxicity:
    """Fit a classifier of toxicity to documents (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic``: 0 or 1) anchor the label model, and up
    to ``most`` labelled documents, chosen by a hash of their id, teach it
    words that mark toxic documents and train the classifier. The accuracies
    of the voters are estimated over all documents. Labels without id or
    value are left out; of several for one document the largest counts.
    Copies of a text count once in training. Without labelled documents,
    nothing can be trained and every text scores 0.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    # The sample has at most ``most`` rows, so it can be broadcast.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy(F.xxhash64("text").alias("key"))
    sample = sample.agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    sample = reliable_checkpoint(sample.withColumn("words", distinct_words("text")))
    learned = telling_words(sample, "toxic", LEARNED_WORDS, LEARNED_SHARE)
    votes = voting([np.sort(learned[at::LEARNED_VOTERS]) for at in range(LEARNED_VOTERS)])
    model = _label_model(docs, known, votes)

    voted = sample.select("key", "words", votes("text").alias("votes"))
    posterior = _posterior(model)
    voted = reliable_checkpoint(voted.withColumn("toxic", posterior("votes")))
    features = np.sort(telling_words(voted, "toxic", FEATURES))
    kept = F.array_intersect("words", F.array(*[F.lit(int(word)) for word in features.view(np.int64)]).cast("array<bigint>"))
    rows = voted.select(kept.alias("words"), "toxic").toPandas()
    matrix = np.zeros((len(rows), len(features)), np.float32)
    for at, found in enumerate(rows["words"]):
        matrix[at, np.searchsorted(features, np.asarray(found, np.int64).view(np.uint64))] = 1
    base, weights = fit_linear(matrix, rows["toxic"].to_numpy(float)) if len(rows) else (-500.0, np.zeros(0))
    return Toxicity(base, features, weights)


def _label_model(docs: DataFrame, known: DataFrame, votes: Callable[[Column | str], Column]) -> LabelModel:
    """Fit the label model to the votes on all documents."""
    voted = docs.select("doc_id", votes("text").alias("votes")).join(known, "doc_id", "left")
    # At most one row for each combination of votes and label.
    patterns = voted.groupBy("votes", F.coalesce("toxic", F.lit(-1.0)).alias("known")).count().orderBy("votes", "known").toPandas()
    return fit_label_model(unpacked_votes(patterns["votes"]), patterns["count"].to_numpy(), patterns["known"].to_numpy())


def _posterior(model: LabelModel) -> Callable[[Column | str], Column]:
    @F.arrow_udf(T.DoubleType())
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(model.posterior(unpacked_votes(votes.to_numpy(zero_copy_only=False))))

    return posterior


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: toxic)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))

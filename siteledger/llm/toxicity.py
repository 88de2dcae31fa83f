"""Toxicity scores from boosted trees over a few dense features of the whole text.

Everything is learned from labelled rows: a lexicon of words that mark toxic texts, then trees over
lexicon densities, closeness to second-person pronouns, capitals, punctuation and disguised words,
then an isotonic regression that turns the trees' output into a probability.  No step learns from
rows that the one before it has seen: each half of the labelled rows gets its features from the other
half's lexicon, and the calibration has rows of its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from siteledger.llm.tables import written

#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner euch euer tu te toi ton tes vous votre vos tú ti tus usted ustedes".split()
)
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$", "oieastas", "*_")
WORD = re.compile(r"[^\W\d_]+(?:[\d@$*_]+[^\W\d_]+)*")
THRESHOLD = 0.3


class Model(NamedTuple):
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are kept for measuring: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The features of one text; a null or empty one has zeros."""
    text = text or ""
    words = WORD.findall(text)
    low = [w.lower() for w in words]
    n = len(words) or 1
    hits = [i for i, w in enumerate(low) if w in lexicon]
    disguised = [w for w in low if not w.isalpha()]
    disguised_hits = sum(w.translate(DISGUISES) in lexicon for w in disguised)
    near = sum(not SECOND_PERSON.isdisjoint(low[max(0, i - 5) : i + 6]) for i in hits)
    return [
        len(hits) / n,
        float(len(hits)),
        sum(lexicon[low[i]] for i in hits) / n,
        float(len({low[i] for i in hits})),
        near / n,
        sum(map(str.isupper, words)) / n,
        (text.count("!") + text.count("?")) / n,
        len(disguised) / n,
        float(disguised_hits),
        math.log(n),
    ]


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``document`` (a struct of all columns) and ``features``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["document"].field("text").to_pylist()
            features = pa.array([text_features(t, lexicon) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["document"], features], ["document", "features"])

    packed = docs.select(F.struct("*").alias("document"))
    schema = StructType([*packed.schema, StructField("features", ArrayType(DoubleType()))])
    return packed.mapInArrow(compute, schema).withColumn("features", array_to_vector("features"))


def learn_lexicon(labelled: DataFrame, size: int = 300, least: int = 4) -> dict[str, float]:
    """Words with the log odds by which they mark toxic texts: at least ``least`` toxic texts hold
    the word, and they do so too often for chance."""
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not totals.toxic or totals.toxic == totals.n:
        return {}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    odds = F.log(((F.col("bad") + 0.5) / totals.toxic) / ((F.col("n") - F.col("bad") + 0.5) / (totals.n - totals.toxic)))
    found = (
        labelled.select("toxic", F.explode(words).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
        .where(F.col("bad") >= least)
        .withColumn("odds", odds)
        .where(F.col("odds") * F.col("bad") >= 16)
    )
    return {r.word: r.odds for r in found.orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "word").limit(size).collect()}


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Model:
    """Fits the model on at most ``most`` labelled documents, picked by a hash of the id, without
    those held out.  Of several labels of one id the highest counts.  Without documents of both
    kinds the model is their mean label, or 0."""
    labels = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .withColumn("pick", F.xxhash64("doc_id"))
        .orderBy("pick", "doc_id")
        .limit(most)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    labelled = written(labelled.select("text", "toxic", F.pmod("pick", F.lit(10)).alias("part")), "toxicity-labelled")
    halves = [labelled.where(F.col("part") % 2 == i) for i in (0, 1)]
    first, second = map(learn_lexicon, halves)
    rows = with_features(halves[0], second).unionAll(with_features(halves[1], first))
    rows = written(rows.select(F.col("document.toxic").cast("double").alias("toxic"), "document.part", "features"), "toxicity-features")
    # Words that both halves found are hardly there by chance.
    lexicon = {word: (odds + second[word]) / 2 for word, odds in first.items() if word in second}
    kinds = rows.groupBy((F.col("part") < 8).alias("fit")).agg(F.avg("toxic").alias("mean"), F.count("*").alias("n")).collect()
    n = sum(k.n for k in kinds)
    prior = sum(k.mean * k.n for k in kinds) / n if n else 0.0
    if len(kinds) < 2 or any(k.mean in (0, 1) for k in kinds):
        return Model(lexicon, None, None, prior)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=10, seed=7).fit(rows.where("part < 8"))
    raw = trees.transform(rows.where("part >= 8")).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(raw)
    return Model(lexicon, trees, calibration, prior)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``document`` (a struct of all columns of ``docs``) and its ``score``, a probability.  Empty
    and null texts are scored like any other; repeated rows stay."""
    rows = with_features(docs, model.lexicon)
    if model.trees is None:
        return rows.select("document", F.lit(model.prior).alias("score"))
    raw = model.trees.transform(rows).select("document", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("document", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``THRESHOLD`` on) of every document."""
    docs = docs.select("doc_id", "text")
    scored = score(docs, train(docs, labels)).select("document.doc_id", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that score below ``THRESHOLD``."""
    return score(docs, train(docs, labels)).where(F.col("score") < THRESHOLD).select("document.*")

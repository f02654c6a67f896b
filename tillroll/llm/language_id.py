"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of all its byte trigrams and four-grams, found by hashing; a
linear layer turns that into one score per language. Embeddings and layer are trained together by
stochastic gradient descent on a bounded, balanced sample of labelled documents. A part of the sample
is held back to calibrate the scores (a temperature) and to place the limit below which a text is
rejected. Since the model is linear after the average, prediction only adds up one row per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text_batches
from tillroll.llm.columns import reads
from tillroll.llm.workers import tidy
from tillroll.session import ship_package

BUCKETS = 1 << 15
SIZES = (3, 4)
DIMENSIONS = 16
EPOCHS = 12
RATE = 0.5
# Labelled documents that the model is fitted on, about so many for each language.
SAMPLE_PER_LANGUAGE = 500
# Share of known documents that the rejection limit may cost.
MOST_REJECTED = 0.001
UNKNOWN = "und"

# ASCII characters other than letters count as one separator.
FOLDED = np.array([c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint32)


def lowered(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with the bytes of their texts in lower case, and where each text starts."""
    for rows, _, _ in text_batches.slices(batch):
        texts = pc.utf8_lower(pc.fill_null(rows.column(rows.schema.get_field_index("text")), ""))
        yield rows, *text_batches.laid_out(texts)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of each text."""
    folded = FOLDED[data]
    hashed = []
    for size in SIZES:
        code = np.zeros(max(0, len(folded) - size + 1), np.uint32)
        for i in range(size):
            code = code * np.uint32(257) + folded[i : i + len(code)]
        code = code * np.uint32(2654435761)
        hashed.append((code >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32))
    for start, end in zip(offsets, offsets[1:]):
        yield np.concatenate([h[start : max(start, end - size + 1)] for h, size in zip(hashed, SIZES)])


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray  # scores that each subword adds, one column per language
    bias: np.ndarray
    temperature: float = 1.0
    limit: float = 0.0

    def scores(self, buckets: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of a text with these subwords."""
        total = self.table[buckets].mean(axis=0, dtype=np.float64) if len(buckets) else 0.0
        return softmax((total + self.bias) / self.temperature)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max())
    return powers / powers.sum()


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str]) -> Model:
    """Fit a model to (language number, buckets, counts); every fifth example is held back to calibrate."""
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(examples))
    held, used = order[::5], np.delete(order, np.s_[::5])
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(used):
            language, buckets, counts = examples[i]
            weights = counts / counts.sum()
            average = weights @ embeddings[buckets]
            error = softmax(average @ layer + bias)
            error[language] -= 1
            step = np.outer(weights, layer @ error)
            layer -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
            embeddings[buckets] -= rate * len(buckets) ** 0.5 * step
    model = Model(languages, (embeddings @ layer).astype(np.float32), bias)
    if len(held):
        raw = np.array([examples[i][2] @ model.table[examples[i][1]] / examples[i][2].sum() + bias for i in held])
        right = np.array([examples[i][0] for i in held])
        sure = 1 - 1 / (len(held) + 2)  # no more certain than so many examples can show

        def loss(temperature: float) -> float:
            chance = np.array([softmax(r / temperature)[k] for r, k in zip(raw, right)]).clip(1e-12, 1 - 1e-12)
            return -(sure * np.log(chance) + (1 - sure) * np.log(1 - chance)).mean()

        model.temperature = float(min(np.geomspace(0.05, 20, 40), key=loss))
        best = [softmax(r / model.temperature).max() for r in raw]
        # So few texts don't show how uncertain the rarest known ones are: go a quarter of the way to a blind guess.
        model.limit = 0.75 * float(np.quantile(best, MOST_REJECTED)) + 0.25 / len(languages)
    return model


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Train on about ``per_language`` documents of each language; None if nothing is labelled.

    ``labelled`` has doc_id, text and lang. Documents are drawn by a hash of doc_id, and only their
    subword counts, at most BUCKETS for each, reach the driver.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
    sizes = {r["lang"]: r["count"] for r in labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000 < share[F.col("lang")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in lowered(batch):
                found = [np.unique(b, return_counts=True) for b in subwords(data, offsets)]
                buckets, counts = (pa.array([f[i].astype(np.int32) for f in found], pa.list_(pa.int32())) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), buckets, counts], names=["doc_id", "lang", "buckets", "counts"])

    sample = known.where(drawn).select(F.col("doc_id").cast("long"), "lang", "text")
    rows = sample.mapInArrow(tidy(run), "doc_id bigint, lang string, buckets array<int>, counts array<int>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    examples = [
        (languages.index(lang), buckets.values.to_numpy(), counts.values.to_numpy().astype(np.float64))
        for lang, buckets, counts in zip(rows["lang"].to_pylist(), rows["buckets"], rows["counts"])
        if len(buckets)
    ]
    return train(examples, languages) if examples else None


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_rejected, judged on each whole text alone.

    A text that is null or has no letters is ``und`` with score 0 and rejected; so is every text if
    there is no model. Columns of the same names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    names = docs.columns
    read = docs.withColumn("_letters", F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)))
    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0), "lang_rejected": F.lit(False)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in lowered(batch):
                letters = rows.column(rows.schema.get_field_index("_letters")).to_pylist()
                languages, scores, rejected = [], [], []
                for known, buckets in zip(letters, subwords(data, offsets)):
                    chances = model.scores(buckets) if known and model else np.zeros(1)
                    best = int(chances.argmax())
                    languages.append(model.languages[best] if known and model else UNKNOWN)
                    scores.append(float(chances[best]))
                    rejected.append(not known or not model or chances[best] < model.limit)
                columns = [rows.column(rows.schema.get_field_index(n)) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], names=schema.names)

    return read.mapInArrow(tidy(run), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC of its id's digits leaves one modulo three."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_predictions(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out third."""
    model = fit(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))
    judged = predict(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


@reads("doc_id", "text", "lang")
def in_known_languages(docs: DataFrame) -> DataFrame:
    """Keep the documents whose language the model recognises; columns stay as they are."""
    model = fit(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))
    return predict(docs, model).where(~F.col("lang_rejected")).select(docs.columns)

"""Language identification by one character model per language.

Each language gets an interpolated Kneser-Ney model of the characters within
words.  A text is given the language with the lowest cross-entropy per
character; it is rejected if even that is far above what texts known to be in
the language have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molino.llm.character_models import CharacterModels, gram_counts
from molino.llm.tables import written
from molino.llm.words import by_size

UNDETERMINED = "und"
ORDER = 5
#: About so many labelled texts of each language are used to fit its model.
TEXTS_PER_LANGUAGE = 1800
#: This share of them is not learnt from but shows how well the model fits.
HELD_BACK = 1 / 6
#: A text is rejected if its cross-entropy is over the highest of the known texts by this much (nats),
#: and by ten times as much divided by the root of its letters, since short texts vary more.
MARGIN = 1.0
#: Known texts with fewer letters say little about the highest cross-entropy.
LEAST_LETTERS = 40

_LETTERS = regex.compile(r"\p{L}+")


class LanguageModels:
    """The character models and each language's highest cross-entropy among known texts."""

    def __init__(self, models: CharacterModels) -> None:
        self.models = models
        self.limits = np.full(len(models.labels), np.inf)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each whole text under each language, and its number of letters."""
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy())
        distinct = tokens.flatten().dictionary_encode()
        place = distinct.indices.to_numpy()
        # each distinct token is scored once, however often it occurs
        found = [_LETTERS.findall(t) for t in distinct.dictionary.to_pylist()]
        runs = [run for token in found for run in token]
        token = np.repeat(np.arange(len(found)), [len(t) for t in found])
        score, sizes = self.models.score(runs)
        per_token = np.column_stack([score, sizes, sizes - 1])
        columns = []
        for column in per_token.T:
            by_token = np.bincount(token, column, len(found))
            columns.append(np.bincount(owner, by_token[place], len(texts)))
        *sums, characters, letters = columns
        return -np.column_stack(sums) / np.maximum(characters, 1)[:, None], letters


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Fit models on about ``texts_per_language`` rows of each language of ``labelled`` (``text``, ``lang``).

    ``HELD_BACK`` of these rows, one at least, are not learnt from: they give
    the highest cross-entropy that texts known to be in the language have.  Of
    a language with a single text, that text serves both ends.  Rows without
    text or language are left out.  None if no row is left.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count(F.lit(1))).alias("share"))
    sample = labelled.withColumn("draw", F.rand(17)).join(F.broadcast(share), "lang").where("draw < share")
    # the sample bounds these windows
    own = Window.partitionBy("lang")
    sample = sample.withColumns({"place": F.row_number().over(own.orderBy("draw")), "texts": F.count(F.lit(1)).over(own)})
    held = F.col("place") <= F.greatest(F.lit(1), F.floor(F.col("texts") * HELD_BACK))
    sample = written(sample.select("text", "lang", held.alias("known"), (~held | (F.col("texts") == 1)).alias("learnt")), "language_sample")
    words = F.filter(F.split(F.lower("text"), r"\P{L}+"), lambda w: w != "")
    counted = sample.where("learnt").select(F.col("lang").alias("label"), F.explode(words).alias("string")).groupBy("label", "string")
    counts = gram_counts(counted.agg(F.count(F.lit(1)).alias("times")), ORDER).toArrow().to_pandas()
    if counts.empty:
        return None
    fitted = LanguageModels(CharacterModels(counts, ORDER))

    def entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            entropy, letters = fitted.entropies(batch["text"])
            column = {label: i for i, label in enumerate(fitted.models.labels)}
            own = np.array([column.get(x, -1) for x in batch["lang"].to_pylist()])
            used = (letters > 0) & (own >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[used], pa.int32()), pa.array(letters[used] >= LEAST_LETTERS), pa.array(entropy[used, own[used]], pa.float64())],
                names=["label", "long", "entropy"],
            )

    # short texts count only where there are no others
    highest = F.max(F.struct("long", "entropy"))["entropy"]
    known = sample.where("known").select("text", "lang").mapInArrow(entropies, "label int, long boolean, entropy double")
    for label, entropy in known.groupBy("label").agg(highest).collect():
        fitted.limits[label] = entropy
    return fitted


def identified(docs: DataFrame, fitted: LanguageModels | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, from the text alone.

    A null text, or one without letters, is ``und`` with score 0 and not
    accepted; with no model at all every text is ``und``.  ``score`` is the
    share of the language in the likelihoods per character of all languages.
    Very long texts are scored whole.  Columns of these names are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    if fitted is None:
        return docs.select(*others, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*fitted.models.labels, UNDETERMINED], object)
        for batch in by_size(batches):
            entropy, letters = fitted.entropies(batch["text"].cast(pa.string()))
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            score = 1 / np.exp(lowest[:, None] - entropy).sum(axis=1)
            good = letters > 0
            accepted = good & (lowest <= fitted.limits[best] + MARGIN * (1 + 10 / np.sqrt(np.maximum(letters, 1))))
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch[name] for name in others],
                    pa.array(labels[np.where(good, best, -1)], pa.string()),
                    pa.array(np.where(good, score, 0.0)),
                    pa.array(accepted),
                ],
                names=[*others, "lang_pred", "score", "accepted"],
            )

    schema = docs.select(*others).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    return docs.select(*others).mapInArrow(predict, schema)

"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Inference reads each text in full and
requires no shuffle. Each prediction depends only on its input text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from parcelwatt.llm.arrays import run_start_mask
from parcelwatt.llm.byte_network import (
    ByteNetwork,
    split_into_windows,
    softmax,
    train_network,
)
from parcelwatt.llm.texts import as_bytes, byte_class, text_slices
from parcelwatt.operators.joins import broadcast_if_small
from parcelwatt.storage.checkpoints import materialize_counted

UNDETERMINED = "und"
MAX_TRAINING_TEXTS = 20_000
EXCERPT_CHARS = 256
TRAINING_STEPS = 1000

_LETTER_BYTES = np.frombuffer(byte_class(rb"[a-z\x80-\xFF]"), np.uint8)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier trained on ``languages``. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column) -> Column:
        """Return a struct column with the predicted language ``lang_pred`` and its probability ``score``.

        Logits are averaged over a text's windows, weighted by letter count. The result is ``UNDETERMINED``
        with score 0 if the text is null or has no letters, or if the model had no training data.
        """

        def classify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._classify(texts[rows]) for rows in text_slices(texts)]
            )

        text = text.cast("string")
        return arrow_udf(classify, "lang_pred string, score double")(
            when(_has_letter(text), text.cast("binary"))
        )

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.network is not None and texts.null_count < len(texts):
            windows, text_indices = split_into_windows(as_bytes(texts.drop_null()))
            weights = _LETTER_BYTES[windows].sum(
                axis=1, keepdims=True, dtype=np.float64
            )
            text_starts = np.flatnonzero(run_start_mask(text_indices))
            logit_sums = np.add.reduceat(
                self.network.logits(windows) * weights, text_starts
            )
            probabilities = softmax(logit_sums / np.add.reduceat(weights, text_starts))
            is_valid = np.asarray(texts.is_valid())
            labels[is_valid], scores[is_valid] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_identifier(
    docs: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Training uses at most ``max_texts`` texts, sampled equally per language where enough are available,
    and an ``EXCERPT_CHARS``-character excerpt from a pseudorandom offset in each. Both are selected by
    text hash, so the sample is independent of ids and row order, and duplicate texts count once.
    """
    sample = _sample_training_texts(docs, max_texts, seed)
    if not sample:
        return LanguageIdentifier((), None)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    windows, text_indices = split_into_windows([bytes(row.excerpt) for row in sample])
    return LanguageIdentifier(
        tuple(languages), train_network(windows, labels[text_indices], steps, seed)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_texts(docs: DataFrame, max_texts: int, seed: int) -> list:
    labelled_texts = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter("lang IS NOT NULL")
    language_counts, n_languages = materialize_counted(
        labelled_texts.groupBy("lang").count()
    )
    text_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 52))
    excerpt_start = text_hash % greatest(length("text") - EXCERPT_CHARS + 1, lit(1)) + 1
    # Approximate rank of the text in a random ordering of its language's texts.
    approx_rank = text_hash / (1 << 52) * col("count")
    return (
        labelled_texts.join(broadcast_if_small(language_counts, n_languages), "lang")
        .filter(
            (approx_rank < max_texts / max(n_languages, 1)) & _has_letter(col("text"))
        )
        .select(
            approx_rank.alias("place"),
            "lang",
            substring("text", excerpt_start.cast("int"), lit(EXCERPT_CHARS))
            .cast("binary")
            .alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(max_texts)
        .collect()
    )

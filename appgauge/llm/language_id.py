"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from appgauge.llm.byte_cnn import ByteCnn, CnnSettings
from appgauge.llm.documents import make_text_udf, sanitize_text
from appgauge.llm.training import SampleLimits, sample_by_class

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: ByteCnn

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters, encoded_texts = _encode_texts_with_letters(texts)
            probabilities = self.network.probabilities(encoded_texts)
            labels[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_identifier(
    docs: DataFrame,
    label_column: str = "lang",
    settings: CnnSettings = CnnSettings(),
    sample_limits: SampleLimits = SampleLimits(),
    text_column: str = "text",
) -> LanguageIdentifier:
    """Train on labelled rows that contain a letter, sampled within ``sample_limits``.

    Sampling and training are seeded, so the same input produces the same network.
    """
    texts, labels = sample_by_class(docs, label_column, sample_limits, text_column)
    has_letters, encoded_texts = _encode_texts_with_letters(texts)
    languages, class_ids = np.unique(
        np.array(labels, object)[has_letters], return_inverse=True
    )
    network = ByteCnn(len(languages), settings)
    if encoded_texts:
        network.fit(encoded_texts, class_ids)
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``lang_pred`` and its probability ``score``, using all text windows.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Rows are scored independently, so
    duplicate rows and null ids pass through. Other columns are ignored, and empty input produces
    empty output.
    """
    predict_udf = make_text_udf(
        identifier.predict, "struct<lang_pred: string, score: double>"
    )
    predictions = docs.select(
        id_column, predict_udf(sanitize_text(text_column)).alias("prediction")
    )
    return predictions.select(id_column, "prediction.*")


def _encode_texts_with_letters(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    has_letters = pc.match_substring_regex(texts, r"\pL")
    encoded_texts = texts.filter(has_letters).cast(pa.binary()).to_pylist()
    return has_letters.to_numpy(zero_copy_only=False), encoded_texts

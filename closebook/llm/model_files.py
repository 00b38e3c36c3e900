"""Save and load fitted classifiers, so later crawls are scored consistently without refitting.

A model is stored as a single Parquet row, which works on any file system that Spark supports. It
contains only plain arrays, so loading it executes no code.
"""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from closebook.llm.quality import QualityModel
from closebook.llm.toxicity import ToxicityModel

Classifier = QualityModel | ToxicityModel

_SCHEMA = "kind string, arrays binary"
_VOCABULARY = "vocabulary_"


def save_model(spark: SparkSession, model: Classifier, path: str) -> None:
    """Write the model to a new directory. Fails if the path exists."""
    buffer = io.BytesIO()
    if isinstance(model, QualityModel):
        kind = "quality"
        np.savez(buffer, weights=model.weights, bias=model.bias, prior=model.prior)
    else:
        kind = "toxicity"
        vocabularies = {
            f"{_VOCABULARY}{i}": vocab for i, vocab in enumerate(model.vocabularies)
        }
        np.savez(buffer, **vocabularies, **model.weights)
    table = pa.table({"kind": [kind], "arrays": [buffer.getvalue()]})
    spark.createDataFrame(table, _SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a model written by ``save_model``. Raises ``ValueError`` for any other table."""
    rows = spark.read.schema(_SCHEMA).parquet(path).take(2)
    if len(rows) != 1 or rows[0].kind not in ("quality", "toxicity"):
        raise ValueError(f"{path} does not hold one saved classifier")
    arrays = dict(np.load(io.BytesIO(rows[0].arrays), allow_pickle=False))
    if rows[0].kind == "quality":
        weights = tuple(arrays["weights"].tolist())
        return QualityModel(weights, arrays["bias"].item(), arrays["prior"].item())
    vocabularies = [
        arrays.pop(name) for name in list(arrays) if name.startswith(_VOCABULARY)
    ]
    return ToxicityModel(vocabularies, arrays)

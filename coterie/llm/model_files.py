"""Save and load fitted models as Parquet tables, so that new crawls are scored consistently.

Model size is bounded regardless of the training data. Nothing is pickled, any file system that
Spark supports can be used, and existing paths are never overwritten.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from coterie.llm.arrays import list_array_to_matrix, matrix_to_list_array
from coterie.llm.importance import HashedNgramFeatures, ImportanceModel
from coterie.llm.languages import BUCKET_BITS, LanguageModel
from coterie.llm.scripts import SCRIPTS, unicode_alphabet


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write one row per language: ``lang``, the names of its ``scripts`` and its ``log_shares``."""
    scripts = [
        [name for name, is_used in zip(SCRIPTS, mask) if is_used]
        for mask in model.written_in.T
    ]
    columns = {
        "lang": pa.array(model.languages, pa.string()),
        "scripts": pa.array(scripts, pa.list_(pa.string())),
        "log_shares": matrix_to_list_array(model.log_shares.T),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`.

    Languages are fitted independently, so rows from several models may be combined or filtered.
    Raises ``ValueError`` if a language appears more than once.
    """
    table = spark.read.parquet(path).toArrow().sort_by("lang")
    languages = table["lang"].to_pylist()
    scripts = table["scripts"].to_pylist()
    if len(set(languages)) < len(languages):
        raise ValueError(f"{path} holds a language twice")
    log_shares = table["log_shares"].combine_chunks().flatten().to_numpy()
    log_shares = np.ascontiguousarray(
        log_shares.reshape(len(languages), 2**BUCKET_BITS).T
    )
    script_mask = np.array(
        [[name in lang_scripts for lang_scripts in scripts] for name in SCRIPTS], bool
    )
    return LanguageModel(languages, log_shares, script_mask, unicode_alphabet())


def save_importance_model(
    spark: SparkSession, model: ImportanceModel, path: str
) -> None:
    """Write a single row with the features' ``max_words`` and the per-bucket ``gains``."""
    columns = {
        "max_words": [model.features.max_words],
        "gains": matrix_to_list_array(model.gains[None]),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_importance_model(spark: SparkSession, path: str) -> ImportanceModel:
    """Load a model written by :func:`save_importance_model`."""
    table = spark.read.parquet(path).toArrow()
    [max_words], [gains] = table["max_words"].to_pylist(), list_array_to_matrix(
        table["gains"]
    )
    return ImportanceModel(HashedNgramFeatures(max_words, len(gains)), gains)

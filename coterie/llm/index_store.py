"""A persistent lexical index that is built incrementally in segments, such as one per crawl.

A segment stores its document vectors, its document frequencies, and its document and term counts.
All of these are additive across segments and independent of the scoring parameters. No text needs
to be read twice, and any subset of segments ranks exactly like an index rebuilt from its documents.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coterie.functions.columns import total
from coterie.llm.lexical_search import (
    VECTOR_SCHEMA,
    LexicalIndex,
    document_frequencies,
    document_vectors,
    term_weights,
)
from coterie.sources.journal import Journal

_FREQUENCY_SCHEMA = "term long, count long"
_TOTALS_SCHEMA = "documents long, terms long"


class IndexStore:
    """Numbered index segments stored under ``base_path``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._vectors = Journal(spark, f"{base_path}/vectors")
        self._frequencies = Journal(spark, f"{base_path}/frequencies")
        self._totals = Journal(spark, f"{base_path}/totals")

    @property
    def segments(self) -> list[int]:
        """The sorted ids of the fully written segments."""
        return sorted(self._totals.entries)

    def add(self, segment_id: int, documents: DataFrame) -> None:
        """Index ``documents`` as segment ``segment_id``, handling rows as in ``index_documents``.

        A segment becomes visible only once it is fully written. The call is idempotent: a retry
        writes only what is missing, and an existing segment is left unchanged. Documents are not
        deduplicated across segments, so a document that is added twice counts twice.
        """
        self._vectors.write(segment_id, document_vectors(documents))
        vectors = _read_segments(self._vectors, [segment_id], VECTOR_SCHEMA)
        self._frequencies.write(segment_id, document_frequencies(vectors))
        totals = vectors.agg(
            F.count("*").alias("documents"), total("n_terms").alias("terms")
        )
        self._totals.write(segment_id, totals)

    def open(self, segments: Iterable[int] | None = None) -> LexicalIndex:
        """Load an index over ``segments`` (default: all). With no segments, the index is empty."""
        segment_ids = set(self.segments if segments is None else segments)
        if missing := segment_ids.difference(self.segments):
            raise ValueError(f"there are no complete segments {sorted(missing)}")
        totals = _read_segments(self._totals, segment_ids, _TOTALS_SCHEMA)
        document_count, term_count = totals.agg(
            total("documents"), total("terms")
        ).first()
        by_term = _read_segments(
            self._frequencies, segment_ids, _FREQUENCY_SCHEMA
        ).groupBy("term")
        weights = term_weights(
            by_term.agg(F.sum("count").alias("count")), document_count
        )
        return LexicalIndex(
            _read_segments(self._vectors, segment_ids, VECTOR_SCHEMA),
            weights,
            document_count,
            term_count,
        )


def _read_segments(
    journal: Journal, segment_ids: Iterable[int], schema_ddl: str
) -> DataFrame:
    return journal.read(segment_ids, StructType.fromDDL(schema_ddl)).drop("entry")

"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: a segment covers a few megabytes of whole texts and has one
row per term, with the term's word positions. Posting lists are bounded by the segment size, even
for frequent words, and indexing needs no shuffle. Phrases are indexed the same way, in blocks. A
search joins the two indexes on the term, so only posting lists for query terms are processed
further, and intersects them per segment.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from forkcast.llm.postings import Postings, find_windows, merge_spans
from forkcast.llm.words import (
    LARGE_CHUNK_BYTES,
    Texts,
    binary_column,
    find_words,
    counts_to_offsets,
    text_chunks,
    use_small_batches,
)
from forkcast.operators.joins import lookup_join
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.session import new_scratch_path

PHRASE_BLOCK_BYTES = 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index stored as ``(segment, term, positions, texts)`` rows.

    Each segment also has a header row with an empty term, whose ``texts`` lists each document's key
    and word count in order. A document is identified by its ``segment`` and ``ordinal``.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        key: Column,
        path: str | None = None,
        segment_bytes: int = LARGE_CHUNK_BYTES,
    ) -> "PhraseIndex":
        """Index every word of ``text`` into a new directory, by default in shared scratch space.

        Each row is a separate document, regardless of its key. A null text has no words.
        """
        spark = documents.sparkSession
        path = path or new_scratch_path(spark, "phrase-index")
        texts = documents.select(key.alias("key"), "text")
        _build_inverted_index(texts, segment_bytes).write.parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index, for example to check a new benchmark."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``(segment, ordinal, key, n_words)`` for every indexed document."""
        exploded = self.rows.selectExpr(
            "segment", "posexplode(texts) AS (ordinal, text)"
        )
        return exploded.select("segment", "ordinal", "text.*")

    def search(
        self,
        phrases: DataFrame,
        phrase_id: Column,
        window: int,
        slop: int = 0,
        block_bytes: int = PHRASE_BLOCK_BYTES,
    ) -> DataFrame:
        """Find every occurrence of any ``window`` consecutive words of each phrase's ``text``.

        A shorter phrase is a single window, and a phrase with no words matches nothing. Words must
        appear in order, with at most ``slop`` other words among them.

        Returns:
            ``(segment, ordinal, key, phrase_id, start, end)``: word spans, end exclusive, whose
            union covers exactly the occurrences. Spans may overlap.
        """
        queries = materialize(phrases.select(phrase_id.alias("key"), "text"))
        n_partitions = max(ceil(get_table_size(queries).bytes / block_bytes), 1)
        blocks = _build_inverted_index(queries.coalesce(n_partitions), block_bytes)
        query_index = blocks.toDF("block", "term", "phrase_positions", "phrases")
        schema = StructType(
            [
                *self.documents().schema[:3],
                StructField("phrase_id", queries.schema["key"].dataType),
                *StructType.fromDDL("start long, end long"),
            ]
        ).toNullable()

        def intersect_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in _find_matches(pa.Table.from_batches(batches), window, slop):
                yield pa.record_batch(columns, schema.names).cast(
                    to_arrow_schema(schema)
                )

        joined = lookup_join(self.rows, query_index, ["term"]).drop("term")
        return joined.groupBy("segment", "block").applyInArrow(
            intersect_postings, schema
        )


def _build_inverted_index(texts: DataFrame, segment_bytes: int) -> DataFrame:
    """Build the index rows from ``(key, text)`` rows."""
    doc_schema = StructType([texts.schema["key"], StructField("n_words", LongType())])
    schema = StructType.fromDDL("segment long, term binary, positions binary")
    schema = schema.add("texts", ArrayType(doc_schema)).toNullable()

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_id = TaskContext.get().partitionId() << 32
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            for rows, chunk in text_chunks(batch["text"], segment_bytes):
                terms, n_words = _extract_terms(chunk)
                n_terms = len(terms.dictionary)
                postings = Postings.of_words(terms.indices.to_numpy(), n_terms).encode()
                null_texts = pa.nulls(n_terms, arrow_schema.field("texts").type)
                columns = [
                    np.full(n_terms, segment_id),
                    terms.dictionary,
                    postings,
                    null_texts,
                ]
                yield pa.record_batch(columns, arrow_schema)
                doc_metadata = pa.StructArray.from_arrays(
                    [batch["key"][rows], n_words], doc_schema.names
                )
                header = pa.ListArray.from_arrays([0, len(doc_metadata)], doc_metadata)
                yield pa.record_batch(
                    [[segment_id], [b""], [None], header], arrow_schema
                )
                segment_id += 1
        pa.default_memory_pool().release_unused()

    use_small_batches(texts.sparkSession)
    return texts.selectExpr("key", "binary(text) AS text").mapInArrow(
        build_segments, schema
    )


def _extract_terms(texts: Texts) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return the dictionary-encoded words of all texts in order, and each text's word count."""
    words = find_words(texts, texts.is_in(_SEPARATORS))
    word_bytes = texts.data.tobytes().translate(bytes(range(256)).lower(), _SEPARATORS)
    terms = binary_column(
        np.frombuffer(word_bytes, np.uint8),
        counts_to_offsets(words.ends - words.starts),
    )
    return terms.dictionary_encode(), pa.array(np.diff(words.offsets))


def _find_matches(joined: pa.Table, window: int, slop: int) -> Iterator[list]:
    """Yield columns of matches from the joined rows of one segment and one phrase block."""
    documents, phrases = (
        pc.list_flatten(joined[n]).combine_chunks() for n in ("texts", "phrases")
    )
    doc_offsets = counts_to_offsets(documents.field("n_words").to_numpy())
    phrase_offsets = counts_to_offsets(phrases.field("n_words").to_numpy())
    doc_postings, phrase_postings = (
        Postings.decode(joined[name].drop_null().combine_chunks())
        for name in ("positions", "phrase_positions")
    )
    for phrase_ordinal, start, end in find_windows(
        doc_postings, phrase_postings, phrase_offsets, window, slop
    ):
        within_doc = end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        phrase_ordinal, start, end = merge_spans(
            phrase_ordinal[within_doc], start[within_doc], end[within_doc]
        )
        doc_ordinal = np.searchsorted(doc_offsets, start, "right") - 1
        yield [
            pa.repeat(joined["segment"][0], len(doc_ordinal)),
            doc_ordinal,
            documents.field("key").take(doc_ordinal),
            phrases.field("key").take(phrase_ordinal),
            start - doc_offsets[doc_ordinal],
            end - doc_offsets[doc_ordinal],
        ]

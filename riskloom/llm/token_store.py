"""Store a tokenized corpus as wavelet matrices, with one compressed file per shard.

``shards/`` contains one Zstandard-compressed Parquet file per shard, whose single row holds the shard's
document ids, their token counts and the bit planes. ``manifest/`` records each shard's start position in the
corpus and is written last. Files go through Spark's commit protocol, so failed tasks leave no partial output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import to_binary_array, to_list_array, offsets, chunk_by_size
from riskloom.llm.batches import Arrays, arrow_schema, to_record_batch
from riskloom.llm.corpus import deduplicate_by_doc_id
from riskloom.llm.token_ids import TokenEncoder
from riskloom.llm.wavelet_matrix import BitPlane, WaveletMatrix
from riskloom.operators.joins import skew_join
from riskloom.operators.ordering import with_running_totals
from riskloom.session import spark_settings
from riskloom.workspace import EAGER_SHUFFLE_CLEANUP

SHARD_TEXT_BYTES = 4 << 20

_SHARD_SCHEMA = "first_doc_id long, n_tokens long, doc_ids array<long>, doc_tokens array<int>, planes array<binary>"


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    matrix: WaveletMatrix


class TokenStore(NamedTuple):
    """A persisted token store. Positions are zero-based and run across all documents in ascending id order."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        eos_token_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenStore:
        """Tokenize each text without truncation, append ``eos_token_id``, and write the store to ``path``.

        ``path`` must not already contain a store. Each shard covers about ``shard_text_bytes`` of text, and a
        larger document gets its own shard. Null or empty text is encoded as just the EOS token. Document
        boundaries are stored explicitly, so the EOS token may also occur inside a text. Null and duplicate ids
        are handled by :func:`~riskloom.llm.corpus.deduplicate_by_doc_id`. Other columns are ignored, and empty
        input produces an empty store.
        """
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        schema = arrow_schema(_SHARD_SCHEMA)
        # Each worker process reuses its copy of a broadcast across tasks, which preserves the encoder's word cache.
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"description": tokenizer_json}
        )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            worker_state = broadcast_state.value
            encoder = worker_state["encoder"] = worker_state.get(
                "encoder"
            ) or TokenEncoder(worker_state["description"])
            for doc_ids, texts in (batch.columns for batch in batches):
                for chunk_start, chunk_end in chunk_by_size(
                    pc.binary_length(texts).fill_null(0).to_numpy(), shard_text_bytes
                ):
                    token_ids, counts = encoder.encode(texts[chunk_start:chunk_end])
                    matrix = WaveletMatrix.of(
                        np.insert(token_ids, np.cumsum(counts), eos_token_id)
                    )
                    list_values = (
                        doc_ids[chunk_start:chunk_end],
                        counts + 1,
                        pa.array(plane.packed for plane in matrix.planes),
                    )
                    list_columns = (
                        to_list_array(values, np.array([len(values)]))
                        for values in list_values
                    )
                    yield to_record_batch(
                        [
                            doc_ids[chunk_start : chunk_start + 1],
                            [matrix.length],
                            *list_columns,
                        ],
                        schema,
                    )

        store = cls(docs.sparkSession, path)
        texts = deduplicate_by_doc_id(docs).select("doc_id", "text")
        shards = (
            texts.repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(build_shards, _SHARD_SCHEMA)
        )
        with spark_settings(store.spark, EAGER_SHUFFLE_CLEANUP):
            writer = shards.write.options(
                maxRecordsPerFile=1, **{"parquet.enable.dictionary": False}
            )
            writer.parquet(f"{path}/shards", mode="errorifexists", compression="zstd")
        shard_sizes = store._shard_files().select(
            "first_doc_id", "n_tokens", F.lit(0).alias("store")
        )
        start = (F.col("n_tokens_running") - F.col("n_tokens")).alias("start")
        manifest = with_running_totals(
            shard_sizes, "store", ["first_doc_id"], ["n_tokens"]
        )
        manifest.select("first_doc_id", start, "n_tokens").write.parquet(
            f"{path}/manifest", mode="errorifexists"
        )
        return store

    def manifest(self) -> DataFrame:
        """Return the ``first_doc_id``, ``start`` position and ``n_tokens`` of each shard."""
        return self.spark.read.schema(
            "first_doc_id long, start long, n_tokens long"
        ).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32) for each ``doc_id``."""

        def unpack_documents(shard: _Shard) -> Arrays:
            counts = np.diff(shard.doc_bounds)
            id_bytes = shard.matrix.ids().astype("<u4").view(np.uint8)
            return (
                shard.doc_ids,
                shard.start + shard.doc_bounds[:-1],
                counts,
                to_binary_array(id_bytes, 4 * counts),
            )

        return self._map_shards(
            self._shard_files(),
            unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""

        def read_tokens(shard: _Shard) -> Arrays:
            positions = np.arange(
                max(start, shard.start), min(end, shard.start + shard.matrix.length)
            )
            return positions, shard.matrix.access(positions - shard.start)

        overlapping_shards = self.manifest().filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        min_doc_id, max_doc_id = overlapping_shards.agg(
            F.min("first_doc_id"), F.max("first_doc_id")
        ).first()
        shards = self._shard_files().filter(
            F.col("first_doc_id").between(F.lit(min_doc_id), F.lit(max_doc_id))
        )
        return self._map_shards(shards, read_tokens, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each requested ``token`` across the store, using wavelet matrix rank queries."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Arrays:
            return unique_tokens, shard.matrix.rank(
                unique_tokens, np.full(len(unique_tokens), shard.matrix.length)
            )

        shard_counts = self._map_shards(
            self._shard_files(), count_tokens, "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``, using wavelet matrix select."""

        def find_occurrences(shard: _Shard) -> Arrays:
            positions = shard.matrix.positions(token)
            doc_idx = np.searchsorted(shard.doc_bounds, positions, "right") - 1
            return (
                shard.start + positions,
                shard.doc_ids[doc_idx],
                positions - shard.doc_bounds[doc_idx],
            )

        return self._map_shards(
            self._shard_files(),
            find_occurrences,
            "position long, doc_id long, offset long",
        )

    def _shard_files(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _map_shards(
        self, shards: DataFrame, func: Callable[[_Shard], Arrays], schema: str
    ) -> DataFrame:
        output_schema = arrow_schema(schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                length = row["n_tokens"].as_py()
                matrix = WaveletMatrix(
                    tuple(BitPlane(packed, length) for packed in row["planes"].as_py()),
                    length,
                )
                doc_ids, doc_tokens = (
                    row[name].values.to_numpy() for name in ("doc_ids", "doc_tokens")
                )
                yield to_record_batch(
                    func(
                        _Shard(
                            row["start"].as_py(), doc_ids, offsets(doc_tokens), matrix
                        )
                    ),
                    output_schema,
                )

        shards_with_start = skew_join(
            shards, self.manifest().drop("n_tokens"), on=["first_doc_id"], how="inner"
        )
        return shards_with_start.mapInArrow(process_batches, schema)

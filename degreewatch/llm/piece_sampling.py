"""Encode and decode text using reproducibly sampled SentencePiece segmentations.

Training on varied segmentations is subword regularization (Kudo, 2018). Sampling is seeded by each
row's key, so the ids are deterministic across task retries, repartitioning and reruns.
"""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from degreewatch.llm.batches import Columns, with_computed_columns
from degreewatch.llm.piece_lattice import Lattice, Vocabulary
from degreewatch.llm.ragged import Ragged
from degreewatch.llm.tables import read_corpus_table

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SPACE = ord(" ")


@dataclass(frozen=True)
class PieceSampler:
    """Samples segmentations. ``alpha=0`` samples uniformly; a large value picks the most likely.

    Change ``seed``, for example to the epoch number, to get different samples. Text is not
    normalized, so it round-trips byte for byte at any length. Null text yields null ids and empty
    text yields an empty array. Rows with the same text and key, including a null key, get the same
    ids. Output columns overwrite existing columns of the same name. Empty input gives empty output.
    """

    vocabulary: Vocabulary
    alpha: float = 0.2
    seed: int = 0

    def encode(self, documents: DataFrame, key: str = "doc_id") -> DataFrame:
        """Encode ``text`` as ``piece_ids`` and add a ``lossless`` flag for the round-trip check."""
        lattice = Lattice(self.vocabulary, self.alpha)

        def encode_block(block: pa.RecordBatch) -> Columns:
            texts = Ragged.of_binary(block["text"].fill_null(b""))
            pieces = lattice.sample(
                _add_prefix_space(texts), block["seed"].to_numpy().view(np.uint64)
            )
            return {
                "piece_ids": pc.if_else(
                    block["text"].is_valid(), pieces.to_lists(), None
                ),
                "lossless": pc.equal(self._texts(pieces), texts.to_binary()),
            }

        text = col("text").cast("string").cast("binary").alias("text")
        seed = xxhash64(lit(self.seed), key).alias("seed")
        schema = "piece_ids ARRAY<INT>, lossless BOOLEAN"
        return with_computed_columns(documents, [text, seed], encode_block, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``piece_ids`` into a ``text`` column, replacing invalid UTF-8 with U+FFFD.

        Control pieces, unknown ids and null ids are skipped.
        """

        def decode_block(block: pa.RecordBatch) -> Columns:
            texts = self._texts(Ragged.of_lists(block["ids"]))
            return {"text": pc.if_else(block["ids"].is_valid(), texts, None)}

        ids = array_compact("piece_ids").alias("ids")
        decoded = with_computed_columns(encoded, [ids], decode_block, "text BINARY")
        return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))

    def _texts(self, pieces: Ragged) -> pa.Array:
        decoded = self.vocabulary.spell(pieces).to_binary()
        without_prefix = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)


def _add_prefix_space(texts: Ragged) -> Ragged:
    """Prepend a space to each non-empty text so its first word is tokenized like any other."""
    non_empty = texts.lengths > 0
    prefixed = np.insert(texts.values, texts.offsets[:-1][non_empty], _SPACE)
    return Ragged.of_lengths(prefixed, texts.lengths + non_empty)


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` for each document.

    The default model is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME
    )
    encoded = PieceSampler(Vocabulary.load(model_file)).encode(documents)
    n_pieces = coalesce(array_size("piece_ids"), lit(0)).cast("long")
    return encoded.select("doc_id", "piece_ids", n_pieces.alias("n_pieces"), "lossless")


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Sample a segmentation for each document and check that it decodes to the original text."""
    return encode_documents(read_corpus_table(spark, data_dir, "documents"), model_file)

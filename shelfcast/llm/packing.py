"""Pack tokenized documents into fixed-capacity training sequences.

Documents are split only if they exceed the sequence capacity. A packing plan built from the
histogram of piece lengths defines the slots for each length. Each piece then gets a row number
within its length and is joined to the matching slot. This plans packing across the whole corpus
while each task processes only its own partition of the pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm import arrays
from shelfcast.llm.byte_bpe import ID_TYPE
from shelfcast.llm.corpus import prepare_document_texts
from shelfcast.llm.pack_plan import PackingLayout, plan_layouts
from shelfcast.llm.tokenizer_files import load_encoder
from shelfcast.operators.ordering import with_row_number
from shelfcast.sources.scratch import materialize, create_small_dataframe

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

_SLOT_COLUMNS = (
    "length",
    "n_before",
    "n_slots",
    "first_sequence",
    "first_offset",
    "copies",
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``capacity``.

    Only a document's first piece may be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed as
    little-endian unsigned 32-bit integers).

    Null texts are treated as empty and produce one piece containing only ``eos_token_id``. Long
    texts are not truncated. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the maximum text. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, eos = None, np.array([eos_token_id], ID_TYPE)
        for chunk in arrays.split_batches(batches):
            encode = encode or load_encoder(tokenizer_definition)
            encoded = [
                encode(text) for text in chunk["text"].to_numpy(zero_copy_only=False)
            ]
            n_tokens = np.array([len(ids) + 1 for ids in encoded])
            n_pieces = -(-n_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_indices = arrays.ranges(np.zeros_like(n_pieces), n_pieces)
            ends = n_tokens[doc_indices] - capacity * (
                n_pieces[doc_indices] - 1 - piece_indices
            )
            lengths = np.minimum(ends, capacity)
            token_ids = np.concatenate(
                [part for ids in encoded for part in (ids, eos)], dtype=ID_TYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": arrays.pack(token_ids, arrays.lengths_to_bounds(lengths)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return prepare_document_texts(documents).mapInArrow(tokenize_and_split, schema)


def _slot_runs(layouts: Sequence[PackingLayout]) -> Iterator[dict[str, int]]:
    """Yield one row per layout entry, mapping a range of same-length pieces to sequence slots."""
    n_assigned, first_sequence = Counter(), 0
    for _, entries, repeats in layouts:
        offset = 0
        for length, copies in entries:
            slot_range = (
                length,
                n_assigned[length],
                repeats * copies,
                first_sequence,
                offset,
                copies,
            )
            yield dict(zip(_SLOT_COLUMNS, slot_range))
            n_assigned[length] += repeats * copies
            offset += length * copies
        first_sequence += repeats


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, packing contiguously from 0.

    ``pieces`` has one row per ``doc_id`` and ``piece``, with a ``length`` from 1 to ``capacity``.
    Pieces of equal length are assigned to slots in key order. Assignment uses only these three
    columns. Other columns, such as ``ids``, are preserved and shuffled once.
    """
    payload = pieces.drop("sequence_id", "offset")
    join_keys = ["doc_id", "piece"]
    materialized = materialize(
        payload.select(*join_keys, "length", F.struct("*").alias("row"))
    )
    histogram = dict(
        materialized.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    # Safe to broadcast: the plan is bounded by the capacity, with a few slot ranges per length.
    schema = StructType([StructField(name, LongType()) for name in _SLOT_COLUMNS])
    slot_ranges = list(_slot_runs(plan_layouts(histogram, capacity)))
    slots = F.broadcast(
        create_small_dataframe(pieces.sparkSession, slot_ranges, schema)
    )

    numbered = with_row_number(materialized.drop("row"), join_keys, ["length"])
    slot = F.col("position") - 1 - F.col("n_before")
    copies = F.col("copies")
    matched = numbered.join(slots, "length").filter(
        (slot >= 0) & (slot < F.col("n_slots"))
    )
    assignments = matched.select(
        *join_keys,
        (F.col("first_sequence") + F.floor(slot / copies)).alias("sequence_id"),
        (F.col("first_offset") + slot % copies * F.col("length")).alias("offset"),
    )
    return materialized.join(assignments, join_keys).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``n_tokens`` and ``pieces``."""
    piece_struct = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("all")
    )
    ids = F.aggregate("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    last_piece = F.element_at("all", -1)
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        (last_piece["offset"] + last_piece["length"]).alias("n_tokens"),
        F.transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )

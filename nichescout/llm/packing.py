"""Order-preserving sequence packing, with cut points chosen by dynamic programming.

The documents' token ids are concatenated into one stream and split into context windows. The cost
of a window is its padding, plus a penalty if it ends mid-document, or a larger one if it ends
mid-sentence. If `cost[i]` is the minimum total cost of cutting at position `p[i]`, then

    cost[j] = penalty[j] + min(cost[i] + window - (p[j] - p[i]))  over  p[j] - p[i] <= window.

This is a sliding-window minimum of `cost[i] + p[i]`, which a monotonic queue computes in amortised
constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.llm.arrays import map_partitions, split_text_batches
from nichescout.llm.corpus import text_or_empty
from nichescout.llm.tokens import TextEncoder, default_tokenizer_file

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class PackingRules:
    """Sequence packing settings. Penalties are measured in padding tokens.

    Every `stride`-th token is also a candidate cut point, so text without sentence boundaries
    still fills its windows.
    """

    window: int = 2048
    end_id: int = 1
    sentence_cut_penalty: int = 16
    word_cut_penalty: int = 96
    stride: int = 32


def pack_documents(
    documents: DataFrame,
    order: Sequence[Column | str] = (),
    rules: PackingRules = PackingRules(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize `(doc_id, text)` rows, append an EOS token to each, and pack them into sequences.

    Returns one row per document piece: `doc_id`, `start` within the document, `length`,
    `doc_tokens` (the document's total token count), `sequence_id`, `offset` within the sequence,
    and `ids` as little-endian 32-bit integers. Sorted by sequence and offset, the pieces follow
    `order`, with ties broken by a row hash. Without `order`, the input order is preserved and there
    is no shuffle.

    Each partition is packed independently, and its id forms the upper 32 bits of its sequence ids.
    Cuts are optimal within each batch of a few megabytes of text. The incomplete last window of a
    batch carries over to the next.

    Null or empty text produces only the EOS token. Rows with a null id and duplicate rows are
    packed like any others. Other columns are ignored.
    """
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    df = documents.select(
        F.col("doc_id").cast("long"), text, F.struct(*order).alias("place")
    )
    if order:
        sort_keys = ["place", F.xxhash64("doc_id", "text")]
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    streams = df.select("doc_id", "text", F.spark_partition_id().alias("stream"))

    encoder = TextEncoder(tokenizer_file or default_tokenizer_file()).shared(
        documents.sparkSession
    )
    return map_partitions(
        streams, _pack_stream, _PIECE_SCHEMA, encoder=encoder, rules=rules
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = PackingRules.window
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, piece `offsets` and concatenated `ids`.

    The ids are zero-padded to `window` tokens, unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padded_ids = F.rpad(ids, (4 * padded_length).cast("int"), F.lit(b"\0")).alias("ids")
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids)


def find_min_cost_cuts(
    positions: Sequence[int],
    penalties: Sequence[int],
    window: int,
    to_the_end: bool = True,
) -> list[int]:
    """Return the minimum-cost path through ascending `positions`, in steps of at most `window`.

    The path starts at the first position and ends at the last. If `to_the_end` is false, it may end
    at any position less than one window from the last.
    """
    predecessors = [0] * len(positions)
    # Monotonic queue of (cost + position, position, index), ascending in all three fields.
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_total, _, predecessors[index] = queue[0]
        total = min_total + window + penalties[index]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, position, index))

    endpoints = [entry for entry in queue if entry[1] > positions[-1] - window]
    *_, index = (
        endpoints[-1] if to_the_end else min(endpoints, key=lambda x: x[0] - x[1])
    )
    path = [positions[index]]
    while index:
        index = predecessors[index]
        path.append(positions[index])
    return path[::-1]


def _pack_stream(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, rules: PackingRules
) -> Iterator[dict]:
    token_buffer = None
    for batch in split_text_batches(batches):
        if token_buffer:
            yield token_buffer.cut(to_the_end=False)
        else:
            token_buffer = _TokenBuffer(batch["stream"][0].as_py() << 32, rules)
        token_buffer.extend(batch, encoder.value)
    if token_buffer:
        yield token_buffer.cut(to_the_end=True)


class _TokenBuffer:
    """Token ids not yet assigned to a sequence. Positions are relative to the buffer start."""

    def __init__(self, first_sequence_id: int, rules: PackingRules) -> None:
        self.next_sequence = first_sequence_id
        self.rules = rules
        self.ids = np.zeros(0, "<u4")
        self.ends_sentence = np.zeros(0, bool)
        self.doc_ids = pa.array([], pa.int64())
        # Document start offsets (the first may be negative), then the last document's end offset.
        self.bounds = np.zeros(1, np.int64)

    def extend(self, batch: pa.RecordBatch, encoder: TextEncoder) -> None:
        ids, ends = encoder.encode(batch["text"])
        ends_sentence = np.insert(encoder.sentence_ends(ids), ends, False)
        self.bounds = np.append(
            self.bounds, len(self.ids) + ends + np.arange(1, len(ends) + 1)
        )
        self.ids = np.append(self.ids, np.insert(ids, ends, self.rules.end_id))
        self.ends_sentence = np.append(self.ends_sentence, ends_sentence)
        self.doc_ids = pa.concat_arrays([self.doc_ids, batch["doc_id"]])

    def cut(self, to_the_end: bool) -> dict:
        """Remove packed sequences from the front of the buffer and return their pieces."""
        cuts = np.array(
            find_min_cost_cuts(*self._offered_cuts(), self.rules.window, to_the_end)
        )
        n_packed = cuts[-1]
        edges = np.union1d(
            cuts, self.bounds[(self.bounds > 0) & (self.bounds < n_packed)]
        )
        starts = edges[:-1]
        doc_indices = self.bounds.searchsorted(starts, "right") - 1
        sequence_indices = cuts.searchsorted(starts, "right") - 1
        buffers = [
            None,
            pa.py_buffer((4 * edges).astype(np.int32)),
            pa.py_buffer(self.ids),
        ]
        pieces = {
            "doc_id": self.doc_ids.take(doc_indices),
            "start": starts - self.bounds[doc_indices],
            "length": np.diff(edges),
            "doc_tokens": np.diff(self.bounds)[doc_indices],
            "sequence_id": self.next_sequence + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }

        n_finished = self.bounds.searchsorted(n_packed, "right") - 1
        self.doc_ids, self.bounds = (
            self.doc_ids[n_finished:],
            self.bounds[n_finished:] - n_packed,
        )
        self.ids, self.ends_sentence = (
            self.ids[n_packed:],
            self.ends_sentence[n_packed:],
        )
        self.next_sequence += len(cuts) - 1
        return pieces

    def _offered_cuts(self) -> tuple[list[int], list[int]]:
        rules = self.rules
        penalties = np.full(len(self.ids) + 1, -1, np.int32)
        penalties[:: min(rules.stride, rules.window)] = rules.word_cut_penalty
        penalties[1:][self.ends_sentence] = rules.sentence_cut_penalty
        penalties[self.bounds[1:]] = 0
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()

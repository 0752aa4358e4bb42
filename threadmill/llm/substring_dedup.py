"""Substring deduplication by relative Lempel-Ziv parsing against the whole corpus.

The corpus is stored in blocks of a few megabytes, and each block is parsed against all blocks.
Pairwise comparison would be quadratic, so an index identifies the word ranges in other blocks that
can give each block a long factor:

1. Every block sends the hashes of its distinct windows to the index shards.
2. If a hash occurs in an earlier document of another block, the shard returns that location.
3. The locations are merged into word ranges, whose text is fetched from their blocks as excerpts.
4. Each block factors its documents against its excerpts and itself, comparing the actual words.

Any earlier occurrence is sufficient. For a large index, relay nodes therefore resolve the matches
they can and forward only the earliest entry per hash, so a node receives a passage at most once per
sender. Hot blocks are replicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    TokenizedTexts,
    cuts,
    sizes_to_offsets,
    ranges,
    run_starts,
)
from threadmill.llm.relative_lz import WindowIndex
from threadmill.llm.routing import (
    PACKET_SCHEMA,
    RoutingTopology,
    group_round_robin,
    unpack_packets,
)
from threadmill.llm.shipping import ship_library
from threadmill.llm.tables import look_up, store
from threadmill.llm.text import text_or_empty

# Cap a block's fan-out so that each packet covers at least this many bytes of text.
_BYTES_PER_PACKET = 2048

_WORD_RANGE_SCHEMA = "reader int, block int, doc_id long, first long, length long"
_SPAN_TYPE = pa.struct(
    {"first_word": pa.int64(), "length": pa.int64(), "source_id": pa.int64()}
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "spans array<struct<first_word: long, length: long, source_id: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the
    remaining words joined by single spaces) and the duplicate ``spans``. A span holds a factor's
    zero-based ``first_word``, ``length`` and ``source_id``; adjacent spans may overlap.
    ``block_bytes`` controls memory use per task and does not affect which words are removed.

    Matches are verified word by word before removal. A duplicate can be missed only on a 64-bit
    hash collision between two windows in the same index shard, which is about a block in size.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. An oversized text gets its own block.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    ship_library(docs.sparkSession)
    blocks, total_bytes = _materialize_blocks(docs, block_bytes)
    max_base = max(block_bytes // _BYTES_PER_PACKET, 16)
    routes = RoutingTopology.among(total_bytes // block_bytes + 1, max_base)

    sources = blocks.filter(F.isnotnull("doc_id"))
    packets = sources.mapInArrow(
        partial(_build_index_entries, window, routes), PACKET_SCHEMA
    )
    for digit in range(routes.digits):
        packets = _answer_and_relay(packets, routes, digit + 1)
    matches = group_round_robin(routes.forward(packets), "node")
    word_ranges = matches.applyInArrow(
        lambda group: _merge_windows_into_ranges(group, window), _WORD_RANGE_SCHEMA
    )
    excerpts = store(
        _fetch_excerpts(sources, store(word_ranges), words_per_task=block_bytes)
    )
    cogrouped = group_round_robin(blocks, "block").cogroup(
        group_round_robin(excerpts, "reader")
    )
    return cogrouped.applyInArrow(
        lambda block, refs: _deduplicate_block(block, refs, window), _RESULT_SCHEMA
    )


def _materialize_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Materialize the documents, and return them with a ``block`` id plus the total text bytes."""
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, text string, size int, number long"
    split_df = texts_df.mapInArrow(partial(_split_into_blocks, block_bytes), schema)
    stored_df = store(split_df.withColumn("split", F.spark_partition_id()))
    total_bytes, blocks_per_partition = stored_df.agg(
        F.sum("size"), F.max("number") + 1
    ).first()
    block_id = (F.col("split") * (blocks_per_partition or 1) + F.col("number")).cast(
        "int"
    )
    return stored_df.select("doc_id", "text", block_id.alias("block")), total_bytes or 0


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count()
    for batch in batches:
        batch = batch.append_column(
            "size", pc.binary_length(batch["text"]).cast(pa.int32())
        )
        for part in cuts(batch["size"], block_bytes):
            yield batch[part].append_column(
                "number", pa.repeat(next(block_ids), len(batch[part]))
            )


def _build_index_entries(
    window: int, routes: RoutingTopology, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield index packets with each distinct window's key and earliest location in its block."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        bounds = [*run_starts(block_ids), len(block_ids)]
        for start, end in zip(bounds, bounds[1:]):
            block = batch[start:end].sort_by("doc_id")
            index = WindowIndex(block["doc_id"].to_numpy(), block["text"], window)
            order = np.argsort(index.firsts)
            window_starts = index.firsts[order]
            text_idx = index.text_at(window_starts)
            offsets = window_starts - index.words.bounds[text_idx]
            locations = [
                np.full(len(text_idx), block_ids[start]),
                index.ids[text_idx],
                offsets,
            ]
            fields = np.stack(
                [routes.node_of(index.second_hashes(window_starts)), *locations]
            )
            yield routes.pack(
                routes.node_of(block_ids[[start]]).item(), fields, index.keys[order]
            )


def _answer_and_relay(
    packets: DataFrame, routes: RoutingTopology, next_digit: int
) -> DataFrame:
    """Resolve matches locally at each node and forward the unmatched entries to the next hop.

    Match packets have no keys. They pass through unchanged until all entries reach their shards.
    """

    def process_packets(group: pa.Table) -> pa.Table:
        node = group["node"][0].as_py()
        has_keys = pc.binary_length(group["keys"]).to_numpy() > 0
        if not has_keys.any():
            return group
        fields, keys = unpack_packets(group.filter(has_keys))
        duplicates, earliest = _find_cross_block_duplicates(
            keys, block=fields[1], doc_id=fields[2]
        )
        readers = fields[1, duplicates]
        matches = np.vstack([routes.node_of(readers), readers, fields[1:, earliest]])
        outgoing = [routes.pack(node, matches[:, np.lexsort(matches[:0:-1])])]
        if next_digit < routes.digits:
            unmatched = np.delete(fields, duplicates, axis=1), np.delete(
                keys, duplicates
            )
            outgoing.append(routes.pack(node, *unmatched, next_digit))
        return pa.Table.from_batches([*outgoing, *group.filter(~has_keys).to_batches()])

    return group_round_robin(packets, "node").applyInArrow(
        process_packets, PACKET_SCHEMA
    )


def _find_cross_block_duplicates(
    keys: np.ndarray, block: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    """Find the entries whose key first occurs in another block, under a smaller document id.

    Returns two rows of indices: the duplicate entries, and the earliest entry matching each one.
    """
    order = np.argsort(keys)
    sizes = np.diff(np.append(run_starts(keys[order]), len(keys)))
    matches = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    matches = matches[np.lexsort((doc_id[matches], keys[matches]))]
    earliest = np.repeat(matches[sizes_to_offsets(sizes)[:-1]], sizes)
    is_cross_block = (block[matches] != block[earliest]) & (
        doc_id[matches] != doc_id[earliest]
    )
    return np.stack([matches, earliest])[:, is_cross_block]


def _merge_windows_into_ranges(packets: pa.Table, window: int) -> pa.Table:
    """Merge each ``reader`` block's overlapping or adjacent matched windows into word ranges."""
    matches = unpack_packets(packets)[0][1:]
    reader, block, doc_id, start = matches[:, np.lexsort(matches[::-1])]
    first_idx = run_starts(
        reader, block, doc_id, np.cumsum(np.diff(start, prepend=0) > window)
    )
    return pa.table(
        {
            "reader": reader[first_idx].astype(np.int32),
            "block": block[first_idx].astype(np.int32),
            "doc_id": doc_id[first_idx],
            "first": start[first_idx],
            "length": np.maximum.reduceat(start, first_idx) - start[first_idx] + window,
        }
    )


def _fetch_excerpts(
    blocks: DataFrame, stretches: DataFrame, words_per_task: int
) -> DataFrame:
    """Fetch the ``text`` of each word range in ``stretches``.

    A block is replicated once for every ``words_per_task`` words requested from it.
    """
    n_replicas = F.ceil(F.sum("length") / words_per_task).alias("copies")
    hot_blocks = store(stretches.groupBy("block").agg(n_replicas).filter("copies > 1"))
    replicas, requests = (
        look_up(df, hot_blocks, ["block"], "left")
        .fillna(1, "copies")
        .withColumn("copy", salt)
        for df, salt in (
            (blocks, F.expr("explode(sequence(block, block + int(copies) - 1))")),
            (stretches, F.expr("block + int(pmod(xxhash64(reader), copies))")),
        )
    )
    cogrouped = group_round_robin(replicas, "copy", "block").cogroup(
        group_round_robin(requests, "copy", "block")
    )
    return cogrouped.applyInArrow(
        _extract_block_excerpts, "reader int, doc_id long, text string"
    )


def _extract_block_excerpts(block: pa.Table, stretches: pa.Table) -> pa.Table:
    sources = block.filter(pc.is_in(block["doc_id"], stretches["doc_id"])).sort_by(
        "doc_id"
    )
    words = TokenizedTexts.of(sources["text"].combine_chunks())
    ids = sources["doc_id"].to_numpy()
    # For duplicate ids, extract the range from every matching text, clipped to that text's length.
    lower, upper = (
        ids.searchsorted(stretches["doc_id"], side) for side in ("left", "right")
    )
    stretches = stretches.take(np.repeat(np.arange(len(stretches)), upper - lower))
    text_idx = ranges(lower, upper - lower)
    starts = words.bounds[text_idx] + stretches["first"].to_numpy()
    lengths = np.clip(
        words.bounds[text_idx + 1] - starts, 0, stretches["length"].to_numpy()
    )
    excerpts = words.spell(ranges(starts, lengths), sizes_to_offsets(lengths))
    return stretches.select(["reader", "doc_id"]).append_column("text", excerpts)


def _deduplicate_block(block: pa.Table, excerpts: pa.Table, window: int) -> pa.Table:
    """Deduplicate a block against itself and its reference ``excerpts``."""
    block, excerpts = (
        table.select(["doc_id", "text"]).append_column(
            "own", pa.repeat(is_local, len(table))
        )
        for table, is_local in ((block, True), (excerpts, False))
    )
    has_id = pc.is_valid(block["doc_id"])
    sorted_texts = pa.concat_tables(
        [block.filter(has_id), excerpts.cast(block.schema)]
    ).sort_by("doc_id")
    null_id_texts = block.filter(pc.invert(has_id))
    return pa.concat_tables(
        _remove_matched_spans(texts, window) for texts in (sorted_texts, null_id_texts)
    )


def _remove_matched_spans(texts: pa.Table, window: int) -> pa.Table:
    ids = texts["doc_id"].fill_null(0).to_numpy()
    is_local = texts["own"].to_numpy()
    index = WindowIndex(ids, texts["text"].combine_chunks(), window)
    starts, lengths, source_idx = np.fromiter(
        index.long_factors(is_local), (np.int64, 3)
    ).T
    bounds = index.words.bounds
    coverage_deltas = np.bincount(starts, minlength=bounds[-1] + 1)
    coverage_deltas -= np.bincount(starts + lengths, minlength=bounds[-1] + 1)
    retained_positions = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    retained_bounds = retained_positions.searchsorted(bounds)
    spans = [starts - bounds[index.text_at(starts)], lengths, ids[source_idx]]
    result = {
        "doc_id": texts["doc_id"],
        "n_words": np.diff(bounds),
        "n_removed": np.diff(bounds - retained_bounds),
        "kept_text": index.words.spell(retained_positions, retained_bounds),
        "spans": pa.ListArray.from_arrays(
            pa.array(starts.searchsorted(bounds), pa.int32()),
            pa.StructArray.from_arrays(spans, type=_SPAN_TYPE),
        ),
    }
    return pa.table(result).filter(is_local)

"""A minimal acyclic transducer from words to token ids, in a file that can be memory-mapped.

Ids are emitted on the earliest arc where they are common to all words using that arc. Words with
the same suffix then lead to equivalent states, which are stored once (Mihov and Maurel, "Direct
Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from itertools import chain
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmill.llm.arrays import find, sizes_to_offsets, ranges

_NOTHING = 0
_NOT_FINAL = -1


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Compile a mapping of words to token ids into the bytes of a ``Lexicon`` file."""
    words = sorted(entries)
    ids = [entries[word] for word in words]
    outputs: dict[tuple[int, ...], int] = {(): _NOTHING}
    states: dict[tuple, int] = {}

    def intern_output(token_ids: tuple[int, ...]) -> int:
        return outputs.setdefault(token_ids, len(outputs))

    def build_state(start: int, end: int, depth: int, n_emitted: int) -> int:
        """Build the state for ``words[start:end]`` and return its id.

        The words share their first ``depth`` bytes and their first ``n_emitted`` token ids.
        """
        final_output, arcs = _NOT_FINAL, []
        if start < end and len(words[start]) == depth:
            final_output = intern_output(ids[start][n_emitted:])
            start = start + 1
        while start < end:
            label = words[start][depth]
            stop = bisect_right(words, label, start, end, key=itemgetter(depth))
            prefix = ids[start] if stop == start + 1 else commonprefix(ids[start:stop])
            arcs += (
                label,
                intern_output(prefix[n_emitted:]),
                build_state(start, stop, depth + 1, len(prefix)),
            )
            start = stop
        return states.setdefault((final_output, *arcs), len(states))

    build_state(0, len(words), 0, 0)
    keys = (
        state_id << 8 | label
        for state_id, state in enumerate(states)
        for label in state[1::3]
    )
    sections = {
        "finals": np.fromiter((state[0] for state in states), np.int32),
        "arc_keys": np.fromiter(keys, np.int64),
        "arc_outputs": np.fromiter(
            chain.from_iterable(state[2::3] for state in states), np.int32
        ),
        "arc_targets": np.fromiter(
            chain.from_iterable(state[3::3] for state in states), np.int32
        ),
        "output_bounds": sizes_to_offsets(np.fromiter(map(len, outputs), np.int64)),
        "output_ids": np.fromiter(chain.from_iterable(outputs), np.int32),
    }
    table = pa.table({name: [section] for name, section in sections.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that workers on the same machine share one copy.

    The start state is stored last. Each arc is keyed by ``state * 256 + byte``.
    """

    def __init__(self, path: str) -> None:
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        sections = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        self._finals = sections["finals"]
        self._keys = sections["arc_keys"]
        self._outputs = sections["arc_outputs"]
        self._targets = sections["arc_targets"]
        self._bounds = sections["output_bounds"]
        self._ids = sections["output_ids"]

    @property
    def state_count(self) -> int:
        return len(self._finals)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, their concatenated token ids, and their token counts.

        The traversal is vectorized across all words and consumes one byte per step.
        """
        sizes = pc.binary_length(words).to_numpy()
        data = np.frombuffer(
            b"".join(words.cast(pa.binary()).to_numpy(False)), np.uint8
        )
        offsets = sizes_to_offsets(sizes)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words))
        state = np.full(len(words), self.state_count - 1)
        emitted, depth = [np.empty((2, 0), np.int64)], 0
        while len(active):
            at_end = sizes[active] == depth
            final_output = self._finals[state[at_end]]
            is_known[active[at_end]] = final_output != _NOT_FINAL
            emitted.append(
                np.stack([active[at_end], final_output])[:, final_output > _NOTHING]
            )

            active, state = active[~at_end], state[~at_end]
            arc = find(self._keys, state << 8 | data[offsets[active] + depth])
            active, arc = active[arc >= 0], arc[arc >= 0]
            output = self._outputs[arc]
            state = self._targets[arc].astype(np.int64)
            emitted.append(np.stack([active, output])[:, output > _NOTHING])
            depth += 1

        word_outputs = np.hstack(emitted)
        word_outputs = word_outputs[:, is_known[word_outputs[0]]]
        word_idx, output = word_outputs[:, np.argsort(word_outputs[0], kind="stable")]
        lengths = self._bounds[output + 1] - self._bounds[output]
        counts = np.bincount(word_idx, lengths, len(words)).astype(np.int64)
        return (
            is_known,
            self._ids[ranges(self._bounds[output], lengths)],
            counts[is_known],
        )

"""Byte-level BPE tokenizer that encodes and decodes Arrow arrays."""

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tickscale.llm import arrays
from tickscale.llm.pretokenizer import Pretokenizer
from tickscale.llm.transducer import Transducer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maximum word length for vectorized merging; a longer word would stall the whole batch.
SHORT_WORD_BYTES = 64

# Vocabulary files store these bytes as the same code points and map the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class ByteBpe:
    """BPE tokenizer matching the `tokenizers` library without special tokens, padding or truncation."""

    def __init__(self, path: str | None = None):
        """Load a `tokenizers` JSON file, by default from the `TOKENIZER_DIR` directory."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocabulary = config["model"]["vocab"]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.pretokenizer = Pretokenizer(list(self._added))

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
        )

        id_to_bytes = {
            id_: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, id_ in vocabulary.items()
        }
        id_to_bytes |= {id_: token for token, id_ in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array, lexicon: Transducer | None = None) -> pa.Array:
        """Return the token ids for each text, encoding each distinct word only once."""
        words, text_offsets = self.pretokenizer.split(texts)
        word_indices, distinct_words = arrays.dictionary_encode(words)
        ids_per_word = self.encode_words(distinct_words, lexicon).take(word_indices)
        return arrays.to_list_array(
            ids_per_word.flatten(), ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def encode_words(
        self, words: pa.Array, lexicon: Transducer | None = None
    ) -> pa.Array:
        """Encode distinct words by lexicon lookup, falling back to BPE merges."""
        encoders = [self._added_ids, self._merge_short, self._merge_long]
        if lexicon is not None:
            encoders.insert(0, lexicon.look_up)
        pending = np.arange(len(words))
        encoded_indices = []
        results = []
        for encoder in encoders:
            matched, ids = encoder(words.take(pending))
            encoded_indices.append(pending[matched])
            results.append(ids.cast(pa.list_(pa.int32())))
            pending = np.delete(pending, matched)
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(encoded_indices))
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each id list. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        )
        data, offsets = arrays.flatten_bytes(tokens)
        text_offsets = offsets[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = arrays.bytes_to_arrow(data, text_offsets).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _added_ids(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        ids_by_index = {
            words.index(token).as_py(): [id_] for token, id_ in self._added.items()
        }
        ids_by_index.pop(-1, None)
        return np.array(list(ids_by_index), np.int64), pa.array(ids_by_index.values())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair has no merge rule."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_short(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Merge each short word's lowest-ranked pair in vectorized passes until no merge applies."""
        data, offsets = arrays.flatten_bytes(words)
        word_indices = np.flatnonzero(np.diff(offsets) <= SHORT_WORD_BYTES)
        lengths = np.diff(offsets)[word_indices]
        no_merge_rank = len(self._pairs)
        ids = self._byte_ids[data[arrays.concat_ranges(offsets[word_indices], lengths)]]
        ranks = self._ranks(ids, np.roll(ids, -1))
        finished = [(word_indices[:0], lengths[:0], ids[:0])]
        while len(word_indices):
            word_offsets = arrays.lengths_to_offsets(lengths)
            ranks[word_offsets[1:] - 1] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), word_offsets[:-1]
            )
            done = best_pairs >> 32 == no_merge_rank
            drop_mask = done.repeat(lengths)
            finished.append((word_indices[done], lengths[done], ids[drop_mask]))
            pos = best_pairs[~done] & 0xFFFFFFFF
            ids[pos] = self._merged[ranks[pos]]
            ranks[pos - 1] = self._ranks(ids[pos - 1], ids[pos])
            ranks[pos] = self._ranks(ids[pos], ids.take(pos + 2, mode="clip"))
            drop_mask[pos + 1] = True
            remaining = np.flatnonzero(~drop_mask)
            word_indices = word_indices[~done]
            lengths = lengths[~done] - 1
            ids, ranks = ids[remaining], ranks[remaining]
        word_indices, lengths, ids = map(np.concatenate, zip(*finished))
        return word_indices, arrays.to_list_array(
            ids, arrays.lengths_to_offsets(lengths)
        )

    def _merge_long(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        pair_ranks = (
            {pair: rank for rank, pair in enumerate(self._pairs)} if len(words) else {}
        )
        merged = [self._merge_by_heap(word, pair_ranks) for word in words.to_pylist()]
        return np.arange(len(words)), pa.array(merged)

    def _merge_by_heap(self, word: bytes, pair_ranks: dict[int, int]) -> list[int]:
        """Encode one word of any length in O(n log n). Id -1 marks tokens removed by a merge."""
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = [*range(1, len(word) + 1), -1]

        def get_rank(pos: int) -> int | None:
            return pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [id_ for id_ in ids if id_ >= 0]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and pretokenizer.get("use_regex", True)
        and not (config["normalizer"] or pretokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )

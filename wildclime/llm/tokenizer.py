"""Batched byte-level BPE that produces the same token ids as the ``tokenizers`` library.

Texts are split into chunks at guaranteed pre-token boundaries, and each distinct chunk in a batch
is encoded once. Most chunks are a plain word, which is a single pre-token. The rest fall back to
the library's pre-tokenizer, so edge cases follow its Unicode tables.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wildclime.llm.arrays import Ragged, lengths_to_offsets
from wildclime.llm.merges import MergeTable

# Larger batches re-encode fewer words, but memory usage is about 15 times this value.
CHUNK_BYTES = 8 << 20
# Split pattern for vocabularies that drop whitespace and use an end-of-word suffix.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD = r"^ ?\p{L}+$"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = dict(
    zip(
        _PRINTABLE_BYTES + _NON_PRINTABLE_BYTES,
        _PRINTABLE_BYTES + list(range(256, 256 + len(_NON_PRINTABLE_BYTES))),
    )
)
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class BatchTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file that can be serialized to executors.

    Special tokens in the text are mapped to their ids, as in the library, but none are inserted.
    Raises `ValueError` if the file has steps for which matching output cannot be guaranteed.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        settings_json = Path(path).read_text(encoding="utf-8")
        settings = json.loads(settings_json)
        hf_tokenizer = Tokenizer.from_str(settings_json)
        self._keeps_spaces = _validate_settings(settings)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        model = settings["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids, self._last_byte_ids = (
            np.array(
                [vocab[chr(_BYTE_TO_UNICODE[byte]) + suffix] for byte in range(256)],
                np.int32,
            )
            for suffix in ("", word_suffix)
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, token_ids = self._encode_chunks(texts)
        return np.diff(
            lengths_to_offsets(token_ids.lengths[chunks.values])[chunks.offsets]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        chunks, token_ids = self._encode_chunks(texts)
        ordered_ids = Ragged.from_binary(
            token_ids.to_binary().take(chunks.values), np.int32
        )
        return ordered_ids.joined(chunks.offsets)

    def _encode_chunks(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text as indices into the distinct chunks, and those chunks' token ids."""
        rows = Ragged.from_binary(texts)
        boundaries = self._chunk_edges(rows)
        chunks = Ragged(rows.values, boundaries).to_binary().dictionary_encode()
        unique_chunks = chunks.dictionary.cast(pa.string())
        is_plain, words = self._plain_words(unique_chunks)
        is_special = pc.is_in(
            unique_chunks, pa.array(list(self._special), pa.string())
        ).to_numpy(False)
        chunk_types = np.where(is_special, 2, ~is_plain)
        splits = [
            self._pretokens(chunk)
            for chunk in unique_chunks.filter(chunk_types == 1).to_pylist()
        ]
        pretokens = pa.array(
            [pretoken for split in splits for pretoken in split], pa.binary()
        )
        special_ids = [
            self._special[chunk]
            for chunk in unique_chunks.filter(is_special).to_pylist()
        ]
        ids_by_type = [
            self._merge(words.filter(~is_special[is_plain])),
            self._merge(pretokens).joined(
                lengths_to_offsets([len(split) for split in splits])
            ),
            Ragged(np.array(special_ids, np.int32), np.arange(len(special_ids) + 1)),
        ]
        index_map = np.empty(len(chunk_types), np.int32)
        index_map[np.argsort(chunk_types, kind="stable")] = np.arange(len(chunk_types))
        chunk_idx = Ragged(
            index_map[chunks.indices.to_numpy()],
            np.searchsorted(boundaries, rows.offsets),
        )
        return chunk_idx, Ragged.stack(ids_by_type)

    def _chunk_edges(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets that are pre-token boundaries regardless of context.

        These occur between an ASCII letter and a following ASCII non-letter, and before a space
        that is followed by a non-whitespace character.
        """
        data = texts.values.copy()
        special_spans = list(self._special_spans(texts))
        for start, end in special_spans:
            data[start:end] = ord("\n")
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
        is_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == 0x20) & is_non_space[1:]
        is_boundary[texts.offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: Ragged) -> Iterator[tuple[int, int]]:
        if self._special:
            longest_first = sorted(self._special, key=len, reverse=True)
            pattern = re.compile(
                b"|".join(re.escape(token.encode()) for token in longest_first)
            )
            for start, end in zip(
                texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()
            ):
                yield from (
                    match.span() for match in pattern.finditer(texts.values, start, end)
                )

    def _plain_words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the plain-word chunks, and their pre-tokens.

        A plain word is only letters and an optional leading space, before and after normalization.
        """
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            False, writable=True
        )
        words = chunks.filter(is_plain)
        if not self._keeps_spaces:
            words = pc.ascii_ltrim(words, " ")
        if self._normalizer and len(words):
            words = self._normalized(words)
            is_still_plain = pc.match_substring_regex(words, _PLAIN_WORD)
            is_plain[is_plain.nonzero()], words = is_still_plain.to_numpy(
                False
            ), words.filter(is_still_plain)
        return is_plain, words

    def _normalized(self, words: pa.Array) -> pa.Array:
        """Normalize words in batches, skipping those that no supported normalizer would change."""
        may_change = pc.match_substring_regex(words, "[^ a-z]")
        candidates = words.filter(may_change)
        batch_offsets = np.append(
            np.arange(0, len(candidates), 1000), len(candidates)
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, candidates), "|"
        ).to_pylist()
        normalized = pa.array(
            [self._normalizer.normalize_str(text) for text in joined], pa.string()
        )
        return pc.replace_with_mask(
            words, may_change, pc.split_pattern(normalized, "|").flatten()
        )

    def _pretokens(self, chunk: str) -> list[bytes]:
        if self._normalizer:
            chunk = self._normalizer.normalize_str(chunk)
        pretokens = self._pre_tokenizer.pre_tokenize_str(chunk)
        return [
            pretoken.translate(_UNICODE_TO_BYTE).encode("latin-1")
            for pretoken, _ in pretokens
        ]

    def _merge(self, array: pa.Array) -> Ragged:
        pretokens = Ragged.from_binary(array)
        symbols = self._byte_ids[pretokens.values]
        last_idx = pretokens.offsets[1:] - 1
        symbols[last_idx] = self._last_byte_ids[pretokens.values[last_idx]]
        return self._merges.apply(Ragged(symbols, pretokens.offsets))


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _validate_settings(settings: dict) -> bool:
    """Reject steps incompatible with chunking. Return whether words keep their leading space."""
    model = settings["model"]
    *split_steps, last_step = _flatten_steps(
        settings["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    keeps_spaces = last_step.get("use_regex", True)
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if not keeps_spaces:
        allowed_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model.get("type") == "BPE" and not any(map(model.get, model_options)),
        "pre_tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if keeps_spaces else [word_split]),
        "normalizer": all(
            step in allowed_normalizers
            for step in _flatten_steps(settings["normalizer"], "normalizers")
        ),
        "added_tokens": not any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        ),
    }
    for component, is_supported in supported.items():
        if not is_supported:
            raise ValueError(f"the tokenizer's {component} is not supported")
    return keeps_spaces

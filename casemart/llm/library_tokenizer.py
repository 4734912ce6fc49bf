"""Encode arrays of texts using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from casemart.llm import ragged, tasks
from casemart.llm.piece_cache import PieceCache

# Limit the batch size: the library's encodings use about 100x the memory of the input text.
BYTES_PER_CALL = 64 << 10
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class LibraryTokenizer:
    """Callable that encodes texts as lists of token ids. Every executor needs access to ``path``.

    No special tokens are added, and truncation and padding are disabled. With
    ``specials_as_text``, special tokens that appear in the input are encoded as ordinary text.
    """

    path: str
    specials_as_text: bool = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return _get_encoder(self).encode(texts)


class _Encoder:
    """Tokenizer wrapper that caches per-word encodings when words are tokenized independently."""

    def __init__(self, config: LibraryTokenizer):
        # Spark already runs one task per core, so disable the library's parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(config.path)
        tokenizer.encode_special_tokens = config.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()

        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        added_token_texts = pa.array(
            [token.content for token in added_tokens], pa.string()
        )
        self._unsafe_leads = _WHITESPACE_LEAD_BYTES + b"".join(
            t.content.encode()[:1] for t in added_tokens
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        words_are_independent = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and self._safe_cuts(added_token_texts).sum() == len(added_tokens)
        )
        self._cache = PieceCache(self._encode_whole) if words_are_independent else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return self._encode_whole(texts)
        return self._cache.encode(texts, self._safe_cuts(texts))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.large_string())
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in tasks.text_slices(texts, BYTES_PER_CALL):
            strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def _safe_cuts(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the bytes before which the byte-level pre-tokenizer always splits.

        These split points hold in any context: the start of a text, the last space or newline
        before a word, and punctuation after a letter.
        """
        data, offsets = ragged.flat_bytes(texts)
        content = data.tobytes()

        def match_bytes(byte_values: bytes) -> np.ndarray:
            lookup_table = bytes(byte in byte_values for byte in range(256))
            return np.frombuffer(content.translate(lookup_table), bool)

        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = (
            match_bytes(b" \n")[:-1] & ~match_bytes(self._unsafe_leads)[1:]
        )
        # Ignore matches on a text's last byte, where the lookahead crosses into the next text.
        split_mask[offsets - 1] = False
        split_mask[1:-1] |= (
            match_bytes(string.ascii_letters.encode())[:-1] & match_bytes(b".,;:!?")[1:]
        )
        split_mask[offsets] = True
        return split_mask[:-1]


_get_encoder = cache(_Encoder)

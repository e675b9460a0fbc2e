"""A common interface to `tokenizers` (.json) and `sentencepiece` (.model) files, for use on executors.

No BOS, EOS or padding tokens are added, and nothing is truncated. Special tokens in the input text
follow the underlying library's default behavior.
"""

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from starmart.llm.workers import lengths_to_offsets, split_words

# Limits for each Python worker's word-to-token-ids cache (about 80 MB). Longer words are not cached.
MEMO_WORDS = 2_000_000
MEMO_WORD_BYTES = 32

_IDS = pa.large_list(pa.uint32())
_SPACING_PROBE = " It's  a\tProbe,\n\n12 3\r\nof \u0301white\x0bspace\x0c. Σ ΑΣ (end) "


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. Serialized with each task, so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read `name` from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _ENCODERS:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_ENCODERS)}: {path}"
            )
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file contents and the library version."""
        return hashlib.sha256(
            _ENCODERS[self.suffix].release.encode() + self.content
        ).hexdigest()

    def encoder(self) -> "PieceEncoder | JsonEncoder":
        """Return the loaded tokenizer, which is cached and shared by tasks on the same Python worker."""
        return _load_encoder(self)


class PieceEncoder:
    release = f"sentencepiece {sentencepiece.__version__}"

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def normalise(self, text: str) -> str:
        """Return a normalized form of `text`. Texts with the same form have the same token ids."""
        return self._model.normalize(text)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be non-null."""
        return pa.array([self._model.encode(text) for text in texts.to_pylist()], _IDS)


class JsonEncoder:
    """An encoder for Hugging Face `tokenizers` files, with per-word caching if the tokenizer discards whitespace.

    A word's ids are then independent of context, so each distinct word is encoded once, which is several times faster.
    """

    release = f"tokenizers {tokenizers.__version__}"

    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._specials = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]
        self._memo_words = pa.array([], pa.string())
        self._memo_ids = pa.array([], _IDS)
        probe = " ".join([_SPACING_PROBE, *self._specials])
        self._by_word = (
            self._encode_each([probe]).flatten()
            == self._encode_each(probe.split()).flatten()
        )

    def normalise(self, text: str) -> str:
        """Return a normalized form of `text`. Texts with the same form have the same token ids.

        Special tokens are matched before the normalizer runs, so text containing one is not normalized.
        """
        if self._model.normalizer is None or any(
            token in text for token in self._specials
        ):
            return f"raw {text}"
        return f"normalised {self._model.normalizer.normalize_str(text)}"

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be non-null."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = split_words(texts)
        ids_per_word = self._encode_words(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        token_offsets = lengths_to_offsets(
            pc.list_value_length(ids_per_word).to_numpy()
        )
        return pa.LargeListArray.from_arrays(
            token_offsets[words.offsets], ids_per_word.flatten()
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [
                enc.ids
                for enc in self._model.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            _IDS,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using the cache. Cached words are looked up in `words`, to hash the smaller side."""
        positions = pc.index_in(self._memo_words, value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_each(new_words.to_pylist())
        ids = pa.concat_arrays([self._memo_ids.filter(positions.is_valid()), new_ids])
        if len(self._memo_words) < MEMO_WORDS:
            is_cacheable = pc.less_equal(pc.binary_length(new_words), MEMO_WORD_BYTES)
            self._memo_words = pa.concat_arrays(
                [self._memo_words, new_words.filter(is_cacheable)]
            )
            self._memo_ids = pa.concat_arrays(
                [self._memo_ids, new_ids.filter(is_cacheable)]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


_ENCODERS = {".json": JsonEncoder, ".model": PieceEncoder}


@lru_cache(maxsize=2)
def _load_encoder(file: TokenizerFile) -> PieceEncoder | JsonEncoder:
    return _ENCODERS[file.suffix](file.content)

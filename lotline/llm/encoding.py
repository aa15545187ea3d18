"""Texts to token ids with a `tokenizers` file, at the speed of a look-up for words seen before."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Marks that may follow a word.
_MARKS = ".,;:!?*%$&#|)"
#: Longer words are encoded anew each time: in scripts without spaces, a "word" can be a whole text.
LONGEST_KEPT = 40
_PROBE = "Word,  other\nÉTÉ word. It's 12 <b>x</b>\n\nWord*** können!! a | b\t c"


class _Spelling(dict):
    """How a tokenizer's model spells each letter, by code point; for `str.translate`.

    `APART` stands for a letter that the tokenizer takes apart, such as one whose lower case has a separate dot.
    """

    APART = " "

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = chr(code)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            text = pieces[0][0] if len(pieces) == 1 else self.APART
        self[code] = text
        return text


class _Words(dict):
    """Ids of words as bytes. A run of letters goes straight to the tokenizer's model, and marks after it apart.

    `forget` drops the words that were not used since it was last called.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self.tokenizer, self.type, self.older = tokenizer, dtype.char, {}
        self.spelling, self.tokenize = _Spelling(tokenizer), tokenizer.model.tokenize

    def forget(self) -> None:
        self.older = self.copy()
        self.clear()

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is not None:
            self[word] = ids
            return ids
        spelled = word.translate(self.spelling) if word.isalpha() and is_normalized("NFC", word) else _Spelling.APART
        if _Spelling.APART not in spelled and word:
            if spelled != word and spelled.isascii():
                ids = self[spelled]  # the same word in lower case
            else:
                ids = array(self.type, [token.id for token in self.tokenize(spelled)]).tobytes()
        elif (stem := word.rstrip(_MARKS)) != word and stem.isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = array(self.type, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes columns of text; every text's ids end with `end_id`.

    Some tokenizers drop white space and encode each word by itself. With those, words are looked up once known, and
    about `max_words` are remembered, those used last; other tokenizers get each text whole. Ids are the same either way.
    """

    def __init__(self, path: str, end_id: int, max_words: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.end = np.array([end_id], self.dtype).tobytes()
        self.words = _Words(self.tokenizer, self.dtype)
        self.by_word = self._whole([_PROBE])[0] == b"".join(self.words[word] for word in _PROBE.split())

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column in one array, and where each text's ids begin, with the end of the last."""
        texts = pc.fill_null(texts, "")
        if self.by_word:
            if len(self.words) > self.max_words // 2:
                self.words.forget()
            split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            words, counts = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy()
            found = list(map(self.words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)))
            picked = words.indices.to_numpy()
        else:
            found, picked, counts = self._whole(texts.to_pylist()), np.arange(len(texts)), np.ones(len(texts), np.int32)
        # Each text is followed by its end id, taken as one more word.
        found.append(self.end)
        last_words = np.cumsum(counts, dtype=np.int64)
        picked = np.insert(picked, last_words, len(found) - 1)
        lengths = np.fromiter(map(len, found), np.int32, len(found)) // self.dtype.itemsize
        begins = np.cumsum(lengths, dtype=np.int32) - lengths
        per_word = lengths[picked]
        ends = np.cumsum(per_word, dtype=np.int64)
        source = np.repeat((begins[picked] - (ends - per_word)).astype(np.int32), per_word)
        source += np.arange(len(source), dtype=np.int32)
        ids = np.frombuffer(b"".join(found), self.dtype)[source]
        return ids, np.concatenate([[0], ends[last_words + np.arange(len(counts))]]).astype(np.int64)


@lru_cache(maxsize=2)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """One per worker process, so that later tasks find its words known."""
    return TextEncoder(path, end_id)

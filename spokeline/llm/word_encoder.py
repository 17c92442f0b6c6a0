"""Encode texts with the word tokenizer, asking the ``tokenizers`` library once per distinct word.

That tokenizer lower-cases a text, cuts it into words, digits and runs of
signs, drops white space and then merges letters within each cut alone. A
text's ids are therefore the ids of its space-separated chunks, one after
another. Each Python worker remembers chunks it has met, up to a bound in
bytes, so only new ones go to the library.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np

REMEMBERED_BYTES = 96 << 20
#: What a remembered chunk takes beside its letters and ids: two objects and its place in the table.
CHUNK_BYTES = 190
WORDS_PER_CALL = 24
#: The pattern by which the tokenizer cuts texts.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        if CUTS not in str(self._tokenizer.pre_tokenizer):
            raise ValueError("not the word tokenizer: it cuts texts by another pattern")
        # Plain lower-case words need neither normalising nor cutting.
        self._words = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        self._words.normalizer = normalizers.Sequence([])
        self._words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # To the tokenizer an underscore is a sign, and so are the separators that Python takes for white space.
        self._signs_meet = re.compile(r"[.,](?<=(?:[^\w\s]|[_\x1c-\x1f])[.,])").search
        self._known: dict[str, bytes] = {}
        self._held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, in order."""
        if self._held > REMEMBERED_BYTES:
            self._known, self._held = {}, 0
        known = self._known
        chunks = [self._chunks(text) for text in texts]
        new = {chunk for found in chunks for chunk in found if chunk not in known}
        self._learn(new)
        self._held += sum(CHUNK_BYTES + len(chunk) + len(known[chunk]) for chunk in new)
        return [b"".join(map(known.__getitem__, found)) for found in chunks]

    def _chunks(self, text: str) -> list[str]:
        """Split at spaces and, where they stand alone, before commas and full stops."""
        # Excluded are special tokens, letters that libraries lower in two ways, and letters that normalising splits into letter and sign.
        plain = "<|" not in text and "İ" not in text and "Σ" not in text and unicodedata.is_normalized("NFC", text)
        if plain:
            text = text.lower()
        text = text.replace("\n", " ")
        if plain and not self._signs_meet(text):
            text = text.replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")

    def _learn(self, new: set[str]) -> None:
        words = [chunk for chunk in new if chunk.isalpha() and chunk == chunk.lower() and unicodedata.is_normalized("NFC", chunk)]
        for start in range(0, len(words), WORDS_PER_CALL):
            group = words[start:start + WORDS_PER_CALL]
            found = self._words.encode(" ".join(group), add_special_tokens=False)
            of, ids = found.word_ids, np.array(found.ids, "<u4").tobytes()
            ends = [4 * i for i in range(1, len(of)) if of[i] != of[i - 1]] + [len(ids)]
            if len(ends) != len(group):
                raise ValueError(f"the tokenizer joined or split words among {group}")
            self._known.update(zip(group, map(lambda a, b: ids[a:b], [0, *ends], ends)))
        others = list(new.difference(words))
        self._known.update((chunk, np.array(found.ids, "<u4").tobytes()) for chunk, found in
                           zip(others, self._tokenizer.encode_batch(others, add_special_tokens=False)))

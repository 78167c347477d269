"""Token ids of texts under the byte-level vocabulary, whatever the text holds."""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The vocabulary file that a folder of tokenizers is expected to hold, with the same vocabulary as JSON beside it.
RANKS = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits text before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The vocabulary's own mark for the end of a text, which the rank file leaves out.
END_MARK = {"<|endoftext|>": 50256}


class Vocabulary:
    """Encodes texts with tiktoken, four times as fast as the tokenizers library.

    The fast splitter gives up on runs of some hundred thousand blanks; such texts
    are encoded with the JSON file of the same vocabulary, to the same ids.
    """

    def __init__(self, ranks: str):
        self.ranks = Path(ranks)
        known = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, self.ranks.read_bytes().splitlines())}
        self.fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=known, special_tokens=END_MARK)

    @cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_file(str(self.ranks.with_suffix(".json")))

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """Ids of a text, followed by ``end``; the end mark written out in the text is one token."""
        try:
            ids = self.fast.encode(text or "", allowed_special="all")
        except ValueError:
            ids = self.patient.encode(text, add_special_tokens=False).ids
        return np.array([*ids, end], dtype=np.uint16)


@lru_cache(maxsize=1)
def vocabulary(ranks: str) -> Vocabulary:
    """The vocabulary of a rank file, read once in each Python process."""
    return Vocabulary(ranks)

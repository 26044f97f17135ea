"""Vectors of words, worked out once for each distinct word that a task meets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class WordVectors(dict):
    """Numbers words in the order they are met; row n of ``values`` is word n's vector.

    It forgets all words once there are more than ``limit``, so memory is
    bounded by that and the words of one text.
    """

    def __init__(self, vector: Callable[[str], np.ndarray], width: int, limit: int = 100_000):
        super().__init__()
        self.vector, self.limit = vector, limit
        self.values = np.zeros((1024, width), np.float32)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        if number == len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[number] = self.vector(word)
        return number

    def numbers(self, words: Sequence[str]) -> np.ndarray:
        """The number of each word of one text. Look its vectors up before asking for the next text's."""
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

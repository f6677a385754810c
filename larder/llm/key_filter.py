"""A size-bounded Bloom filter for dropping non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

# Caps the filter at 32 MiB. Beyond that, more keys only raise the false positive rate.
MAX_WORDS = 2**22


@dataclass(frozen=True)
class KeyFilter:
    """Blocked Bloom filter. Each key, a well-mixed 64-bit hash, sets three bits in one word."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "KeyFilter":
        num_words = min(2 ** (4 * df.count()).bit_length(), MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(({column} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
        nonzero_words = (
            df.groupBy(expr(f"({column} >> 18) & {num_words - 1}").alias("word"))
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        words = self.words[(keys >> 18) & (len(self.words) - 1)]
        hits = (
            (words >> (keys & 63))
            & (words >> (keys >> 6 & 63))
            & (words >> (keys >> 12 & 63))
        )
        return (hits & 1).astype(bool)

"""Document fingerprinting by winnowing, implemented entirely with column expressions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Each k-gram of tokens gets a Karp-Rabin rolling hash, and the minimum of each window of w
hashes is kept with its position, taking the rightmost on ties. Two texts that share a passage of
w + k - 1 tokens therefore share a hash from that passage, while matches shorter than k tokens are
ignored as noise. A fingerprint depends only on its own text, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName, as_column
from tripmill.llm.columns import (
    WHITESPACE_PATTERN,
    let,
    fold_sliding_windows,
    token_hashes,
)

# The rolling hash is a polynomial in BASE modulo this prime, so a product of two hashes fits in 64 bits.
MODULUS = 2**31 - 1
BASE = 1_000_003

MAX_POSITION = 2**32 - 1


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints text by hashing k-grams of ``gram`` tokens and keeping at least one per ``window`` hashes.

    Text is split on the ``separator`` pattern, and tokens are compared case-insensitively. An empty
    separator tokenizes by character, which suits scripts without spaces.
    """

    gram: int = 5
    window: int = 8
    separator: str = WHITESPACE_PATTERN

    def __post_init__(self) -> None:
        if self.gram < 1 or self.window < 1:
            raise ValueError("gram and window must be positive")

    @property
    def guarantee(self) -> int:
        """The minimum length, in tokens, at which a shared passage is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint as an ordered array of structs: zero-based token ``position`` and ``hash``.

        Null or blank text has no entries. Text shorter than one k-gram is hashed whole, and text shorter
        than a full window keeps its minimum hash, so any other text has at least one entry.
        """
        hashes = let(
            F.transform(
                token_hashes(text, self.separator), lambda token: F.pmod(token, MODULUS)
            ),
            self._roll,
        )
        # Pack the inverted position into the low 32 bits, so the minimum key is the rightmost minimum hash.
        keys = F.transform(
            hashes,
            lambda hash_value, position: F.shiftleft(hash_value, 32)
            + (MAX_POSITION - position),
        )
        return F.transform(
            F.array_distinct(let(keys, self._least_per_window)),
            lambda key: F.struct(
                (MAX_POSITION - key.bitwiseAND(MAX_POSITION))
                .cast("int")
                .alias("position"),
                F.shiftright(key, 32).cast("int").alias("hash"),
            ),
        )

    def _roll(self, tokens: Column) -> Column:
        def combine_hashes(left: Column, right: Column, right_length: int) -> Column:
            return (left * pow(BASE, right_length, MODULUS) + right) % MODULUS

        full_text_hash = F.aggregate(
            tokens,
            F.lit(0).cast("long"),
            lambda acc, token: combine_hashes(acc, token, 1),
        )
        is_short = F.size(tokens).between(1, self.gram - 1)
        return F.when(is_short, F.array(full_text_hash)).otherwise(
            fold_sliding_windows(tokens, self.gram, combine_hashes)
        )

    def _least_per_window(self, keys: Column) -> Column:
        is_short = F.size(keys).between(1, self.window - 1)
        window_minima = fold_sliding_windows(
            keys, self.window, lambda left, right, _: F.least(left, right)
        )
        return F.when(is_short, F.array(F.array_min(keys))).otherwise(window_minima)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    left_hashes = as_column(left)["hash"]
    right_hashes = as_column(right)["hash"]
    jaccard = F.try_divide(
        F.size(F.array_intersect(left_hashes, right_hashes)),
        F.size(F.array_union(left_hashes, right_hashes)),
    )
    return F.coalesce(jaccard, F.lit(1.0))


def shared_hash_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return each ``hash`` common to both fingerprints, with its first ``left`` and ``right`` position."""

    def tag_side(fingerprint: ColumnOrName, sign: int) -> Column:
        return F.transform(
            fingerprint,
            lambda entry: F.struct(
                entry["hash"].alias("hash"),
                ((entry["position"] + 1) * sign).alias("place"),
            ),
        )

    def find_matches(entries: Column) -> Column:
        def match_with_next(entry: Column, index: Column) -> Column:
            next_entry = F.get(entries, index + 1)
            return F.when(
                (entry["hash"] == next_entry["hash"])
                & (entry["place"] < 0)
                & (next_entry["place"] > 0),
                F.struct(
                    (-entry["place"] - 1).alias("left"),
                    (next_entry["place"] - 1).alias("right"),
                    entry["hash"].alias("hash"),
                ),
            )

        return F.sort_array(F.array_compact(F.transform(entries, match_with_next)))

    # Negate left positions so that sorting makes the first left and right occurrences of each hash adjacent.
    return let(
        F.sort_array(F.concat(tag_side(left, -1), tag_side(right, 1))), find_matches
    )


def as_text(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint,
        lambda entry: F.concat(entry["position"], F.lit(":"), F.hex(entry["hash"])),
    )
    return F.array_join(pairs, ",")

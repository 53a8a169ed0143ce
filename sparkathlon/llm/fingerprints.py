"""Document fingerprinting with polynomial prefix hashes.

A text's fingerprint is the array of hashes of all its prefixes. The hash of any span takes two lookups, so spans of
any length are compared in constant time, and a binary search finds the longest common extension of two texts from any
pair of offsets. The hash of the full text serves as the printable digest.

Offsets are zero-based, and offsets and lengths are in code points. Null text is treated as an empty string. The hashes
are not cryptographic: two different spans collide with probability about 2**-93, unless the input is adversarial.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.llm.frames import unpack_row, pack_row
from sparkathlon.llm.words import chunks

# Three (prime, base) pairs. Primes below 2**31 keep products and long sums from overflowing 64 bits.
HASH_PARAMS = (
    (2_147_483_647, 1_103_515_245),
    (2_147_483_629, 1_664_525_011),
    (2_147_483_587, 1_234_567_891),
)
CHUNK_BYTES = 2**19


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` via floor division, which is several times faster in NumPy for a constant divisor."""
    return values - values // prime * prime


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        next_powers = powers[: count - len(powers)] * pow(base, len(powers), prime)
        powers = np.concatenate([powers, _fast_mod(next_powers, prime)])
    return powers


class PowerTables:
    """Cache of the powers of each base and its modular inverse, grown on demand."""

    def __init__(self) -> None:
        self._size = 0
        self._tables: list[tuple[np.ndarray, np.ndarray]] = []

    def up_to(self, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if size >= self._size:
            self._size = size + size // 4 + 1
            self._tables = [
                tuple(
                    _powers(factor, prime, self._size).astype(np.uint32)
                    for factor in (base, pow(base, -1, prime))
                )
                for prime, base in HASH_PARAMS
            ]
        return self._tables


class PrefixHashes:
    """Modular prefix hash arrays for a batch of texts. Every method is vectorized and returns one result per text."""

    def __init__(
        self, texts: pa.Array, power_tables: PowerTables | None = None
    ) -> None:
        strings = texts.fill_null("").to_pylist()
        self.lengths = np.array([len(text) for text in strings], np.int64)
        self._firsts = np.cumsum(self.lengths) - self.lengths
        # Add 1 to each code point so that a trailing NUL changes the hash.
        symbols = (
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(np.uint64)
            + 1
        )
        self._tables = (power_tables or PowerTables()).up_to(len(symbols))
        self._prefixes = np.zeros((len(HASH_PARAMS), len(symbols) + 1), np.uint64)
        for prefix, (prime, _), (powers, _) in zip(
            self._prefixes, HASH_PARAMS, self._tables
        ):
            np.cumsum(
                _fast_mod(symbols * powers[: len(symbols)], prime), out=prefix[1:]
            )

    def span(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Hash one span of each text, returning one row per modulus."""
        offsets = self._firsts + starts
        return np.stack(
            [
                (prefix[offsets + lengths] - prefix[offsets])
                % prime
                * inverse_powers[offsets]
                % prime
                for prefix, (prime, _), (_, inverse_powers) in zip(
                    self._prefixes, HASH_PARAMS, self._tables
                )
            ]
        )

    def digests(self) -> list[str]:
        """Encode each text's length and full hash as a 32-character hex digest."""
        parts = np.vstack(
            [self.lengths.astype(np.uint64), self.span(0, self.lengths)]
        ).T.astype(">u4")
        return [row.tobytes().hex() for row in parts]

    def extension(
        self,
        starts: np.ndarray | int,
        other: PrefixHashes,
        other_starts: np.ndarray | int,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension length of each text pair, forward or backward from the given offsets."""
        max_lengths = (
            (starts, other_starts)
            if backward
            else (self.lengths - starts, other.lengths - other_starts)
        )
        high = np.minimum(*max_lengths)
        low = np.zeros_like(high)
        while (low < high).any():
            length = (low + high + 1) // 2
            shift = length if backward else 0
            matches = (
                self.span(starts - shift, length)
                == other.span(other_starts - shift, length)
            ).all(axis=0)
            low = np.where(matches, length, low)
            high = np.where(matches, high, length - 1)
        return low

    def likeness(self, other: PrefixHashes) -> np.ndarray:
        """Return the fraction of the longer text covered by the common prefix and suffix; 1 only for equal texts."""
        prefix_length = self.extension(0, other, 0)
        suffix_length = self.extension(
            self.lengths, other, other.lengths, backward=True
        )
        overlap = np.minimum(
            prefix_length + suffix_length, np.minimum(self.lengths, other.lengths)
        )
        max_length = np.maximum(self.lengths, other.lengths)
        return np.where(max_length > 0, overlap / np.maximum(max_length, 1), 1.0)


def _text(column: ColumnOrName) -> Column:
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def with_fingerprints(
    df: DataFrame, others: Mapping[str, ColumnOrName] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text`` and compare it with the named text columns in ``others``.

    Each entry adds ``<name>_fingerprint`` and ``near_<name>``, the similarity from :meth:`PrefixHashes.likeness`.
    Existing columns with these names are replaced. Rows are processed independently, with no shuffle or filtering.
    Null texts are treated as empty, and two empty texts have similarity 1. A task needs about 60 bytes of memory per
    code point of its longest text. Empty input returns no rows.
    """
    others = dict(others or {})
    fields = {"fingerprint": "string"}
    for name in others:
        fields |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}

    def compute_fingerprints(*texts: pa.Array) -> pa.Array:
        power_tables = PowerTables()
        results = []
        for chunk in chunks(texts[0], CHUNK_BYTES):
            text_hashes = PrefixHashes(texts[0][chunk], power_tables)
            columns = [text_hashes.digests()]
            for column in texts[1:]:
                other_hashes = PrefixHashes(column[chunk], power_tables)
                columns += [other_hashes.digests(), text_hashes.likeness(other_hashes)]
            results.append(
                pa.StructArray.from_arrays(list(map(pa.array, columns)), list(fields))
            )
        return pa.concat_arrays(results)

    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    result_col = F.arrow_udf(compute_fingerprints, schema)(
        *map(_text, ["text", *others.values()])
    )
    fingerprinted_df = df.select(pack_row(), result_col.alias("found"))
    return unpack_row(fingerprinted_df, {name: F.col("found")[name] for name in fields})


def _apply_pairwise(
    func: Callable[..., np.ndarray],
    result_type: str,
    texts: list[Column],
    *int_cols: Column,
) -> Column:
    """Apply ``func`` to the prefix hashes of two text columns and to ``int_cols``; null if any integer is null."""

    def apply_batch(left: pa.Array, right: pa.Array, *int_arrays: pa.Array) -> pa.Array:
        power_tables = PowerTables()
        results = [
            func(
                PrefixHashes(left[chunk], power_tables),
                PrefixHashes(right[chunk], power_tables),
                *(column[chunk].fill_null(0).to_numpy() for column in int_arrays),
            )
            for chunk in chunks(left, CHUNK_BYTES)
        ]
        null_mask = np.any(
            [column.is_null().to_numpy(zero_copy_only=False) for column in int_arrays],
            axis=0,
        )
        return pa.array(np.concatenate(results), mask=null_mask)

    return F.arrow_udf(apply_batch, result_type)(
        *texts, *(int_col.cast("long") for int_col in int_cols)
    )


def spans_equal(
    left: ColumnOrName,
    left_start: ColumnOrName,
    right: ColumnOrName,
    right_start: ColumnOrName,
    length: ColumnOrName,
) -> Column:
    """Return whether two spans of the given length are equal; false if either is out of bounds."""

    def compare_spans(
        a: PrefixHashes, b: PrefixHashes, i: np.ndarray, j: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        in_bounds = (np.minimum(np.minimum(i, j), size) >= 0) & (
            size <= np.minimum(a.lengths - i, b.lengths - j)
        )
        return in_bounds & (
            a.span(i * in_bounds, size * in_bounds)
            == b.span(j * in_bounds, size * in_bounds)
        ).all(axis=0)

    return _apply_pairwise(
        compare_spans,
        "boolean",
        [_text(left), _text(right)],
        *map(as_column, (left_start, right_start, length)),
    )


def common_prefix_length(
    left: ColumnOrName,
    left_start: ColumnOrName,
    right: ColumnOrName,
    right_start: ColumnOrName,
) -> Column:
    """Return the common prefix length, in code points, from the given offsets; 0 if either is out of bounds."""

    def compute_prefix_length(
        a: PrefixHashes, b: PrefixHashes, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        in_bounds = (np.minimum(i, j) >= 0) & (i <= a.lengths) & (j <= b.lengths)
        return in_bounds * a.extension(i * in_bounds, b, j * in_bounds)

    return _apply_pairwise(
        compute_prefix_length,
        "long",
        [_text(left), _text(right)],
        as_column(left_start),
        as_column(right_start),
    )

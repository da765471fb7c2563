"""Hash digests for comparing sequences of any length without collecting them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

_SEEDS = (1, 2, 3)


def sequence_digest(position: Column | str, element: Column | str) -> Column:
    """Aggregate a group's (position, element) pairs into a 192-bit digest.

    XOR is order-independent, so a long sequence can be hashed in parallel across tasks.
    """
    return struct(
        *(
            bit_xor(xxhash64(lit(seed), position, element)).alias(f"word{seed}")
            for seed in _SEEDS
        )
    )


def row_digest(*columns: str) -> Column:
    """Return the SHA-256 hash of the column values, treating null as distinct from ''."""
    return unhex(
        sha2(to_json(array(*(col(name).cast("string") for name in columns))), 256)
    )

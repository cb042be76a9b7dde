"""Hash bucketing and deterministic pseudorandom ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from appgauge.functions.numeric import as_column

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the next argument's seed.
# This value hashes to 0, so the next argument is hashed with standard XXH64 and seed 0.
_ZERO_HASH_KEY = -365884300664092260


def hash_bucket(key: Column | str, buckets: int = 50, key_bits: int = 64) -> Column:
    """Return the unsigned XXH64 (seed 0) of the key's little-endian bytes, modulo ``buckets``.

    Bucket assignments match any system that uses standard XXH64. Pass ``key_bits=32`` to match
    systems that store IDs as 32-bit integers.
    """
    if key_bits not in (32, 64):
        raise ValueError(f"key_bits must be 32 or 64, not {key_bits}")
    value = as_column(key).cast("bigint")
    if key_bits == 32:
        value = F.shiftright(F.shiftleft(value, 32), 32).cast("int")
    signed_hash = F.xxhash64(F.lit(_ZERO_HASH_KEY), value)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % buckets).otherwise(0)
    return F.pmod(F.pmod(signed_hash, buckets) + unsigned_offset, buckets).cast("int")


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash that, unlike ``rand``, is stable on retry and repartitioning."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)

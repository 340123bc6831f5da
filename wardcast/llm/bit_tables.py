"""Integer sets stored as tables of 64-bit bitmasks, using only built-in Spark functions.

Each row encodes many members, so a set too large to broadcast as a list often still fits as bitmasks. This avoids
shuffling the much larger table being filtered.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators import joins
from wardcast.runtime import materialize

BLOOM_BITS_PER_HASH = 4

# Number of low-order bits used to index into a 64-bit mask.
_POSITION_BITS = 6


def _bit_mask(number: Column) -> Column:
    position = number.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


class BitTable:
    """Bitmap filter: each member sets ``bits`` in the mask for its ``slot``. A row matches if all its bits are set.

    Construction counts the masks. Joins broadcast them if ``is_small`` and shuffle otherwise. Nulls never match.
    """

    def __init__(self, members_df: DataFrame, slot: Column, bits: Column):
        masks_df = materialize(
            members_df.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("mask"))
        )
        self.is_small = joins.fits_in_broadcast(masks_df.count())
        self._masks = F.broadcast(masks_df) if self.is_small else masks_df
        self._matches = (self._masks["slot"] == slot) & (
            self._masks["mask"].bitwiseAND(bits) == bits
        )

    @classmethod
    def of_ids(cls, members_df: DataFrame, id_col: str) -> "BitTable":
        """Build an exact bitmap of the integers in ``id_col``, with 64 consecutive values per mask."""
        member_id = F.col(id_col).cast("long")
        return cls(
            members_df, F.shiftright(member_id, _POSITION_BITS), _bit_mask(member_id)
        )

    @classmethod
    def bloom_filter(cls, members_df: DataFrame, hash_col: str) -> "BitTable":
        """Build a Bloom filter over the 64-bit hashes in ``hash_col``, sized to fit in a broadcast.

        The false positive rate is about 1 in 1,000 at two members per mask, and 1 in 16 at ten.
        """
        shifted_hashes = [
            F.shiftright(hash_col, i * _POSITION_BITS)
            for i in range(BLOOM_BITS_PER_HASH + 1)
        ]
        slot = F.pmod(shifted_hashes.pop(), F.lit(joins.MAX_BROADCAST_ROWS))
        return cls(
            members_df,
            slot,
            reduce(
                lambda acc, mask: acc.bitwiseOR(mask), map(_bit_mask, shifted_hashes)
            ),
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the filter, using a left semi join."""
        return df.join(self._masks, self._matches, "left_semi")

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter, using a left anti join."""
        return df.join(self._masks, self._matches, "left_anti")

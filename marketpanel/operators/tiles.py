"""Block matrix multiplication between the members of a group, using tiles of bounded size.

Members are hashed into blocks, and a tile is a pair of blocks. Each pair of members is compared in
exactly one tile by vectorised NumPy code, so Spark never materialises the pairs as rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_KEYS = ("tile_row", "tile_column")


def replicate_to_tiles(members: DataFrame, key: str, n_blocks: Column) -> DataFrame:
    """Replicate each member to the `n_blocks` tiles that include its block."""
    replicated = members.select(
        "*",
        pmod(xxhash64(key), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("_partner"),
    )
    tile_coords = (least("block", "_partner"), greatest("block", "_partner"))
    return replicated.withColumns(dict(zip(TILE_KEYS, tile_coords))).drop("_partner")


def get_tile_masks(members: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for a tile's row and column members. Both are all true for a diagonal tile."""
    block = members["block"].to_numpy()
    return (
        block == members["tile_row"].to_numpy(),
        block == members["tile_column"].to_numpy(),
    )

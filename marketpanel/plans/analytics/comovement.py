"""Principal factors and highly correlated pairs among tickers with a complete return history.

Each ticker's monthly returns are centred and normalised to unit length, so the dot product of two
vectors is their correlation. The number of tickers is unbounded, so the full correlation matrix is
never materialised.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    rint,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    xxhash64,
    zip_with,
)

from marketpanel.config import Period
from marketpanel.functions.dates import in_months
from marketpanel.functions.numbers import has_multiple_values
from marketpanel.operators.joins import look_up
from marketpanel.operators.tiles import TILE_KEYS, replicate_to_tiles, get_tile_masks
from marketpanel.sources.scratch import materialize

MIN_EIGENVALUE = 1e-9
NEAR_DUPLICATE_CORRELATION = 0.95

# False negative rate for a pair at the correlation threshold; it is far lower for closer pairs.
MISS_RATE = 0.001
MEMBERS_PER_BLOCK = 1000
MEMBERS_PER_CHUNK = 20_000
SEED = 7

_QUANTIZATION_SCALE = 2**15 - 1


def unit_vectors(monthly_returns: DataFrame, period: Period) -> DataFrame:
    """Build a centred unit `vector` per ticker with complete, non-constant returns in `period`."""
    n_months = len(period.months())
    returns = monthly_returns.where(
        isnotnull("ret") & in_months("month", period.months())
    )
    ticker_stats = returns.groupBy("ticker").agg(
        sort_array(collect_list(struct("month", "ret")))["ret"].alias("returns"),
        avg("ret").alias("mean"),
        sqrt(var_pop("ret") * n_months).alias("norm"),
        (has_multiple_values("ret") & (count("*") == n_months)).alias("complete"),
    )
    vector = transform("returns", lambda ret: (ret - col("mean")) / col("norm"))
    return materialize(
        ticker_stats.where("complete").select("ticker", vector.alias("vector"))
    )


def principal_factors(vectors: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each ticker's loadings on the leading eigenvectors of the correlation matrix.

    The correlation matrix has the same non-zero eigenvalues as the small month-by-month Gram
    matrix, which is aggregated in Spark. Each factor's sign is chosen so that its largest loading
    by magnitude is positive.
    """
    gram = _gram_matrix(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = [
        i
        for i in np.argsort(-eigenvalues)[:n_factors]
        if eigenvalues[i] >= MIN_EIGENVALUE
    ]
    projection = eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    variance_shares = lit((eigenvalues[top_indices] / np.trace(gram)).tolist()).cast(
        "array<double>"
    )

    loadings = vectors.select(
        "ticker", _multiply_by_matrix("vector", projection).alias("loadings")
    )
    loadings = loadings.select("ticker", posexplode("loadings").alias("at", "loading"))
    # Round so that loadings differing only by floating-point error tie; the ticker breaks the tie.
    largest = F.min(struct(-F.round(F.abs("loading"), 12), "ticker", "loading"))
    signs = loadings.groupBy("at").agg(signum(largest["loading"]).alias("sign"))
    return loadings.join(broadcast(signs), "at").select(
        "ticker",
        (col("at") + 1).alias("factor"),
        (col("loading") * col("sign")).alias("loading"),
        get(variance_shares, "at").alias("variance_share"),
    )


def _gram_matrix(vectors: DataFrame) -> np.ndarray:
    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = np.stack(batch["vector"])
            product = (block.T @ block).ravel()
            yield pd.DataFrame({"cell": np.arange(product.size), "part": product})

    partial_sums = vectors.select("vector").mapInPandas(
        compute_partial_sums, "cell int, part double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("part").collect())
    dim = math.isqrt(len(cells))
    return np.array([total for _, total in cells]).reshape(dim, dim)


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small matrix."""

    @pandas_udf("array<double>")
    def multiply(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(batch) @ matrix))

    return multiply(vector_col)


def find_correlated_pairs(
    vectors: DataFrame,
    threshold: float = NEAR_DUPLICATE_CORRELATION,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Find ticker pairs with a correlation of at least `threshold`, each with high probability.

    Random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) puts similar vectors in the
    same bucket in at least one band. Dot products within a bucket are computed in bounded tiles,
    and a pair is emitted only for the first band in which it collides, which keeps tile output
    small. Vectors are replicated to every band, so they are quantised to 16 bits for the shuffle.
    Tiles allow for the worst-case quantisation error, and candidates are then verified exactly.
    """
    n_tickers, n_months = vectors.agg(count("*"), F.max(array_size("vector"))).first()
    n_bits, n_bands = _choose_lsh_bands(n_tickers, threshold)
    hyperplanes = np.random.default_rng(SEED).standard_normal(
        (n_months or 0, n_bands * n_bits)
    )

    @pandas_udf("array<int>")
    def hash_to_buckets(batch: pd.Series) -> pd.Series:
        sign_bits = (np.stack(batch) @ hyperplanes > 0).reshape(
            len(batch), n_bands, n_bits
        )
        return pd.Series(list(sign_bits @ (1 << np.arange(n_bits, dtype=np.int32))))

    def find_candidates(chunk: pd.DataFrame) -> pd.DataFrame:
        return _correlated_pairs_in_tiles(chunk, threshold)

    hashed = materialize(vectors.withColumn("buckets", hash_to_buckets("vector")))
    members = hashed.select("ticker", posexplode("buckets").alias("band", "bucket"))
    bucket_sizes = members.groupBy("band", "bucket").count().where(col("count") > 1)
    n_blocks = ceil(col("count") / block_size)
    tiles = replicate_to_tiles(
        look_up(members, bucket_sizes, ["band", "bucket"]), "ticker", n_blocks
    )
    # Most tiles are tiny, so batch many of them into each Python UDF call.
    n_chunks = math.ceil((n_tickers * n_bands + 1) / MEMBERS_PER_CHUNK)
    chunk_id = pmod(xxhash64("band", "bucket"), lit(n_chunks))
    quantized_vector = transform(
        "vector", lambda x: rint(x * _QUANTIZATION_SCALE).cast("short")
    )
    quantized = hashed.select("ticker", "buckets", quantized_vector.alias("vector"))
    candidates = (
        tiles.join(quantized.hint("merge"), "ticker")
        .withColumn("chunk", chunk_id)
        .groupBy("chunk", *TILE_KEYS)
        .applyInPandas(find_candidates, "ticker_a string, ticker_b string")
    )
    return _with_correlation(candidates, hashed).where(col("correlation") >= threshold)


def _with_correlation(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        aliased = vectors.select(
            col("ticker").alias(f"ticker_{side}"), col("vector").alias(side)
        )
        pairs = pairs.join(aliased.hint("merge"), f"ticker_{side}")
    dot_product = aggregate(
        zip_with("a", "b", lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
    return pairs.select(
        "ticker_a", "ticker_b", least(dot_product, lit(1.0)).alias("correlation")
    )


def _choose_lsh_bands(n_tickers: int, threshold: float) -> tuple[int, int]:
    """Return enough bits per band to keep buckets small and enough bands to meet `MISS_RATE`."""
    n_bits = max(8, (n_tickers // 16).bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    return n_bits, math.ceil(
        math.log(MISS_RATE) / math.log(max(1 - collision_prob, MISS_RATE))
    )


def _correlated_pairs_in_tiles(chunk: pd.DataFrame, threshold: float) -> pd.DataFrame:
    tickers = chunk["ticker"].to_numpy()
    vectors = np.stack(chunk["vector"]) / _QUANTIZATION_SCALE
    buckets = np.stack(chunk["buckets"])
    max_quantization_error = math.sqrt(vectors.shape[1]) / (2 * _QUANTIZATION_SCALE)
    min_dot_product = threshold - max_quantization_error * (2 + max_quantization_error)
    is_row, is_column = get_tile_masks(chunk)
    candidates = []
    for (band, _), tile in chunk.groupby(["band", "bucket"]).indices.items():
        rows = tile[is_row[tile]]
        columns = tile[is_column[tile]]
        dot_products = vectors[rows] @ vectors[columns].T
        i, j = np.nonzero(dot_products >= min_dot_product)
        a, b = rows[i], columns[j]
        in_lower_triangle = is_row[b] & (a >= b)
        in_earlier_band = (buckets[a, :band] == buckets[b, :band]).any(axis=1)
        is_new = ~in_lower_triangle & ~in_earlier_band
        candidates.append((tickers[a[is_new]], tickers[b[is_new]]))
    left, right = (np.concatenate(arrays) for arrays in zip(*candidates))
    return pd.DataFrame(
        {"ticker_a": np.minimum(left, right), "ticker_b": np.maximum(left, right)}
    )

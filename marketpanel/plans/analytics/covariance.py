"""Pairwise covariance and correlation-based clustering of the selected assets."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    unix_date,
)

from marketpanel.config import TRADING_DAYS_PER_YEAR
from marketpanel.operators.components import connected_components, with_component
from marketpanel.operators.rows import repartition_across_cores
from marketpanel.operators.tiles import TILE_KEYS, replicate_to_tiles, get_tile_masks
from marketpanel.sources.scratch import materialize

TICKERS_PER_BLOCK = 40
MIN_LINK_CORRELATION = 0.55

_PAIRS_SCHEMA = "ticker_a string, ticker_b string, n_days bigint, covariance double, correlation double"


def pairwise_covariance(
    daily_returns: DataFrame, n_tickers: int, block_size: int = TICKERS_PER_BLOCK
) -> DataFrame:
    """Compute the upper triangle of the covariance matrix, using each pair's overlapping dates.

    The computation is tiled because a self-join on date would produce one row per pair and day.
    """
    days = collect_list(struct(unix_date("date").alias("day"), "ret")).alias("days")
    series = (
        daily_returns.groupBy("ticker")
        .agg(days)
        .select("ticker", "days.day", "days.ret")
    )
    n_blocks = max(1, math.ceil(n_tickers / block_size))
    tiles = repartition_across_cores(
        replicate_to_tiles(series, "ticker", lit(n_blocks)), *TILE_KEYS
    )
    return tiles.groupBy(*TILE_KEYS).applyInPandas(_tile_covariance, _PAIRS_SCHEMA)


def _tile_covariance(members: pd.DataFrame) -> pd.DataFrame:
    calendar = np.unique(np.concatenate(members["day"].to_numpy()))
    returns = np.full((len(members), len(calendar)), np.nan)
    for row, (days, values) in enumerate(zip(members["day"], members["ret"])):
        returns[row, np.searchsorted(calendar, days)] = values

    tickers = members["ticker"].to_numpy()
    is_row, is_column = get_tile_masks(members)
    pairs = []
    for row in np.flatnonzero(is_row):
        ticker = tickers[row]
        pair_mask = is_column & ~(is_row & (tickers < ticker))
        moments = _pairwise_moments(returns[row], returns[pair_mask])
        for other_ticker, n_days, *stats in zip(tickers[pair_mask], *moments):
            if n_days >= 2:
                pairs.append((*sorted((ticker, other_ticker)), n_days, *stats))
    columns = ["ticker_a", "ticker_b", "n_days", "covariance", "correlation"]
    return pd.DataFrame(pairs, columns=columns)


def _pairwise_moments(
    series: np.ndarray, other_series: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the count, covariance and correlation with each other series over overlapping days."""
    overlap = ~np.isnan(series) & ~np.isnan(other_series)
    n_days = overlap.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        # Shift by the first overlapping value so a constant series has deviations of exactly zero.
        origin = np.take_along_axis(
            values, overlap.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(overlap, values - origin, 0.0)
        return (shifted - (shifted.sum(axis=1) / n_days)[:, None]) * overlap

    with np.errstate(divide="ignore", invalid="ignore"):
        x = demean(np.broadcast_to(series, other_series.shape))
        y = demean(other_series)
        xy, xx, yy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, y), (x, x), (y, y)))
        return n_days, xy / (n_days - 1), np.clip(xy / np.sqrt(xx * yy), -1, 1)


def cluster_by_correlation(
    tickers: DataFrame, pairs: DataFrame, min_correlation: float = MIN_LINK_CORRELATION
) -> DataFrame:
    """Cluster tickers into connected components of the correlation graph.

    An edge requires at least `min_correlation` over at least a year of overlapping trading days.
    """
    is_correlated = (col("n_days") >= TRADING_DAYS_PER_YEAR) & (
        col("correlation") >= min_correlation
    )
    edges = pairs.where(is_correlated & (col("ticker_a") != col("ticker_b")))
    edges = materialize(edges.select("ticker_a", "ticker_b"))
    endpoints = edges.select(explode(array("ticker_a", "ticker_b")).alias("ticker"))
    degrees = endpoints.groupBy("ticker").agg(count("*").alias("n_links"))
    members = with_component(
        tickers, connected_components(edges), "ticker", "cluster_ticker"
    )
    cluster_sizes = members.groupBy("cluster_ticker").agg(
        count("*").alias("cluster_size")
    )
    return (
        members.join(cluster_sizes, "cluster_ticker")
        .join(degrees, "ticker", "left")
        .select("ticker", "cluster_ticker", "cluster_size", "n_links")
        .fillna(0, "n_links")
    )

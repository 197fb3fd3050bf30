"""Extract sector, dividend yield and size from raw JSON profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from marketpanel.config import UNKNOWN_SECTOR
from marketpanel.functions.json_text import (
    get_entry,
    parse_object_entries,
    get_string_value,
)
from marketpanel.functions.numbers import parse_number, parse_whole_number
from marketpanel.operators.ordered import OrderedGroups
from marketpanel.operators.rows import latest_per_key, with_column_no_pushdown

PROFILE_COLUMNS = ("sector", "div_yield", "aum")


def with_entries(profiles: DataFrame) -> DataFrame:
    """Parse the `info` JSON into an `entries` column, which is null for invalid profiles."""
    return with_column_no_pushdown(
        profiles, "entries", parse_object_entries(col("info"))
    )


def business_summary() -> Column:
    """Return a parsed profile's business summary, or null if it has none."""
    return get_string_value(col("info"), col("entries"), "longBusinessSummary")


def get_rejected_profiles(profiles: DataFrame) -> DataFrame:
    """Return the invalid profiles with their rejection `reason`."""
    text = regexp_replace(coalesce("info", lit("")), r"\A\s+", "")
    reason = (
        when(text == "", "empty")
        .when(text.startswith("{"), "malformed")
        .otherwise("not_an_object")
    )
    rejected = with_entries(profiles).where(isnull("entries"))
    return rejected.select(*profiles.columns, reason.alias("reason"))


def parse_snapshots(profiles: DataFrame, *extra_cols: Column) -> DataFrame:
    """Extract the fields of each valid profile, plus any `extra_cols`.

    Defaults apply only to missing keys. A key with a null or invalid value yields null, so a fund
    with null `totalAssets` does not fall back to `marketCap`.
    """
    entries = col("entries")
    default_entry = struct(lit("").alias("key"), lit("0").alias("value"))

    def get_first_present_value(*keys: str) -> Column:
        return coalesce(*(get_entry(entries, key) for key in keys), default_entry)[
            "value"
        ]

    valid_profiles = with_entries(profiles).where(entries.isNotNull())
    with_raw_values = valid_profiles.withColumns(
        {
            "yield": get_first_present_value("dividendYield"),
            "size": get_first_present_value("totalAssets", "marketCap"),
        }
    )
    sector = when(get_entry(entries, "sector").isNull(), UNKNOWN_SECTOR)
    return with_raw_values.select(
        "ticker",
        "fetched_at",
        sector.otherwise(get_string_value(col("info"), entries, "sector")).alias(
            "sector"
        ),
        parse_number(col("yield")).alias("div_yield"),
        parse_whole_number(col("size")).alias("aum"),
        *extra_cols,
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per ticker, without filling nulls from older snapshots."""
    return latest_per_key(snapshots, ["ticker"], ["fetched_at"])


def get_current_profiles(profiles: DataFrame) -> DataFrame:
    """Return the fields of each ticker's latest valid profile."""
    return get_latest_snapshots(parse_snapshots(profiles))


def build_profile_versions(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a ticker's fields change."""
    ordered_snapshots = OrderedGroups.of(
        parse_snapshots(profiles).distinct(), ["ticker"], ["fetched_at"]
    )
    versions = (
        ordered_snapshots.with_previous("before", PROFILE_COLUMNS)
        .where(~col("before").eqNullSafe(struct(*PROFILE_COLUMNS)))
        .with_total_before("n_earlier", lit(1))
        .with_next("after", ["fetched_at"])
    )
    return versions.rows.select(
        "ticker",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        col("fetched_at").alias("valid_from"),
        col("after.fetched_at").alias("valid_to"),
        *PROFILE_COLUMNS,
    )

"""Exact connected components of owners linked by a minimum token overlap.

A self-join on token would be quadratic in the size of a duplicate cluster, and in the frequency of
any common token. Two steps avoid both:

1. Compare each owner only with the minimum owner of each of its tokens. This is linear, and it
   already connects every duplicate cluster.
2. Apply prefix filtering to the tokens that still span several groups, as only they can add a link.
   Owners that share `k` of them share one outside their `k - 1` most frequent, so only rarer tokens
   generate candidate pairs. The number of shared rare tokens and the two owners' most frequent
   tokens bound the overlap, and full sets are compared only if that bound reaches the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from marketpanel.operators.components import connected_components, with_component
from marketpanel.operators.joins import look_up
from marketpanel.operators.ordered import with_row_number
from marketpanel.operators.rows import repartition_for_sort
from marketpanel.sources.scratch import materialize

_HOLDERS_PER_TILE = 1000


def overlap_components(postings: DataFrame, min_shared: int) -> DataFrame:
    """Return the components of the graph linking owners that share at least `min_shared` tokens.

    `postings` has distinct rows of `owner` and the token columns. An owner's tokens must fit in
    one task; a token may have any number of owners.
    """
    token_cols = [name for name in postings.columns if name != "owner"]
    # Most tokens have one owner, so a separate aggregation would just shuffle every row twice.
    n_owners = count("*").over(Window.partitionBy(*token_cols))
    shared = (
        repartition_for_sort(postings, *token_cols)
        .withColumn("_n_holders", n_owners)
        .where("_n_holders > 1")
    )
    shared = materialize(shared.select("owner", struct(*token_cols).alias("token")))

    components = connected_components(_links_to_min_owner(shared, min_shared))
    cross_group = _cross_group_tokens(
        with_component(shared, components, "owner", "group")
    )
    token_sets = materialize(_distinct_token_sets(cross_group, min_shared))
    if token_sets.isEmpty():
        return components
    new_links = materialize(_links_across_groups(token_sets, min_shared))
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _links_to_min_owner(postings: DataFrame, min_shared: int) -> DataFrame:
    min_owners = postings.groupBy("token").agg(F.min("owner").alias("smallest"))
    counts = (
        look_up(postings, min_owners, ["token"]).groupBy("owner", "smallest").count()
    )
    return counts.where(col("count") >= min_shared).drop("count")


def _cross_group_tokens(postings: DataFrame) -> DataFrame:
    """Keep postings whose token spans several groups, numbering tokens by descending frequency."""
    group_counts = postings.groupBy("token", "group").count()
    token_stats = group_counts.groupBy("token").agg(
        count("*").alias("n_groups"), F.sum("count").alias("n_holders")
    )
    cross_group = materialize(token_stats.where(col("n_groups") > 1))
    token_ids = with_row_number(cross_group, "id", [], [desc("n_holders"), "token"])
    joined = postings.join(materialize(token_ids), "token")
    return joined.select("owner", "group", col("id").alias("token"))


def _distinct_token_sets(postings: DataFrame, min_shared: int) -> DataFrame:
    """Collect each owner's `tokens`, most frequent first, and deduplicate the sets per group."""
    sorted_tokens = sort_array(collect_list("token"))
    token_sets = postings.groupBy("owner", "group").agg(sorted_tokens.alias("tokens"))
    eligible_sets = token_sets.where(array_size("tokens") >= min_shared)
    return eligible_sets.groupBy("group", "tokens").agg(F.min("owner").alias("owner"))


def _links_across_groups(token_sets: DataFrame, min_shared: int) -> DataFrame:
    rare_tokens = F.slice("tokens", min_shared, array_size("tokens"))
    with_size = token_sets.withColumn("holder", struct(array_size("tokens"), "owner"))
    postings = with_size.select(explode(rare_tokens).alias("token"), "group", "holder")

    # Join via each token's other groups to avoid generating pairs within a group. Salt a token's
    # owners into tiles so that no single task processes all of them.
    other_postings = postings.toDF("token", "other_group", "partner")
    tile_counts = postings.groupBy("token").agg(
        ceil(count("*") / _HOLDERS_PER_TILE).alias("n_tiles")
    )
    tiled = look_up(postings, tile_counts, ["token"])
    other_groups = tiled.select(
        "token", col("group").alias("other_group"), "n_tiles"
    ).distinct()
    tile_ids = explode(sequence(lit(0), col("n_tiles") - 1))
    token_matches = (
        tiled.withColumn("tile", pmod(F.hash("holder"), col("n_tiles")))
        .join(
            other_groups.withColumn("tile", tile_ids).drop("n_tiles"), ["token", "tile"]
        )
        .where(col("group") < col("other_group"))
        .join(other_postings, ["token", "other_group"])
    )

    # Join the smaller set first, since it is shuffled with each candidate pair in the second join.
    smaller, larger = (func("holder", "partner")["owner"] for func in (least, greatest))
    pair_counts = token_matches.groupBy(
        smaller.alias("owner"), larger.alias("other")
    ).count()
    sets = token_sets.select("owner", "tokens")
    prefixes = sets.withColumn("tokens", F.slice("tokens", 1, min_shared - 1))
    max_overlap = col("count") + _prefix_overlap_upper_bound(
        col("tokens"), col("others")
    )
    candidates = (
        _join_token_sets(pair_counts, prefixes)
        .where(max_overlap >= min_shared)
        .select("owner", "other")
    )
    overlap = array_size(array_intersect("tokens", "others"))
    return (
        _join_token_sets(candidates, sets)
        .where(overlap >= min_shared)
        .select("owner", "other")
    )


def _join_token_sets(pairs: DataFrame, token_sets: DataFrame) -> DataFrame:
    return pairs.join(token_sets, "owner").join(
        token_sets.toDF("other", "others"), "other"
    )


def _prefix_overlap_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on how many tokens in two prefixes are shared by the full sets.

    A token in only one prefix can be shared only if it is rarer than every token in the other.
    """
    cutoff = least(*(try_element_at(prefix, lit(-1)) for prefix in (left, right)))
    past_cutoff = F.filter(concat(left, right), lambda token: token > cutoff)
    return array_size(array_intersect(left, right)) + array_size(past_cutoff)

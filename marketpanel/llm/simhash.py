"""Near-duplicate line detection with SimHash, using only Spark's built-in functions.

Each bit of a line's fingerprint is the majority vote of that bit over the hashes of its distinct
words (Charikar, 2002). The fingerprint is split into blocks. By the pigeonhole principle, two
fingerprints whose Hamming distance is less than the number of blocks share a whole block, so an
equi-join finds them (Manku et al., 2007). It also finds many pairs with a larger distance.

In a short line, a single word affects bits in every block. Each block therefore has its own gap, a
range of words excluded from its vote. The gaps cover the line, so changing any one word leaves one
block unchanged. A gap is about as long as the maximum edit distance, so lines that share a block
are nearly always similar.

Scattered edits affect every block of the fingerprint. To find those pairs too, each of a line's
`stretch_keys` is treated as an additional block.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_size,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    nullif,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketpanel.llm.frames import assign_bipartite_tiles, chunk_count
from marketpanel.llm.letters import (
    find_frequent_letters,
    letter_count_fields,
    edit_distance_lower_bound,
    letter_counts,
)
from marketpanel.llm.staging import get_shuffle_partitions, stage
from marketpanel.llm.stretches import max_edit_distance, stretch_keys
from marketpanel.llm.text import let
from marketpanel.llm.trigrams import (
    trigram_edit_lower_bound,
    is_repetitive,
    trigram_counts,
)
from marketpanel.operators.components import connected_components, with_component
from marketpanel.operators.joins import broadcast_if_small, look_up
from marketpanel.operators.rows import stack, top_per_key
from marketpanel.sources.scratch import release

BLOCK_BITS = 30
_HASH_BITS = 2 * BLOCK_BITS
_LINES_PER_SALT = 1000
_LINES_PER_TILE = 250
_CROWDED = 100
_DEPUTIES = 8
_FIRST_TRIES = 2
_PIECE_LENGTH = 150

# Unrelated text needs about 0.7 edits per character, so it exceeds the limit within this many
# characters per allowed edit. A short prefix or suffix sample shows whether that is worth checking.
_END_PER_EDIT, _GLIMPSE = 1.6, 24

# Round the voting word count down to this many significant bits so an extra word rarely changes it.
_VOTER_BITS = 4

# With fewer distinct words than this, a few edits can flip any number of fingerprint bits.
_TELLING_WORDS = 16

# Replacing a word edits about this fraction of its length, as its space and some letters remain.
_EDITS_PER_REPLACED = 0.75
_STANDARD_DEVIATIONS = 3.5

# Vote counters are bit-packed, several lanes per integer. Narrow lanes need a third as many sums
# and cannot overflow for lines up to `_NARROW_BYTES`. Both widths give the same fingerprint.
_NARROW_LANE, _WIDE_LANE = 10, 30
_NARROW_BYTES = 2 * (2**_NARROW_LANE - 1)


def compute_fingerprints(
    lines: DataFrame, n_blocks: int, similarity: float
) -> DataFrame:
    """Compute the fingerprint `blocks` for each `node` and its `line` of single-spaced words.

    A line with fewer distinct words than blocks has no gaps. A word too long to be replaced within
    the `similarity` threshold is never excluded, which separates lines with long, differing codes.
    """
    return _build_signatures(lines, n_blocks, similarity).select(
        "node", "outline.blocks"
    )


def similar_lines(lines: DataFrame, n_blocks: int, similarity: float) -> DataFrame:
    """Return links (`node`, `other`) that connect distinct lines into near-duplicate groups.

    Two lines match if their edit similarity is at least `similarity`. They are compared if they
    share a block and pass the length and Hamming distance filters. Lines that are already
    connected need not be compared, so a cluster of near-duplicates takes linear time:

    1. Compare the lines in each block with one of them, the block's leader.
    2. In hot blocks, sample secondary leaders from the unmatched lines and compare them with the
       whole block. This connects a cluster even if the leader does not belong to it.
    3. Compare the lines in each block that are still unconnected. Verify a few candidates per line
       first, then all candidates that remain unconnected.

    Edit distance is skipped for pairs ruled out by letter or trigram counts. Dissimilar lines that
    share a block are all paired in the last step, which is quadratic in their number. In hot blocks
    they are compared within tiles of bounded size, which emit only the matching links.
    """
    texts = lines.select("node", "line")
    signatures = stage(_build_signatures(texts, n_blocks, similarity))
    shared_blocks = stage(_assign_block_leaders(texts, signatures, similarity))
    close = _passes_hamming_filter(n_blocks, similarity)
    letters = find_frequent_letters(texts)

    leader_pairs = stage(_candidates_with_leaders(shared_blocks, signatures, close))
    leader_links = _verified(leader_pairs, texts, similarity, letters)

    # In a two-line block, the leader comparison already covered the only pair.
    block_rows = shared_blocks.where(col("count") > 2)
    hot_rows = block_rows.where(col("count") > _CROWDED)
    links = leader_links
    compared = [leader_pairs]
    has_hot_blocks = not hot_rows.isEmpty()
    if has_hot_blocks:
        compared.append(
            _candidates_with_secondary_leaders(
                hot_rows, signatures, leader_pairs, leader_links, close
            )
        )
        links = links.union(_verified(compared[-1], texts, similarity, letters))

    components = connected_components(links)
    links = _to_star_edges(components)
    members = _build_block_members(block_rows, signatures, components, texts, letters)
    release(shared_blocks, signatures)
    cross_group_pairs = _candidates_across_groups(
        members, _should_emit_candidate() & close, similarity, letters
    )
    pending_pairs = stage(_exclude_compared_pairs(cross_group_pairs, stack(compared)))
    release(cross_group_pairs, *compared)

    if not pending_pairs.isEmpty():
        sampled_pairs = stage(_limit_candidates_per_line(pending_pairs))
        new_links = _verified(sampled_pairs, texts, similarity, letters)
        if not new_links.isEmpty():
            components = connected_components(components.union(new_links))
            links = _to_star_edges(components)
        remaining_pairs = stage(
            _exclude_connected_pairs(
                _exclude_compared_pairs(pending_pairs, sampled_pairs), components
            )
        )
        if not remaining_pairs.isEmpty():
            links = links.union(_verified(remaining_pairs, texts, similarity, letters))
        release(sampled_pairs, remaining_pairs)

    if has_hot_blocks:
        hot_members = stage(_hot_block_members(members, texts, components))
        links = links.union(
            _links_in_hot_blocks(
                hot_members, ~_should_emit_candidate() & close, similarity, letters
            )
        )
        release(hot_members)
    release(members, pending_pairs)
    return links


def within_edit_similarity(text: Column, other: Column, similarity: float) -> Column:
    """Check whether 1 - Levenshtein distance / max length is at least `similarity`.

    The distance takes quadratic time, so exact shortcuts are tried first. Prefixes and suffixes
    give a lower bound, word-by-word and chunk-by-chunk distances give an upper bound, and common
    leading or trailing words can be stripped without changing the distance. Lines that fit in one
    chunk are compared directly, which is faster than any shortcut.
    """
    length = greatest(F.length(text), F.length(other))
    limit = max_edit_distance(length, similarity)

    def count_word_edits(word: Column, other_word: Column) -> Column:
        replace_cost = when(word == other_word, 0).otherwise(
            levenshtein(word, other_word)
        )
        return coalesce(replace_cost, F.length(coalesce(word, other_word)) + 1)

    def is_within_limit(pair: Column) -> Column:
        distance = call_function("levenshtein", pair[0], pair[1], limit)
        return (_edits_by_piece(pair) <= limit) | (distance >= 0)

    word_edits = zip_with(split(text, " "), split(other, " "), count_word_edits)
    upper_bound = aggregate(word_edits, lit(0), lambda total, edits: total + edits)
    stripped_pair = let(_strip_common_prefix(array(text, other)), _strip_common_suffix)
    passes_length_filter = F.abs(F.length(text) - F.length(other)) <= limit
    return (
        when(~passes_length_filter, False)
        .when(
            length <= _PIECE_LENGTH,
            call_function("levenshtein", text, other, limit) >= 0,
        )
        .when(_affix_distance_exceeds(text, other, limit), False)
        .when(upper_bound <= limit, True)
        .otherwise(let(stripped_pair, is_within_limit))
    )


def _affix_distance_exceeds(text: Column, other: Column, limit: Column) -> Column:
    """Check whether the prefixes or suffixes alone prove that the edit distance exceeds `limit`.

    Removing the same number of characters from the same end of both lines never increases their
    distance (Ukkonen, 1985), so the affix length affects only performance, not correctness.
    """
    lines = text, other
    trim_length = greatest(*map(F.length, lines)) - (limit * _END_PER_EDIT).cast("int")

    def exceeds_limit(affix: Callable[[Column, Column], Column]) -> Column:
        unrelated = (
            levenshtein(*(affix(line, lit(_GLIMPSE)) for line in lines)) > _GLIMPSE // 2
        )
        distance = levenshtein(
            *(affix(line, F.length(line) - trim_length) for line in lines)
        )
        return unrelated & (distance > limit)

    return exceeds_limit(F.left) | exceeds_limit(F.right)


def _edits_by_piece(pair: Column) -> Column:
    """Split two lines into the same number of chunks and sum the per-chunk edit distances."""
    n_chunks = chunk_count(
        greatest(F.length(pair[0]), F.length(pair[1])), _PIECE_LENGTH
    )

    def get_chunk(line: Column, index: Column, count: Column) -> Column:
        def slice_line(length: Column) -> Column:
            start, end = (
                floor(length * n / count).cast("int") for n in (index - 1, index)
            )
            return substr(line, start + 1, end - start)

        return let(F.length(line).cast("long"), slice_line)

    def sum_distances(count: Column) -> Column:
        def add_distance(total: Column, index: Column) -> Column:
            return total + levenshtein(
                *(get_chunk(pair[side], index, count) for side in (0, 1))
            )

        return aggregate(sequence(lit(1), count), lit(0), add_distance)

    return let(n_chunks, sum_distances)


def _strip_common_prefix(pair: Column) -> Column:
    matches = zip_with(
        split(pair[0], " "), split(pair[1], " "), lambda a, b: a.eqNullSafe(b)
    )
    n_words = greatest(array_position(matches, False) - 1, lit(0)).cast("int")
    prefix_length = F.length(
        call_function("substring_index", pair[0], lit(" "), n_words)
    )
    return let(
        prefix_length,
        lambda offset: transform(pair, lambda line: substr(line, offset + 1)),
    )


def _strip_common_suffix(pair: Column) -> Column:
    """Strip common trailing words. Lines are returned reversed, which preserves their distance."""
    return let(transform(pair, lambda line: reverse(line)), _strip_common_prefix)


def _compute_bit_votes(lines: DataFrame, n_blocks: int, similarity: float) -> DataFrame:
    """Return a row per distinct word, with a mask (`on`) and masked hash (`for`) per block pair.

    Every block of a line has the same number of voting words, taken from before and after its gap.
    """
    words = array_distinct(split("line", " ")).alias("words")
    limit = max_edit_distance(octet_length("line"), similarity).alias("most_edits")
    n_words = array_size("words")
    max_voters = n_words - chunk_count(n_words, n_blocks)
    step = F.pow(2, greatest(F.length(F.bin(max_voters)) - _VOTER_BITS, lit(0))).cast(
        "int"
    )
    n_voters = when(n_words < n_blocks, n_words).otherwise(
        max_voters - max_voters % step
    )
    tokenized = lines.select("node", F.length("line").alias("length"), words, limit)
    tokenized = tokenized.withColumns(
        {"voters": n_voters.cast("long"), "telling": n_words >= _TELLING_WORDS}
    )
    gap_starts = {
        f"start{n}": expr(f"{n} * voters div {n_blocks - 1}") for n in range(n_blocks)
    }
    with_gaps = tokenized.withColumns(gap_starts | {"gap": n_words - col("voters")})

    # An inner explode would add a filter for empty arrays, which splits every line again.
    exploded = with_gaps.select("*", posexplode_outer("words").alias("place", "word"))
    hashed = exploded.withColumn("hash", xxhash64("word"))

    def build_mask(block: int) -> Column:
        position = col("place")
        start = col(f"start{block}")
        in_gap = (position >= start) & (position < start + col("gap"))
        is_excluded = in_gap & (octet_length("word") <= col("most_edits"))
        mask = (2**BLOCK_BITS - 1) << (block % 2 * BLOCK_BITS)
        return when(is_excluded, 0).otherwise(mask).cast("long")

    hash_indices = range(n_blocks // 2)
    masks = (
        (build_mask(2 * n) + build_mask(2 * n + 1)).alias(f"on{n}")
        for n in hash_indices
    )
    masked_hashes = (f"xxhash64(hash, {n}) & on{n} AS for{n}" for n in hash_indices)
    return hashed.select("node", "length", "telling", "hash", *masks).selectExpr(
        "*", *masked_hashes
    )


def _majority_bits(bit_votes: DataFrame, n_hashes: int, lane_bits: int) -> DataFrame:
    lsb_mask = sum(1 << bit for bit in range(0, _HASH_BITS, lane_bits))
    low_bits_mask = (2 ** (lane_bits - 1) - 1) * lsb_mask
    sums = (
        f"sum(shiftright(for{n}, {shift}) & {lsb_mask}L) AS votes_{n}_{shift}"
        for n in range(n_hashes)
        for shift in range(lane_bits)
    )
    # Adding this bias to a lane sets its top bit if and only if more than half of its votes are 1.
    biases = (
        f"{low_bits_mask}L - (shiftright(sum(on{n} & {lsb_mask}L), 1) & {low_bits_mask}L) AS lead{n}"
        for n in range(n_hashes)
    )
    vote_counts = bit_votes.groupBy("node", "length", "telling").agg(
        *map(expr, [*biases, *sums])
    )

    blocks = []
    for n in range(n_hashes):
        bits = " | ".join(
            f"shiftleft(shiftright(votes_{n}_{shift} + lead{n}, {lane_bits - 1}) & {lsb_mask}L, {shift})"
            for shift in range(lane_bits)
        )
        blocks += [
            f"({bits}) & {2**BLOCK_BITS - 1}",
            f"shiftright({bits}, {BLOCK_BITS})",
        ]
    fingerprint = f"CAST(array({', '.join(blocks)}) AS array<int>) AS blocks"
    return vote_counts.selectExpr("node", "length", "telling", fingerprint)


def _assign_block_leaders(
    texts: DataFrame, signatures: DataFrame, similarity: float
) -> DataFrame:
    """Return a row per `block` and non-leader line, with the block's `leader` and line `count`."""
    blocks = signatures.select(
        "node", posexplode("outline.blocks").alias("number", "value")
    )
    block_key = shiftleft(col("number").cast("long"), BLOCK_BITS) + col("value")

    # Keys get codegen only as a separate column, which an inner explode would evaluate twice.
    keyed = texts.select("node", stretch_keys(col("line"), similarity).alias("keys"))
    substring_blocks = keyed.select(
        "node", explode_outer("keys").alias("block")
    ).dropna(subset="block")
    blocks = blocks.select("node", block_key.alias("block")).union(substring_blocks)

    # Most blocks hold one line, so a separate aggregation would just shuffle every row twice.
    window = Window.partitionBy("block")
    block_stats = {
        "leader": F.min("node").over(window),
        "count": F.count("*").over(window),
    }
    return blocks.withColumns(block_stats).where(col("node") != col("leader"))


def _build_signatures(lines: DataFrame, n_blocks: int, similarity: float) -> DataFrame:
    """Build each line's signature (`outline`): `length`, `blocks` and reliability (`telling`)."""
    if n_blocks < 2 or n_blocks % 2:
        raise ValueError("the number of blocks must be even")
    is_short = octet_length("line") <= _NARROW_BYTES
    narrow, wide = (
        _majority_bits(
            _compute_bit_votes(lines.where(condition), n_blocks, similarity),
            n_blocks // 2,
            lane_bits,
        )
        for condition, lane_bits in ((is_short, _NARROW_LANE), (~is_short, _WIDE_LANE))
    )
    signature = struct("length", "telling", "blocks").alias("outline")
    return narrow.union(wide).select("node", signature)


def _passes_hamming_filter(n_blocks: int, similarity: float) -> Column:
    """Check whether signatures `outline` and `theirs` are close in length and Hamming distance.

    A bit differs with probability angle / pi, where the angle is between the two word sets. The
    threshold assumes that all edits replace words, and adds a margin for random variation.
    """
    left = col("outline")
    right = col("theirs")
    n_bits = n_blocks * BLOCK_BITS
    flip_prob = math.acos(max(1 - (1 - similarity) / _EDITS_PER_REPLACED, 0)) / math.pi
    max_hamming = n_bits * flip_prob + _STANDARD_DEVIATIONS * math.sqrt(
        n_bits * flip_prob * (1 - flip_prob)
    )
    block_diffs = (
        left["blocks"][n].bitwiseXOR(right["blocks"][n]) for n in range(n_blocks)
    )
    hamming = sum(map(bit_count, block_diffs))
    limit = max_edit_distance(greatest(left["length"], right["length"]), similarity)
    passes_length_filter = F.abs(left["length"] - right["length"]) <= limit
    return passes_length_filter & (
        ~(left["telling"] & right["telling"]) | (hamming <= max_hamming)
    )


def _passes_letter_filter(similarity: float, letters: Sequence[str]) -> Column:
    """Check whether the lengths and letter counts in `outline` and `theirs` allow a match."""
    left, right = col("outline"), col("theirs")
    limit = max_edit_distance(greatest(left["length"], right["length"]), similarity)
    missing_counts = ~(left["counted"] & right["counted"])
    return missing_counts | (
        edit_distance_lower_bound(left, right, len(letters)) <= limit
    )


def _letter_fields(length_col: str, letters: Sequence[str]) -> list[Column]:
    """Build the signature fields for `_passes_letter_filter` from the nullable `letter_counts`."""
    has_counts = isnotnull("letter_counts").alias("counted")
    return [
        has_counts,
        *letter_count_fields(col(length_col), col("letter_counts"), len(letters)),
    ]


def _has_few_words() -> Column:
    """Check whether `line` is short or starts with repeated words.

    Letter counts rarely rule out a match in longer prose.
    """
    leading_words = split(substring_index("line", " ", 2 * _TELLING_WORDS), " ")
    return array_size(array_distinct(leading_words)) < _TELLING_WORDS


def _passes_trigram_filter(similarity: float) -> Column:
    """Check whether the trigrams in `outline` and `theirs` allow a match. Missing trigrams pass."""
    left, right = col("outline"), col("theirs")
    limit = max_edit_distance(greatest(left["length"], right["length"]), similarity)
    return coalesce(trigram_edit_lower_bound(left, right) <= limit, lit(True))


def _should_emit_candidate() -> Column:
    """Check whether to emit `node` and `other` as a candidate pair in a block of `count` lines.

    Pairs in hot blocks are sampled so that a line gets about as many candidates as in the largest
    regular block. Unsampled pairs are handled by `_links_in_hot_blocks`.
    """
    pair_hash = xxhash64(least("node", "other"), greatest("node", "other"))
    return shiftrightunsigned(pair_hash, 11) / 2**53 * col("count") < _CROWDED


def _with_trigrams(texts: DataFrame) -> DataFrame:
    line = col("line")
    return texts.withColumn("trigrams", when(is_repetitive(line), trigram_counts(line)))


def _texts_with_letter_counts(
    texts: DataFrame, nodes: DataFrame, letters: Sequence[str]
) -> DataFrame:
    """Return the `line` of each given node, with `letter_counts` if it has few words."""
    selected_texts = texts.join(
        broadcast_if_small(stage(nodes.distinct())), "node", "left_semi"
    )
    counts = when(_has_few_words(), letter_counts(col("line"), letters))
    return selected_texts.withColumn("letter_counts", counts)


def _to_star_edges(components: DataFrame) -> DataFrame:
    """Link each component's smallest node to the rest, so resolving needs no more iterations."""
    non_roots = components.where(col("node") != col("component"))
    return non_roots.select("component", "node").toDF("node", "other")


def _exclude_compared_pairs(candidates: DataFrame, compared: DataFrame) -> DataFrame:
    return candidates.join(compared.hint("merge"), ["node", "other"], "left_anti")


def _exclude_connected_pairs(candidates: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        candidates = with_component(
            candidates, components, endpoint, f"{endpoint}_group"
        )
    return candidates.where(col("node_group") != col("other_group")).select(
        "node", "other"
    )


def _limit_candidates_per_line(candidates: DataFrame) -> DataFrame:
    """Sample a few lower-ID candidates per line, enough to connect lines that all match."""
    sampled = top_per_key(
        candidates, ["other"], [xxhash64("node", "other")], _FIRST_TRIES, "try"
    )
    return sampled.drop("try")


def _candidates_with_leaders(
    block_rows: DataFrame, signatures: DataFrame, close: Column
) -> DataFrame:
    """Return the (leader, line) pairs that satisfy `close`, deduplicated across blocks."""
    pairs = (
        block_rows.select("leader", "node")
        .toDF("node", "other")
        .repartition("other")
        .distinct()
    )
    pairs = pairs.join(signatures.toDF("other", "theirs"), "other").join(
        signatures, "node"
    )
    return pairs.where(close).select("node", "other")


def _candidates_with_secondary_leaders(
    hot_rows: DataFrame,
    signatures: DataFrame,
    compared: DataFrame,
    leader_links: DataFrame,
    close: Column,
) -> DataFrame:
    """Return new pairs between a block's lines and a sample of those not matching its leader."""
    matched = leader_links.select(
        col("other").alias("node"), col("node").alias("leader")
    )
    unmatched = stage(
        hot_rows.join(matched, ["node", "leader"], "left_anti").select("node", "block")
    )
    unmatched_counts = unmatched.groupBy("block").agg(F.count("*").alias("n_loose"))

    # Hash only the node, so blocks with the same lines sample the same secondary leaders.
    sample_value = shiftrightunsigned(xxhash64("node"), 11) / 2**53
    secondary_leaders = look_up(unmatched, unmatched_counts, ["block"]).where(
        sample_value * col("n_loose") < _DEPUTIES
    )
    secondary_leaders = stage(
        secondary_leaders.groupBy("node").agg(collect_list("block").alias("deputy_in"))
    )
    is_probe = coalesce(array_contains("deputy_in", col("block")), lit(False))
    members = hot_rows.join(signatures, "node").join(secondary_leaders, "node", "left")
    min_leaders = (
        leader_links.groupBy("other").agg(F.min("node")).toDF("node", "component")
    )
    members = with_component(members, min_leaders, "node", "group")
    groups_differ = col("outline.group") != col("theirs.group")
    pairs = _candidates_in_tiles(
        members, is_probe, struct("outline.*", "group"), groups_differ & close
    )
    candidates = stage(_exclude_compared_pairs(pairs, compared))
    release(unmatched, secondary_leaders)
    return candidates


def _build_block_members(
    block_rows: DataFrame,
    signatures: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    letters: Sequence[str],
) -> DataFrame:
    """Return each line's signature, `group`, shared blocks (`shares`) and largest block (`main`).

    `letter_counts` is set only for lines in a hot block or with an unreliable fingerprint.
    """
    memberships = block_rows.repartition("node").groupBy("node")
    memberships = memberships.agg(
        collect_list(struct("count", "block")).alias("shares")
    )
    members = with_component(
        memberships.join(signatures, "node"), components, "node", "group"
    )
    hot_nodes = stage(
        block_rows.where(col("count") > _CROWDED).select("node").distinct()
    )
    hot_flags = broadcast_if_small(hot_nodes).withColumn("crowded", lit(True))
    selected_texts = texts.join(hot_flags, "node", "left").where(
        col("crowded") | _has_few_words()
    )
    counts = selected_texts.select(
        "node", letter_counts(col("line"), letters).alias("letter_counts")
    )
    members = members.join(counts.hint("merge"), "node", "left")
    members = stage(members.withColumn("main", array_max("shares")["block"]))
    release(hot_nodes)
    return members


def _candidates_across_groups(
    members: DataFrame, close: Column, similarity: float, letters: Sequence[str]
) -> DataFrame:
    """Return candidate pairs that are not yet connected, filtering out the rest during the join.

    Lines with a passage in common share many blocks. If they have the same main block, they are
    paired only in that block.
    """
    members = _explode_blocks(members)
    fields = _letter_fields("outline.length", letters)
    signature = struct("outline.*", "group", "elsewhere", *fields)
    cohorts_differ = ~_in_same_cohort(col("outline"), col("theirs"))
    is_candidate = cohorts_differ & close & _passes_letter_filter(similarity, letters)

    # Every pair to compare in a block has at least one line outside the block's largest cohort.
    largest = stage(_largest_cohorts(members.where(col("count") > _CROWDED)))
    members = members.join(broadcast_if_small(largest), "block", "left")
    is_probe = ~_in_same_cohort(struct("group", "elsewhere"), col("largest"))
    candidates = stage(_candidates_in_tiles(members, is_probe, signature, is_candidate))
    release(largest)
    return candidates


def _hot_block_members(
    members: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Return hot-block members with their hot blocks (`shares`), `line` and current `group`."""
    hot_blocks = F.filter("shares", lambda block: block["count"] > _CROWDED)
    members = members.where(array_max(col("shares.count")) > _CROWDED)
    members = members.withColumn("shares", sort_array(hot_blocks, asc=False)).drop(
        "group"
    )
    selected_texts = texts.join(
        broadcast_if_small(members.select("node")), "node", "left_semi"
    )
    members = members.join(_with_trigrams(selected_texts).hint("merge"), "node")
    return with_component(members, components, "node", "group")


def _links_in_hot_blocks(
    members: DataFrame, close: Column, similarity: float, letters: Sequence[str]
) -> DataFrame:
    """Link each pair of groups that has matching lines satisfying `close` in a hot block.

    Text is shuffled to the tiles and verified during the join, so non-matching pairs are never
    stored or shuffled. Each pair is verified only in its largest shared block.
    """
    members = _explode_blocks(members.withColumn("crowds", col("shares.block")))
    largest = stage(_largest_cohorts(members))
    n_probes = col("count") - 1 - col("largest.size")
    members = members.join(broadcast_if_small(largest), "block").where(n_probes > 0)
    fields = _letter_fields("outline.length", letters)
    fields += ["group", "elsewhere", "crowds", "trigrams", "line"]
    sides = members.select(
        "node",
        "count",
        col("block").alias("crowd"),
        struct("outline.*", *fields).alias("outline"),
        (~_in_same_cohort(struct("group", "elsewhere"), col("largest"))).alias("left"),
        lit(True).alias("right"),
        chunk_count(n_probes, _LINES_PER_TILE).alias("n_blocks"),
        chunk_count(col("count"), _LINES_PER_TILE).alias("n_chunks"),
    )
    role = when(~col("left"), "host").when(~col("right"), "guest").otherwise("both")
    tiled = assign_bipartite_tiles(sides.withColumn("stray", col("left"))).withColumn(
        "role", role
    )

    # Comparing tiles is CPU-intensive, so partitions must not be coalesced by data size.
    tile_keys = ["crowd", "count", "block", "chunk"]
    tiled = tiled.repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
    probes, targets = (
        _exclude_role(tiled, excluded_role).select(
            *tile_keys, "node", "outline", "stray"
        )
        for excluded_role in ("host", "guest")
    )
    pairs = probes.join(
        targets.toDF(*tile_keys, "other", "theirs", "both_stray").hint("merge"),
        tile_keys,
    )

    left, right = col("outline"), col("theirs")
    is_canonical = (col("node") < col("other")) | ~col("both_stray")
    is_match = (
        when(~is_canonical | _in_same_cohort(left, right), False)
        .when(~(close & _passes_letter_filter(similarity, letters)), False)
        .when(
            array_intersect(left["crowds"], right["crowds"])[0] != col("crowd"), False
        )
        .when(~_passes_trigram_filter(similarity), False)
        .otherwise(within_edit_similarity(left["line"], right["line"], similarity))
    )
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    by_groups = pairs.where(is_match).groupBy(left["group"], right["group"])
    links = stage(
        by_groups.agg(F.min(struct(*endpoints)).alias("link")).select("link.*")
    )
    release(largest)
    return links


def _explode_blocks(members: DataFrame) -> DataFrame:
    """Explode `shares` to a row per block, setting `elsewhere` to `main` in non-main blocks."""
    members = members.select("*", inline("shares")).drop("shares")
    return members.withColumn("elsewhere", nullif("main", "block"))


def _in_same_cohort(member: Column, other: Column) -> Column:
    """Check whether two lines share a `group` or an `elsewhere` block, and so can be skipped."""
    same_cohort = (member["group"] == other["group"]) | (
        member["elsewhere"] == other["elsewhere"]
    )
    return coalesce(same_cohort, lit(False))


def _largest_cohorts(members: DataFrame) -> DataFrame:
    """Return the `largest` cohort per `block`: lines sharing a `group` or an `elsewhere` block."""
    paired_elsewhere = members.select("block", "elsewhere").dropna()
    cohorts = members.select("block", "group").unionByName(
        paired_elsewhere, allowMissingColumns=True
    )
    sizes = cohorts.groupBy("block", "group", "elsewhere").agg(
        F.count("*").alias("size")
    )
    largest = F.max(struct("size", "group", "elsewhere"))
    return sizes.groupBy("block").agg(largest.alias("largest"))


def _candidates_in_tiles(
    members: DataFrame, seeks: Column, outline: Column, close: Column
) -> DataFrame:
    """Return distinct `close` pairs in a block that include a probe (`seeks`), smaller node first.

    Large blocks are salted. Each line is hashed to one tile, and probes are replicated to all.
    """
    n_salts = chunk_count(col("count"), _LINES_PER_SALT)
    node_salt = pmod(F.hash("node"), n_salts)
    salts = when(seeks, sequence(lit(0), n_salts - 1)).otherwise(array(node_salt))
    role = (
        when(~seeks, "host").when(col("salt") != node_salt, "guest").otherwise("both")
    )
    salted = members.withColumn("salt", explode_outer(salts)).withColumn("role", role)
    tile_keys = ["block", "count", "salt"]
    salted = salted.repartition(*tile_keys)
    probes, targets = (
        _exclude_role(salted, excluded_role).select(
            *tile_keys, "node", outline.alias("outline"), "role"
        )
        for excluded_role in ("host", "guest")
    )
    pairs = probes.join(
        targets.toDF(*tile_keys, "other", "theirs", "their_role").hint("merge"),
        tile_keys,
    )
    is_canonical = (col("node") < col("other")) | (col("their_role") == "host")
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return pairs.where(is_canonical & close).select(endpoints).distinct()


def _exclude_role(tiled: DataFrame, excluded_role: str) -> DataFrame:
    """Drop rows with the given role, using explode to avoid predicate pushdown.

    A filter would be pushed below the shuffle, so the two join sides could not reuse the exchange.
    """
    return tiled.select("*", explode(when(col("role") != excluded_role, array("role"))))


def _verified(
    candidates: DataFrame, texts: DataFrame, similarity: float, letters: Sequence[str]
) -> DataFrame:
    """Return the matching candidates. Text is joined only to pairs that pass the count filters."""
    nodes = candidates.select(explode(array("node", "other")).alias("node"))
    with_counts = _texts_with_letter_counts(texts, nodes, letters).withColumn(
        "length", F.length("line")
    )
    staged = stage(_with_trigrams(with_counts))
    with_counts = staged.hint("merge")
    fields = _letter_fields("length", letters)
    signatures = with_counts.select(
        "node", struct("length", "trigrams", *fields).alias("outline")
    )
    pairs = candidates.join(signatures.toDF("other", "theirs"), "other").join(
        signatures, "node"
    )
    passes_count_filters = _passes_letter_filter(
        similarity, letters
    ) & _passes_trigram_filter(similarity)
    pairs = pairs.where(passes_count_filters).select("node", "other")

    # Verifying pairs is CPU-intensive, so partitions must not be coalesced by data size.
    texts = with_counts.select("node", "line")
    pairs = pairs.join(texts, "node").repartition(
        get_shuffle_partitions(texts.sparkSession), "other"
    )
    pairs = pairs.join(texts.toDF("other", "rival"), "other")
    is_match = within_edit_similarity(col("line"), col("rival"), similarity)
    links = stage(pairs.where(is_match).select("node", "other"))
    release(staged)
    return links

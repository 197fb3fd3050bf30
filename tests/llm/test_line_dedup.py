"""Tests for line deduplication against a reference SimHash and brute-force comparison."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import numpy as np
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    split,
    struct,
    xxhash64,
)

from marketpanel.llm import queries, simhash
from marketpanel.llm.letters import (
    letter_count_fields,
    edit_distance_lower_bound,
    letter_counts,
)
from marketpanel.llm.line_dedup import dedup_lines
from marketpanel.llm.simhash import (
    BLOCK_BITS,
    compute_fingerprints,
    similar_lines,
    within_edit_similarity,
)
from marketpanel.llm.text import normalise_words
from tests.comparison import sample_data
from tests.llm.corpora import (
    replace_words,
    connected_components,
    edge_case_rows,
    random_text,
)
from tests.llm.results import count_rows


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    row = offsets
    for char in left:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def are_similar(left, right, threshold_pct=80):
    return 100 * edit_distance(left, right) <= (100 - threshold_pct) * max(
        len(left), len(right)
    )


def test_keeps_first_occurrence_of_exact_and_near_duplicate_lines(documents):
    long_line = random_text(1, 200)
    rows = [
        (2, "Accept all cookies!\nOwn words of two.\n\n---\nown  WORDS of two", "a"),
        (1, f"accept all, cookies\r\n{long_line}\n\n---", "a"),
        (
            3,
            f"{replace_words(long_line, 1, 1)}\nOwn words of three, which are others.",
            "a",
        ),
        (4, "ACCEPT ALL COOKIES", "a"),
        (None, "Accept all cookies\nOnly here", "a"),
        (5, " ".join(reversed(long_line.split())), "a"),
    ]
    expected = [
        (1, rows[1][1]),
        (2, "Own words of two.\n\n---"),
        (3, "Own words of three, which are others."),
        (4, ""),
        (None, "Only here"),
        (5, rows[5][1]),
        *(row[:2] for row in edge_case_rows()),
    ]
    assert count_rows(
        dedup_lines(documents(rows + edge_case_rows())), "doc_id", "text"
    ) == Counter(expected)


def test_handles_empty_input(documents):
    assert dedup_lines(documents([])).collect() == []


def get_block_tokens(line, block, n_blocks):
    words = list(dict.fromkeys(line.split()))
    if len(words) < n_blocks:
        return words
    max_tokens = len(words) * (n_blocks - 1) // n_blocks
    n_tokens = max_tokens - max_tokens % 2 ** max(max_tokens.bit_length() - 4, 0)
    excluded = words[block * n_tokens // (n_blocks - 1) :][: len(words) - n_tokens]
    return [
        w
        for w in words
        if w not in excluded or 5 * len(w.encode()) > len(line.encode())
    ]


def are_candidates(left_blocks, right_blocks):
    hamming_distances = [(a ^ b).bit_count() for a, b in zip(left_blocks, right_blocks)]
    return 0 in hamming_distances and 4 * sum(hamming_distances) <= BLOCK_BITS * len(
        left_blocks
    )


def test_each_block_is_bitwise_majority_of_token_hashes(table):
    texts = [random_text(size, size) for size in (1, 2, 5, 6, 7, 41, 300, 330, 3000)]
    texts += ["again and again", f"a b c d {'e' * 30} f g h"]
    lines_df = table("node long, line string", list(enumerate(texts)))
    words_df = lines_df.select(explode(split("line", " ")).alias("word"))
    hashes_col = array(*(xxhash64(xxhash64("word"), lit(n)) for n in range(3)))
    hashes = dict(words_df.select("word", hashes_col).collect())
    for node, blocks in compute_fingerprints(lines_df, 6, 0.8).collect():
        for n, block in enumerate(blocks):
            token_hashes = [
                hashes[w][n // 2] >> n % 2 * BLOCK_BITS
                for w in get_block_tokens(texts[node], n, 6)
            ]
            bit_counts = [
                sum(h >> bit & 1 for h in token_hashes) for bit in range(BLOCK_BITS)
            ]
            assert block == sum(
                (2 * count > len(token_hashes)) << bit
                for bit, count in enumerate(bit_counts)
            )


def test_fingerprints_recall_single_word_edits_in_short_and_long_lines(table):
    sizes, n_trials = (8, 10, 20, 50, 200), 200
    originals = [
        random_text(size * n_trials + n, size)
        for size in sizes
        for n in range(n_trials)
    ]
    texts = originals + [replace_words(text, n, 1) for n, text in enumerate(originals)]
    lines_df = table("node long, line string", list(enumerate(texts)))
    blocks = dict(compute_fingerprints(lines_df, 6, 0.8).collect())
    detected = [
        are_candidates(blocks[n], blocks[n + len(originals)])
        for n in range(len(originals))
    ]
    assert np.reshape(detected, (len(sizes), n_trials)).mean(axis=1).min() >= 0.95


def test_lines_differing_by_long_token_do_not_create_hot_block(table):
    tokens = [random_text(n, 6).replace(" ", "") for n in range(500)]
    rows = [(n, f"the key for this visit is {token}") for n, token in enumerate(tokens)]
    fingerprints = compute_fingerprints(
        table("node long, line string", rows), 6, 0.8
    ).collect()
    assert (
        max(
            Counter(
                pair for row in fingerprints for pair in enumerate(row.blocks)
            ).values()
        )
        < 25
    )


def test_components_match_brute_force(table):
    long_tokens = random_text(2, 40).split()
    short_tokens = random_text(3, 5).split()
    orders = [
        long_tokens,
        long_tokens[::-1],
        long_tokens[20:] + long_tokens[:20],
        long_tokens[2:] + long_tokens[:2],
    ]
    texts = sorted(
        {replace_words(" ".join(o), n, n % 3) for o in orders for n in range(14)}
    )
    # These lines share a fingerprint but form more groups than a block has secondary leaders.
    reordered = [" ".join(order) for order in permutations(short_tokens)][::4]
    texts += reordered + [f"{line} {min(short_tokens, key=len)}" for line in reordered]
    lines_df = table("node long, line string", list(enumerate(texts)))
    blocks = dict(compute_fingerprints(lines_df, 6, 0.8).collect())

    pairs = combinations(blocks, 2)
    candidates = [(i, j) for i, j in pairs if are_candidates(blocks[i], blocks[j])]
    verified_pairs = [(i, j) for i, j in candidates if are_similar(texts[i], texts[j])]
    assert len(reordered) < len(verified_pairs) < len(candidates)
    actual = similar_lines(lines_df, 6, 0.8).collect()
    all_edges = [
        (i, j) for i, j in combinations(blocks, 2) if are_similar(texts[i], texts[j])
    ]
    assert connected_components(blocks, actual) == connected_components(
        blocks, all_edges
    )


def perturb_line(line, seed, vocabulary):
    """Randomly replace, insert and delete words while the result stays similar to the line."""
    rng, variant = random.Random(seed), line
    while True:
        tokens = variant.split()
        position = rng.randrange(len(tokens))
        n_old, n_new = rng.choice([(1, 1), (1, 1), (0, 1), (1, 0)])
        tokens[position : position + n_old] = rng.choices(vocabulary, k=n_new)
        if not are_similar(line, " ".join(tokens)):
            return variant
        variant = " ".join(tokens)


def test_recall_on_perturbed_sample_lines_against_brute_force(spark, table):
    docs_df = queries.read_table(spark, sample_data("sf0.001"), "documents")
    exploded_df = docs_df.select(explode(split("text", "\n")).alias("line"))
    sample = {
        line for (line,) in exploded_df.select(normalise_words(col("line"))).collect()
    }
    originals = random.Random(0).sample(
        sorted(line for line in sample if 0 < len(line) < 400), 300
    )
    words = " ".join(originals).split()
    texts = sorted(
        {
            *originals,
            *(perturb_line(line, n, words) for n, line in enumerate(originals)),
        }
    )
    lines_df = table("node long, line string", list(enumerate(texts)))

    pairs_df = lines_df.join(
        lines_df.toDF("other", "rival"), col("node") < col("other")
    )
    max_edits = "int(greatest(length(line), length(rival)) div 5)"
    all_edges = (
        pairs_df.where(f"levenshtein(line, rival, {max_edits}) >= 0")
        .select("node", "other")
        .collect()
    )
    groups = connected_components(
        range(len(texts)), similar_lines(lines_df, 6, 0.8).collect()
    )
    expected_groups = connected_components(range(len(texts)), all_edges)
    assert len(all_edges) > 250
    assert np.mean([groups[i] == groups[j] for i, j in all_edges]) >= 0.98
    assert all(
        expected_groups[node] == expected_groups[root] for node, root in groups.items()
    )


def test_removes_near_duplicates_of_short_and_unspaced_lines(documents):
    unspaced = "".join(map(chr, range(0x4E00, 0x4E00 + 150)))
    variants = {
        "colour": "color",
        "privacy policy": "privicy polcy",
        "abcdefghijklmnop": "abcXefgYijkZmnop",
        "subscribe to the newsletter": "subscribe to our newsletters",
        unspaced: "".join(
            "x" if n % 30 == 9 else char for n, char in enumerate(unspaced)
        ),
    }
    rows = [
        (1, "\n".join(variants), "a"),
        (2, "\n".join([*variants.values(), "collar"]), "a"),
    ]
    expected = Counter([rows[0][:2], (2, "collar")])
    assert count_rows(dedup_lines(documents(rows)), "doc_id", "text") == expected


def test_cluster_with_dissimilar_block_leader_avoids_pair_explosion(table, monkeypatch):
    words = ["aaa", "bbb", "ccc", "ddd", "eee"]
    cluster = [" ".join([*words * 6, *suffix]) for suffix in product(words, repeat=4)]
    lines_df = table(
        "node long, line string", list(enumerate([" ".join(words), *cluster]))
    )
    candidate_counts = []
    original_verified = simhash._verified

    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(simhash, "_verified", spy_verified)
    groups = connected_components(
        range(len(cluster) + 1), similar_lines(lines_df, 6, 0.8).collect()
    )
    assert Counter(groups.values()) == {0: 1, 1: len(cluster)}
    assert sum(candidate_counts) < 25 * len(cluster)


def test_edit_similarity_fast_paths_match_reference(table):
    rng = random.Random(3)

    def random_line():
        return " ".join(rng.choices(["a", "ab", "é", "b🙂a"], k=rng.randint(1, 7)))

    pairs = [(random_line(), random_line()) for _ in range(3000)] + [
        ("abcde", "abcdx"),
        ("a b", "a b"),
    ]
    for n in range(40):
        long_line = random_text(n, 120)
        pairs.append(
            (long_line, " ".join(replace_words(long_line, n, n).split()[n % 7 :]))
        )
    predicates = [
        within_edit_similarity(col("a"), col("b"), threshold)
        for threshold in (0.8, 0.6)
    ]
    for left, right, *actual in (
        table("a string, b string", pairs).select("*", *predicates).collect()
    ):
        assert actual == [are_similar(left, right, 80), are_similar(left, right, 60)], (
            left,
            right,
        )


def test_letter_count_bound_never_exceeds_edit_distance(table):
    rng = random.Random(4)
    letters = ["a", "é", "🙂", " "]
    texts = ["".join(rng.choices("abcé🙂 ", k=rng.randint(1, 12))) for _ in range(2000)]
    pairs_df = table(
        "a string, b string", [*zip(texts[::2], texts[1::2]), ("aaaa", "é🙂")]
    )

    def build_outline(name):
        fields = letter_count_fields(
            length(name), letter_counts(col(name), letters), len(letters)
        )
        return struct(length(name).alias("length"), *fields).alias(f"of_{name}")

    bound = edit_distance_lower_bound(col("of_a"), col("of_b"), len(letters))
    rows = (
        pairs_df.select("*", build_outline("a"), build_outline("b"))
        .select("a", "b", bound)
        .collect()
    )
    assert all(abs(len(a) - len(b)) <= n <= edit_distance(a, b) for a, b, n in rows)
    assert ("aaaa", "é🙂", 4) in rows


def test_dissimilar_lines_sharing_a_passage_avoid_pair_explosion(table, monkeypatch):
    # These lines are synthetic test data.
    words = map("".join, combinations("abcdefghijklmnopqrst", 2))
    texts = [" ".join(["the"] * 8 + [word * 3] * 40) for word in words]
    compared_pairs = []
    original_verified = simhash._verified

    def spy_verified(candidates_df, *args):
        compared_pairs.extend(candidates_df.select("node", "other").collect())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(simhash, "_verified", spy_verified)
    assert similar_lines(
        table("node long, line string", list(enumerate(texts))), 6, 0.8
    ).isEmpty()
    assert len(set(compared_pairs)) == len(compared_pairs) < 25 * len(texts)


def test_cluster_blocked_only_with_dissimilar_lines_avoids_pair_explosion(
    table, monkeypatch
):
    cluster = [f"{'a' * 30}{n:03}" for n in range(120)]
    lines_df = table("node long, line string", list(enumerate(["a" * 60, *cluster])))
    candidate_counts = []
    original_verified = simhash._verified

    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(simhash, "_verified", spy_verified)
    monkeypatch.setattr(simhash, "_DEPUTIES", 0)
    monkeypatch.setattr(simhash, "stretch_keys", lambda *_: array(lit(-1).cast("long")))
    groups = connected_components(
        range(len(cluster) + 1), similar_lines(lines_df, 6, 0.8).collect()
    )
    assert Counter(groups.values()) == {0: 1, 1: len(cluster)}
    assert sum(candidate_counts) < 5 * len(cluster)

"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Hashable, Iterable

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Named after the operators' intermediate and output columns, to test for name collisions.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "key",
        "Fact",
        "size",
        "hash",
        "node",
        "group",
        "rank",
        "line",
        "block",
        "count",
    ),
    *(
        "bucket",
        "copies",
        "salt",
        "content",
        "rival",
        "tag",
        "position",
        "text_hash",
        "a.b c",
    ),
]


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, nearly all distinct."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng.randrange(10**9), 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicate rows and ids."""
    return [
        (901, None, "a"),
        (902, "", "a"),
        (903, " \t\r\n ", None),
        (None, None, None),
        (None, random_text(904, 30), "b"),
        (905, random_text(905, 30), "b"),
        (905, random_text(905, 30), "b"),
        (906, random_text(906, 30), None),
        (906, random_text(907, 30), "a"),
        (908, random_text(908, 60_000), "a"),
        (909, "x" * 50_000, "b"),
        (-910, "Ünïcode İ 漢字 🙂 é   \x00 ﻿ end", "é"),
    ]


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each row's component. Edges are pairs of row indices."""
    roots = connected_components(range(len(ids)), edges)
    min_id_by_root: dict[int, int] = {}
    for index, root in roots.items():
        if ids[index] is not None:
            min_id_by_root[root] = min(ids[index], min_id_by_root.get(root, ids[index]))
    return [min_id_by_root.get(root) for root in roots.values()]

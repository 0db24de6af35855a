"""Synthetic text generators and helpers for the corpus operator tests."""

import random

SYLLABLES = (
    "ba",
    "ker",
    "lo",
    "min",
    "sta",
    "vé",
    "tru",
    "on",
    "qui",
    "zel",
    "pa",
    "dor",
    "ñu",
    "wi",
    "fen",
    "go",
)

DIALECTS = {"north": SYLLABLES[:7], "middle": SYLLABLES[5:12], "south": SYLLABLES[9:]}

DOCUMENT_SCHEMA = "doc_id long, text string"


def words(seed: int, count: int, syllables: tuple[str, ...] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(
    seed: int, count: int = 60, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate a single line of synthetic text with ten words per sentence."""
    tokens = words(seed, count, syllables)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def collect_by_key(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

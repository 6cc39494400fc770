"""Synthetic test documents and pure-Python reference implementations of logic shared by several operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_words(n_words, seed, n_distinct=5000):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_distinct)}" for _ in range(n_words)]


def replace_random_words(words, n_edits, seed):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return words


def split_words(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)

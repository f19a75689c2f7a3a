"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

_WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_TOKEN_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = _WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text))
    return frozenset(ngrams(words, min(shingle_size, len(words))) if words else ())


def smallest_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def near_duplicates(
    texts: dict, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Return (id, shingle count, component, keep flag) rows using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    edges = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    )
    roots = smallest_reachable(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def benchmark_hits(texts: list, items: list[tuple], min_words: int = 10) -> list[tuple]:
    """Return each text's word count, matched word positions and matched benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = _ALPHANUMERIC_TOKEN_PATTERN.findall(ascii_lower(text))
        for ngram in ngrams(words, min(min_words, len(words))) if words else ():
            ngram_index[ngram].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for text in texts:
        words = _ALPHANUMERIC_TOKEN_PATTERN.findall(ascii_lower(text))
        hit_positions = set()
        item_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, n)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + n))
                    item_ids |= ngram_index[ngram]
        results.append((len(words), hit_positions, item_ids))
    return results


def text_counts(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = _WHITESPACE_TOKEN_PATTERN.findall(text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if _WHITESPACE_TOKEN_PATTERN.search(line)
    ]
    five_grams = ngrams(words, 5)
    counts = Counter(five_grams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(five_grams)
        if counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )

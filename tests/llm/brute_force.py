"""Brute-force reference implementations of the corpus operators, for small inputs only."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import numpy as np


def find_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the maximal byte ranges covered by windows that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    spans = [[] for _ in texts]
    for doc_spans, hashes in zip(spans, window_hashes):
        for start in (
            i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            doc_spans.append(
                (
                    (
                        doc_spans.pop()[0]
                        if doc_spans and doc_spans[-1][1] >= start
                        else start
                    ),
                    start + window_size,
                )
            )
    return spans


def without_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def text_components(
    texts: Mapping[int, str | None], min_jaccard_pct: int
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n
        >= min_jaccard_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return smallest_reachable(texts, edges)


def is_valid_vector(vector: Sequence[float | None] | None) -> bool:
    return (
        bool(vector)
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    )


def nearest(
    vectors: Mapping[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    candidate_ids = [
        vec_id
        for vec_id, vector in vectors.items()
        if vec_id != query_id and is_valid_vector(vector)
    ]
    scores = (
        np.array([vectors[vec_id] for vec_id in candidate_ids], float)
        * vectors[query_id]
    ).cumsum(axis=1)[:, -1]
    return sorted(
        zip(candidate_ids, scores.tolist()), key=lambda match: (-match[1], match[0])
    )[:k]


def deduplicate_vectors(
    rows: Sequence[tuple], min_cosine: float
) -> list[tuple[int, int, int, bool]]:
    """Return (id, degree, component ID, is kept) for each (id, vector, label) row."""
    valid_rows = [row for row in rows if is_valid_vector(row[1]) and row[2] is not None]
    ids, vectors, labels = map(np.array, zip(*valid_rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = ids[
        np.argwhere(
            np.triu(
                (normalized @ normalized.T >= min_cosine) & (labels[:, None] == labels),
                1,
            )
        )
    ]
    roots = smallest_reachable((row[0] for row in rows), edges.tolist())
    degrees = Counter(edges.ravel().tolist())
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    )

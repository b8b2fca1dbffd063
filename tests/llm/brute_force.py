"""Brute-force reference implementations of the word-level operators."""

from __future__ import annotations

import re
from collections import defaultdict


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_components(nodes, edges) -> dict:
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def expected_near_duplicate_rows(rows: list[tuple]) -> list[tuple]:
    docs = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in docs if doc_id is not None
    ]
    edges = [
        (a, b)
        for index, (a, left) in enumerate(docs_with_id)
        for b, right in docs_with_id[:index]
        if 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
        and (overlap := len(left & right))
        and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
    ]
    roots = find_components([doc_id for doc_id, _ in docs_with_id], edges)
    return [
        (doc_id, len(shingles), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, shingles in docs
    ]


def expected_remaining_words(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's id, word count and words left after removing windows seen in a document with a smaller id."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    result = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        repeat_starts = [
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + n for start in repeat_starts for n in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return result

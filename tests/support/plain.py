"""Simple, unoptimized Python reference implementations that share no code with the library."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import json
import math
import struct

import numpy as np
import regex

PUNCTUATION = set(".!/_,$%^*(+\"'~@#&—！，。？、￥…（）")


def words(text):
    return None if text is None else regex.findall(r"[\p{L}\p{N}]+|[^ \t\r\n]", text)


def compact(text):
    return "".join(
        c for c in regex.sub(r"\p{White_Space}", "", text) if c not in PUNCTUATION
    )


def spaced(text):
    return "".join(c for c in text if c not in PUNCTUATION and c != ")")


def split_characters(text):
    return None if text is None else [c for c in spaced(text) if c != " "]


def segment(text, counts):
    """Segment text into tokens. The text must already be cleaned."""
    tokens = []
    for chunk in regex.findall(r"(?s)[一-龥]+|[A-Za-z0-9]+|.", text):
        tokens += (
            _best_segmentation(chunk, counts) if "一" <= chunk[0] <= "龥" else [chunk]
        )
    return tokens


def _best_segmentation(text, counts):
    best = {len(text): (0.0, [])}
    for start in reversed(range(len(text))):
        candidates = [
            (
                math.log(counts.get(text[start:end], 1) / counts.total) + best[end][0],
                [text[start:end], *best[end][1]],
            )
            for end in range(len(text), start, -1)
            if end == start + 1 or text[start:end] in counts
        ]
        best_score = max(score for score, _ in candidates)
        best[start] = best_score, next(
            tokens for score, tokens in candidates if score >= best_score - 1e-9
        )
    return best[0][1]


class WordCounts(dict):
    def __init__(self, entries):
        for word, freq in entries:
            if word is not None and freq is not None and freq > 0:
                self[word] = self.get(word, 0) + freq
        self.total = sum(self.values()) or 1


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def lstm_states(tensors, layer, inputs):
    """Return the initial zero state followed by the hidden state after each input."""
    w, u, b = (tensors[f"{layer}.{suffix}"] for suffix in "wub")
    c = np.zeros(u.shape[1])
    states = [np.zeros(u.shape[1])]
    for x in inputs:
        i, f, g, o = (w @ x + u @ states[-1] + b).reshape(4, -1)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        states.append(sigmoid(o) * np.tanh(c))
    return states


def logit(tensors, inputs):
    forward = lstm_states(tensors, "fwd", inputs)
    backward = lstm_states(tensors, "bwd", inputs[::-1])
    features = np.concatenate([forward[-1], backward[-1]])
    if "top.w" in tensors:
        features = lstm_states(
            tensors,
            "top",
            [np.concatenate(h) for h in zip(forward[1:], backward[:0:-1])],
        )[-1]
    return float(tensors["head.w"][0] @ features + tensors["head.b"][0])


class CosineIndex:
    """Brute-force cosine similarity index. Word vectors must be supplied in ascending word id order."""

    def __init__(self, vectors):
        self.words = [word for word, vector in vectors.items() if np.any(vector)]
        self.units = np.array(
            [vectors[word] / np.linalg.norm(vectors[word]) for word in self.words]
        )

    def nearest(self, vector, k=1):
        if not self.words or not np.any(vector):
            return []
        cosines = self.units @ vector / np.linalg.norm(vector)
        neighbours = []
        for _ in range(min(k, len(self.words))):
            best_index = np.flatnonzero(cosines >= cosines.max() - 1e-9)[0]
            neighbours.append((self.words[best_index], float(cosines[best_index])))
            cosines[best_index] = -np.inf
        return neighbours


def least_squares(sources, targets):
    solution = np.linalg.pinv(
        np.c_[np.array(sources), np.ones(len(sources))], 1e-12
    ) @ np.array(targets)
    return solution[:-1].T.round(13), solution[-1].round(13)


def decompress_file(name, content):
    return {"gz": gzip.decompress, "bz2": bz2.decompress}.get(
        name.rpartition(".")[2], bytes
    )(content)


def number(text):
    return (
        float(text)
        if text
        and regex.fullmatch(r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", text)
        else None
    )


def decode_lines(content):
    return [line.removesuffix("\r") for line in content.decode().split("\n")]


def parse_csv_records(content, encoding):
    records = list(csv.reader(io.StringIO(content.decode(encoding), newline="")))
    return [[field or None for field in record] for record in records[1:]]


def parse_dump_record(line):
    """Parse one JSON line into (overall, text, is_bad)."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
        overall = record.get("overall")
        text = record.get("reviewText")
    except (ValueError, AttributeError):
        return None, None, True
    if type(overall) not in (int, float, type(None)) or type(text) not in (
        str,
        type(None),
    ):
        return None, None, True
    return None if overall is None else float(overall), text, False


def parse_text_vectors(content):
    """Parse a text vector file into a word-to-vector dict, which is empty if the file is malformed."""
    header, *lines = content.removesuffix(b"\n").split(b"\n")
    try:
        count, dim = map(int, header.split())
        fields = [line.rstrip(b" \r").split(b" ") for line in lines[:count]]
        entries = [
            (word, np.array([float(x) for x in values], np.float32))
            for word, *values in fields
        ]
    except ValueError:
        return {}
    return (
        _deduplicate_entries(entries)
        if [len(vector) for _, vector in entries] == [dim] * count
        else {}
    )


def parse_binary_vectors(content):
    """Parse a binary vector file into a word-to-vector dict, which is empty if the file is malformed."""
    entries = []
    try:
        header, remaining = content.split(b"\n", 1)
        count, dim = map(int, header.split())
        for _ in range(count):
            word, remaining = remaining.split(b" ", 1)
            entries.append((word, np.array(struct.unpack_from(f"<{dim}f", remaining))))
            remaining = remaining[4 * dim :].removeprefix(b"\n")
    except (ValueError, struct.error):
        return {}
    return _deduplicate_entries(entries)


def _deduplicate_entries(entries):
    vectors_by_word = {}
    for word, vector in entries:
        vectors_by_word.setdefault(word.decode(errors="ignore"), vector)
    return vectors_by_word

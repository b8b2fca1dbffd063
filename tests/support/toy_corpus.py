"""Tables for a synthetic bilingual corpus in which a few cue words determine each review's sentiment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DIM = 12
N_WORDS, N_CUES = 60, 4
ENGLISH = [f"w{n}" for n in range(N_WORDS)]
CHINESE = [chr(0x4E10 + n) for n in range(N_WORDS)]


def cue_words(label: int) -> range:
    return range(1 + label * N_CUES, 1 + (label + 1) * N_CUES)


def generate_reviews(
    n_reviews: int, rng: np.random.Generator
) -> list[tuple[int, list[int]]]:
    """Generate random reviews as (label, word ids) pairs."""
    reviews = []
    for label in rng.integers(0, 2, n_reviews).tolist():
        neutral_ids = rng.integers(1 + 2 * N_CUES, N_WORDS, rng.integers(1, 8))
        reviews.append(
            (
                label,
                rng.permutation(
                    [*neutral_ids, *rng.choice(cue_words(label), 3)]
                ).tolist(),
            )
        )
    return reviews


def write_toy_tables(output_dir, n_reviews: int = 500) -> None:
    rng = np.random.default_rng(3)
    en_vectors = rng.normal(0, 0.5, (N_WORDS, DIM))
    zh_vectors = en_vectors @ np.linalg.qr(rng.normal(size=(DIM, DIM)))[0] + 0.1
    en_reviews = generate_reviews(n_reviews, rng)
    zh_reviews = generate_reviews(n_reviews, rng)
    tables = {
        "en_reviews": {
            "review_id": range(n_reviews + 3),
            "overall": [1.0 + 4 * label for label, _ in en_reviews] + [3.0, 5.0, 5.0],
            "review_text": [
                " ".join(ENGLISH[n] for n in word_ids) for _, word_ids in en_reviews
            ]
            + ["w1", None, ""],
        },
        "zh_reviews": {
            "review_id": range(n_reviews + 2),
            "source_file": ["pos" if label else "neg" for label, _ in zh_reviews]
            + ["pos", "neg"],
            "row_index": ["1"] * (n_reviews + 1) + [""],
            "content": [
                "".join(CHINESE[n] for n in word_ids) for _, word_ids in zh_reviews
            ]
            + [None, "。"],
            "score": [1.0 + 4 * label for label, _ in zh_reviews] + [None, 1.0],
        },
        "wordsim": {
            "cn1": CHINESE[:10],
            "cn2": CHINESE[10:20],
            "en1": ENGLISH[:10],
            "en2": ENGLISH[10:20],
        },
        "glossary": {"line_id": range(N_WORDS), "cn1": CHINESE, "en1": ENGLISH},
        "zh_dictionary": {"word": CHINESE, "freq": [5] * N_WORDS},
    }
    for name, words, vectors in (
        ("en_vectors", ENGLISH, en_vectors),
        ("zh_vectors", CHINESE, zh_vectors),
    ):
        tables[name] = {
            "word_id": range(N_WORDS),
            "word": words,
            "vector": list(vectors.astype(np.float32)),
        }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")

"""Small versions of all tables, covering edge cases. All texts and corrupted files are synthetic test data."""

from __future__ import annotations

import bz2
import gzip
import struct
from datetime import UTC, datetime, timedelta
from itertools import cycle
from math import nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tonebridge.models.networks import Network

DIM = 6
BIG_ID = 2**40
START = datetime(2025, 3, 1, 23, 0, tzinfo=UTC)
FLOATS = pa.list_(pa.float32())

ENGLISH_TEXTS = [
    "good phone, don't regret it!",
    None,
    "",
    "  \t",
    "NA",
    ' "Good" \\ bad\r\nslow\rend\n',
    "bad " * 301 + "tail",
    "cafe\u0301 a\u00a0lot 👍🏽 re_cut ² <unk> </s> 𠀋",
    "good phone, don't regret it!",
    "slow and bad",
    '\\"',
]
CHINESE_TEXTS = [
    "手机很好用！",
    None,
    "",
    "。。。",
    "NA",
    "不好 用(很慢)\u3000good，4K屏幕\t𠀋👍🏽\nＯＫ",
    "很好用" * 70 + "差",
    "手机很好用！",
    "天天天",
    "的屏幕差\u00a0\u0085慢 〇 Good phone",
    "电池零罕",
]
RATINGS = [5.0, 1.0, 4.0, 2.0, 3.0, None, nan, 3.5, -1.0, 9.0, 2.9, 5.0, 1.0]
ENGLISH_WORDS = [
    "</s>",
    "good",
    "bad",
    "phone",
    "slow",
    "very",
    "screen",
    ",",
    "<unk>",
    "poor",
    "nil",
    "fine",
    "twin",
]
CHINESE_IDS = {
    "的": 0,
    "好": 1,
    "很": 3,
    "手机": 4,
    "差": 9,
    "慢": 12,
    "不": 13,
    "用": 20,
    "零": 21,
    "天": 22,
    "g": 23,
}
CHINESE_IDS |= {"好用": 30_000, "屏幕": 59_999, "电池": 60_000, "罕": BIG_ID}


def random_tensors(network: Network, rng: np.random.Generator) -> dict[str, np.ndarray]:
    return {name: rng.normal(0, 0.7, shape) for name, shape in network.shapes().items()}


def write_edge_case_tables(output_dir) -> None:
    rng = np.random.default_rng(5)
    tables = (
        _make_review_tables()
        | _make_word_list_tables()
        | _vectors(rng)
        | _make_log_tables()
        | _make_weights_table(rng)
        | _make_landing_files_table()
    )
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def _cycle_values(values, n):
    return [value for value, _ in zip(cycle(values), range(n))]


def _rows_to_columns(column_names, rows):
    return dict(zip(column_names.split(), map(list, zip(*rows))))


def _make_review_tables():
    n = 45
    ids = [BIG_ID, -7, *range(3 * n, 6, -3)]
    timestamps = [
        None,
        START,
        START + timedelta(seconds=3599.9),
        START + timedelta(hours=1),
        START - timedelta(400),
    ]
    lines = list(
        zip(
            ids,
            _cycle_values(["s1", None], n),
            _cycle_values(timestamps, n),
            _cycle_values(CHINESE_TEXTS, n),
        )
    )
    return {
        "en_reviews": {
            "review_id": ids,
            "product_id": _cycle_values(["p1", "p1", None, "p2"], n),
            "reviewer_id": _cycle_values(["u1", ""], n),
            "overall": _cycle_values(RATINGS, n),
            "review_text": _cycle_values(ENGLISH_TEXTS, n),
            "summary": _cycle_values(["null", " ", None], n),
            "verified": _cycle_values([True, False], n),
            "reviewed_at": _cycle_values(timestamps, n),
        },
        "zh_reviews": {
            "review_id": ids,
            "source_file": _cycle_values(["pos", "neg"], n),
            "row_index": _cycle_values(["0", "1", "", " ", None, "x", "1"], n),
            "content": _cycle_values(CHINESE_TEXTS, n),
            "score": _cycle_values(RATINGS, n),
            "product_id": [
                "p1",
                "only-null-text",
                *_cycle_values(["p1", "p1", None, "P1"], n - 2),
            ],
        },
        "live_texts": _rows_to_columns(
            "line_id session_id sent_at text", lines + lines[:9] + lines[:1] * 25
        ),
    }


def _make_word_list_tables():
    wordsim = [
        ("好", "差", "good", "bad", 1.0),
        ("好", "差", "good", "bad", 1.0),
        ("手机", None, "phone", None, None),
        (None, "慢", "lost", "slow", nan),
        ("", "很", "empty", "Very", 2.0),
        ("零", "天", "nil", " good", 2.0),
    ]
    glossary = [
        (BIG_ID, "好", "fine,good"),
        (9, "好", "good"),
        (2, "好", ",nothing first"),
        (3, "很", "very,quite"),
        (4, "屏幕", "screen"),
        (5, "很 好\u3000差", "very good"),
        (6, "差", "poor，bad"),
        (7, None, "orphan"),
        (8, "慢", None),
        (11, "慢", "slow"),
        (12, "电池", 'the "cell"\r\n'),
        (13, "很", "very"),
        (14, "不", "bad"),
    ]
    dictionary = [
        ("手机", 50),
        ("很", 25),
        ("很", 15),
        ("好用", 30),
        ("很好", 20),
        ("用", 10),
        ("天天", 8),
        ("屏幕", 9),
    ]
    dictionary += [
        (None, 99),
        ("不好", 0),
        ("很慢", None),
        ("4K屏幕", 7),
        ("电池", 3),
        ("", 2),
        ("差慢", -4),
    ]
    return {
        "wordsim": _rows_to_columns("cn1 cn2 en1 en2 score", wordsim),
        "glossary": _rows_to_columns("line_id cn1 en1", glossary),
        "zh_dictionary": _rows_to_columns("word freq", dictionary),
    }


def _vectors(rng):
    en_vectors = dict(
        zip(ENGLISH_WORDS, rng.integers(-16, 17, (len(ENGLISH_WORDS), DIM)) / 16)
    )
    en_vectors |= {
        "nil": np.zeros(DIM),
        "fine": 3 * en_vectors["good"],
        "twin": en_vectors["bad"],
    }
    zh_vectors = dict(
        zip(CHINESE_IDS, rng.integers(-16, 17, (len(CHINESE_IDS), DIM)) / 16)
    )
    zh_vectors |= {"零": np.zeros(DIM), "不": zh_vectors["差"]}
    en_ids = [*range(0, 2 * len(en_vectors) - 2, 2), BIG_ID]
    return {
        "en_vectors": _make_vector_table(en_ids, en_vectors),
        "zh_vectors": _make_vector_table(list(CHINESE_IDS.values()), zh_vectors),
    }


def _make_vector_table(ids, vectors):
    """Build a word vector table with its rows reversed, to catch code that depends on row order."""
    return {
        "word_id": ids[::-1],
        "word": list(vectors)[::-1],
        "vector": pa.array(reversed(vectors.values()), FLOATS),
    }


def _make_weights_table(rng):
    tensors = {"map.w": rng.normal(size=(DIM, DIM)), "map.b": np.zeros(DIM)}
    for network in (Network(DIM, 4), Network(DIM, 3, 2)):
        tensors |= {
            f"{network.kind}.{name}": tensor
            for name, tensor in random_tensors(network, rng).items()
        }
    shapes = pa.array(
        [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
    )
    weights = pa.array(
        [tensor.ravel().astype(np.float32) for tensor in tensors.values()], FLOATS
    )
    return {
        "model_weights": {"name": list(tensors), "shape": shapes, "weights": weights}
    }


def _make_log_tables():
    n = 70
    logits = _cycle_values([2.0, -0.5, 0.0, None, nan, -1000.0, 800.0, 1e-300, -3.0], n)
    entries = list(
        zip(
            range(n),
            _cycle_values(["a", "b"], n),
            _cycle_values([BIG_ID, 1, *range(9, 130, 3)], n),
            logits,
        )
    )
    entries += [
        (100, "always-positive", BIG_ID, 9.0),
        (101, "hopeless", BIG_ID, -1000.0),
        (102, "unusable", 1, 1.0),
    ]
    validation_losses = [0.9, 0.8, 0.85, 0.86, None, 0.87, 0.88, 0.89, 0.1]
    losses = [
        (1, "valid", epoch, 0, 8, loss)
        for epoch, loss in enumerate(validation_losses, 1)
    ]
    losses += [
        (BIG_ID, "valid", epoch, 0, 8, 1 - epoch * 4e-5) for epoch in range(1, 15)
    ]
    train_steps = zip(
        [0, 1, 5, 6, 70_000, 2**31 - 1],
        [64, 64, 64, 64, 64, 3],
        [nan, 1.0, 2.0, None, 6.0, 4000.0],
    )
    losses += [(1, "train", 1, *entry) for entry in train_steps]
    batch_losses = _rows_to_columns(
        "run_id phase epoch step batch_rows loss", losses + losses[::3]
    )
    batch_losses |= {
        name: pa.array(batch_losses[name], pa.int32())
        for name in ("epoch", "step", "batch_rows")
    }
    return {
        "eval_logits": _rows_to_columns(
            "eval_id model_tag review_id logit",
            entries + entries[::4] + entries[:1] * 30,
        ),
        "batch_losses": batch_losses,
    }


def _make_landing_files_table():
    json_lines = [
        '{"overall": 5, "reviewText": "caf\\u00e9 \\"ok\\"\\r\\n\u2028", "style": {"overall": "x"}}\r',
        '{"overall": 1.5, "reviewText": ""}',
        '{"overall": 1.5, "reviewText": ""}',
        '{"overall": 2,\r"reviewText": "a lone CR is white space"}',
        "",
        " \t",
        '{"overall": 3.0, "reviewText": "neutral"}',
        '{"overall": null}',
        '{"overall": "5", "reviewText": "mistyped"}',
        '{"overall": true}',
        '{"overall": NaN}',
        '{"overall": 4, "reviewText": 7}',
        '{"overall": 4, "reviewText": {"nested": 1}}',
        '{"overall": 4, "reviewText": "cut o',
        '{"overall": 4} trailing',
        "{'overall': 4}",
        "null",
        '[{"overall": 4}]',
        '{"overall": 4e0, "reviewText": "no line end"}',
    ]
    quoted = '" a, ""b"" \\\r\nc\rd\n"'
    vector = struct.pack("<2f", 0.5, -2.0)
    delimiter_vector = b" \n \x3e\n\n\n\x3e"
    files = {
        "reviews_jsonl": {
            "a b+c%20.json.gz": "\n".join(json_lines).encode(),
            "empty.json.gz": b"",
        },
        "reviews_csv": {
            "a_even.csv": f",overall,reviewText\n7,1.0,{quoted}\n7,,NA\n,0.0,\n8,1.0, null \\\n".encode(),
            "b_mapped.csv": f'reviewText,overall\n{quoted},0.0\n#é,1.0\n#é,1.0\n"",1.0'.encode(),
            "header_only_even.csv": b",overall,reviewText\n",
        },
        "reviews_gbk": {
            "a_pos.csv": f",content,score\r\n0,很好⊕—·,5\r\n,{quoted},无\r\n,,\r\n".encode(
                "gbk"
            ),
            "a_neg.csv": ",content,score\r\n0,乗,1\r\n0,乗,1\r\nx,NA,3d".encode("gbk"),
        },
        "wordsim_tsv": {
            "w.txt": '好\t差\tgood\t"bad\t1.5\r\n\n \t\r\n手机\t\tNA\na\tb\tc\td\te\na\tb\tc\td\t1\tf\n'.encode(),
        },
        "glossary_tsv": {"g.txt": "好\t good, fine \n好\n\tx\ry\na\tb\t\n好".encode()},
        "vectors_text": {
            "a.vec": b"5 2\na 1 2 \n\xffa 3 4\n\xe3\x80\x80 5 6e-1\n\xef\xbf\xbd\xe4\xb8 -7 .5\n12 0 0\none too many\n",
            "b.vec.bz2": b"2 1\r\n7 3\r\na 0.1",
            "few.vec": b"3 1\na 1\nb 2\n",
            "short.vec": b"2 2\na 1 2\nb 1\n",
            "words.vec": b"1 2\na 1 x\n",
            "headless.vec": b"a 1 2\n",
        },
        "vectors_binary": {
            "a.bin.gz": b"3 2\na "
            + delimiter_vector
            + b"\na\xfe "
            + vector
            + "好 ".encode()
            + vector
            + b"ignored",
            "cut.bin.gz": b"2 2\na " + vector + b"b " + vector[:-1],
            "headless.bin.gz": b"a " + vector,
        },
    }
    compressors = {"gz": gzip.compress, "bz2": bz2.compress}
    rows = [
        (kind, name, compressors.get(name.rpartition(".")[2], bytes)(content))
        for kind, content_by_name in files.items()
        for name, content in content_by_name.items()
    ]
    return {
        "landing_files": {"file_id": range(len(rows))}
        | _rows_to_columns("kind file_name content", rows)
    }

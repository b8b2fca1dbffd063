"""Expected results for queries with no SQL equivalent, computed row by row in a method named after each query."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from functools import cache, cached_property
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import regex

from tests.support import plain


def threshold_label(review):
    return 0 if review.score is not None and review.score < 3 else 1


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@cache
class Expected:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.zh_reviews = sorted(self.table("zh_reviews"), key=lambda r: r.review_id)
        self.with_text = [r for r in self.zh_reviews if r.content is not None]
        self.counts = plain.WordCounts(
            (r.word, r.freq) for r in self.table("zh_dictionary")
        )
        self.zh, self.en = self._vectors("zh_vectors"), self._vectors("en_vectors")
        self.zh_ids = {r.word: r.word_id for r in self.table("zh_vectors")}
        self.zh_words = {word_id: word for word, word_id in self.zh_ids.items()}
        self.zeros = 0 * next(iter(self.en.values()))
        self.english = plain.CosineIndex(self.en)
        self.models = defaultdict(dict)
        for r in self.table("model_weights"):
            model, name = r.name.split(".", 1)
            self.models[model][name] = np.array(r.weights).reshape(r.shape)

    @cache
    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    def _vectors(self, name):
        return {
            r.word: np.array(r.vector)
            for r in sorted(self.table(name), key=lambda r: r.word_id)
        }

    def _files(self, kind):
        files = (f for f in self.table("landing_files") if f.kind == kind)
        return [
            (f.file_name, plain.decompress_file(f.file_name, f.content)) for f in files
        ]

    def _per_review(self, compute, width=1):
        return [
            (
                r.review_id,
                *([None] * width if r.content is None else compute(r.content)),
            )
            for r in self.zh_reviews
        ]

    @cache
    def tokens(self, text):
        return plain.segment(plain.compact(text), self.counts)

    def tokenizations(self):
        return {
            "en_words": [
                plain.words(r.review_text)
                for r in self.table("en_reviews")
                if r.review_text is not None
            ],
            "zh_words": [self.tokens(r.content) for r in self.with_text],
            "zh_chars": [plain.split_characters(r.content) for r in self.with_text],
        }

    def _ids(self, text, vocab_size=60_000):
        return [
            word_id if (word_id := self.zh_ids.get(token, 0)) < vocab_size else 0
            for token in self.tokens(text)
        ]

    def _decode(self, ids):
        return "".join(self.zh_words[word_id] if word_id else " " for word_id in ids)

    def _embed(self, ids):
        return [self.zh.get(self.zh_words.get(word_id), self.zeros) for word_id in ids]

    def mapped(self, word):
        return self.models["map"]["w"] @ self.zh[word] + self.models["map"]["b"]

    @cache
    def translation(self, word):
        neighbours = self.english.nearest(self.mapped(word)) if word in self.zh else []
        return neighbours[0] if neighbours else (None, None)

    @cached_property
    def glosses(self):
        lines = sorted(self.table("glossary"), key=lambda r: -r.line_id)
        return {r.cn1: gloss for r in lines if (gloss := (r.en1 or "").split(",")[0])}

    @cached_property
    def pairs(self):
        candidates = {
            pair
            for r in self.table("wordsim")
            for pair in ((r.cn1, r.en1), (r.cn2, r.en2))
        }
        candidates |= {
            (r.cn1, (r.en1 or "").split(",")[0]) for r in self.table("glossary")
        }
        return {
            (zh, en)
            for zh, en in candidates
            if zh and en and zh in self.zh and en in self.en
        }

    def fit(self, pairs):
        return plain.least_squares(
            [self.zh[zh] for zh, _ in pairs], [self.en[en] for _, en in pairs]
        )

    @cache
    def _bilstm(self, *words):
        inputs = [self.en.get(word, self.zeros) for word in words]
        probability = float(plain.sigmoid(plain.logit(self.models["bilstm"], inputs)))
        return probability, int(probability > 0.5)

    def _transfer(self, tokens):
        return len(tokens), *self._bilstm(
            *(self.translation(token)[0] for token in tokens)
        )

    def _by_characters(self, text):
        return self._transfer(plain.split_characters(text))

    @cache
    def _stacked(self, text, vocab_size=60_000):
        inputs = self._embed(([0] * 98 + self._ids(text, vocab_size))[-98:])
        probability = float(plain.sigmoid(plain.logit(self.models["stacked"], inputs)))
        return probability, int(probability >= 0.5)

    def _live_lines(self):
        return [
            line
            for line in {r.line_id: r for r in self.table("live_texts")}.values()
            if line.text
        ]

    def scan_jsonl(self):
        lines = (
            (name, line)
            for name, content in self._files("reviews_jsonl")
            for line in plain.decode_lines(content)
        )
        return [
            (name, *plain.parse_dump_record(line))
            for name, line in lines
            if line.strip()
        ]

    def prepare_reviews_stream(self):
        valid_rows = (
            row
            for row in self.scan_jsonl()
            if row[1] not in (None, 3) and row[2] is not None
        )
        return [(name, text, int(overall > 3)) for name, overall, text, _ in valid_rows]

    def scan_csv(self):
        for name, content in self._files("reviews_csv"):
            for record in plain.parse_csv_records(content, "utf-8"):
                index, overall, text = (
                    record if name.endswith("_even.csv") else (None, *record[::-1])
                )
                yield name, index and int(index), plain.number(overall), text

    def scan_csv_gbk(self):
        for name, content in self._files("reviews_gbk"):
            for index, text, score in plain.parse_csv_records(content, "gbk"):
                yield name, name[-7:-4], index, text, plain.number(score)

    def scan_tsv(self):
        for kind, columns in (
            ("wordsim_tsv", ["cn1", "cn2", "en1", "en2", "score"]),
            ("glossary_tsv", ["cn1", "en1"]),
        ):
            for name, content in self._files(kind):
                for line in plain.decode_lines(content):
                    if line.strip(" \t") and line.count("\t") < len(columns):
                        fields = dict(zip(columns, line.split("\t")))
                        texts = (
                            fields.get(column) or None
                            for column in ("cn1", "cn2", "en1", "en2")
                        )
                        yield name, *texts, plain.number(fields.get("score"))

    def scan_vectors_text(self):
        files = self._files("vectors_text")
        return [
            (name, n, *entry)
            for name, data in files
            for n, entry in enumerate(plain.parse_text_vectors(data).items())
        ]

    def scan_vectors_binary(self):
        files = self._files("vectors_binary")
        return [
            (name, n, *entry)
            for name, data in files
            for n, entry in enumerate(plain.parse_binary_vectors(data).items())
        ]

    def segment_chinese(self):
        return self._per_review(lambda text: [self.tokens(text)])

    def flatten_tokens(self):
        tokens = (
            (r.review_id, t)
            for r in self.with_text
            for t in plain.segment(plain.spaced(r.content), self.counts)
        )
        return [
            (n, *entry)
            for n, entry in enumerate(entry for entry in tokens if entry[1] != " ")
        ]

    def vocabulary_coverage(self):
        for name, docs in self.tokenizations().items():
            tokens = [token for doc in docs for token in doc]
            in_vocab = [
                token
                for token in tokens
                if token in (self.en if name == "en_words" else self.zh)
            ]
            yield name, len(tokens), len(in_vocab), len(set(tokens)), len(
                set(in_vocab)
            ), len(in_vocab) / len(tokens)

    def length_budget(self):
        lengths = [len(self.tokens(r.content)) for r in self.with_text]
        mean = statistics.fmean(lengths)
        stddev = statistics.pstdev(lengths)
        max_len = math.floor(mean + 2 * stddev)
        return [
            (
                len(lengths),
                mean,
                stddev,
                max_len,
                statistics.fmean(n < max_len for n in lengths),
            )
        ]

    def length_coverage(self):
        for corpus, max_len in (("en", 300), ("zh", 98)):
            docs = self.tokenizations()[f"{corpus}_words"]
            yield corpus, max_len, len(docs), statistics.fmean(
                len(doc) < max_len for doc in docs
            )

    def encode_capped(self):
        return self._per_review(lambda text: [self._ids(text)])

    def decode_ids(self):
        return self._per_review(lambda text: [self._decode(self._ids(text))])

    def pad_fixed(self):
        max_len = self.length_budget()[0][3]
        return self._per_review(
            lambda text: [
                len(self._ids(text)),
                ([0] * max_len + self._ids(text))[-max_len:],
            ],
            2,
        )

    def embed_sequence(self):
        return self._per_review(lambda text: [self._embed(self._ids(text))])

    def embed_mixed_script(self):
        ratios = [
            np.divide(
                self.en[self.glosses[word]],
                self.zh[word],
                out=self.zeros + np.nan,
                where=self.zh[word] != 0,
            )
            for r in self.table("glossary")
            for word in regex.findall(r"\P{White_Space}+", r.cn1 or "")
            if word in self.zh and self.glosses.get(word) in self.en
        ]
        scale = np.nan_to_num(np.nanmean(ratios, axis=0))
        for r in self.with_text:
            for position, token in enumerate(self.tokens(r.content)):
                if regex.search("[一-龥]", token) and token in self.zh:
                    yield r.review_id, position, token, "han", self.zh[token] * scale
                if regex.search("[A-Za-z]", token) and token in self.en:
                    yield r.review_id, position, token, "latin", self.en[token]

    def fit_alignment(self):
        return [
            (n, row, float(bias))
            for n, (row, bias) in enumerate(zip(*self.fit(self.pairs)))
        ]

    def refine_alignment(self):
        matches = {}
        for _ in range(3):
            weights, bias = self.fit(self.pairs | set(matches))
            mapped = {word: weights @ vector + bias for word, vector in self.zh.items()}
            zh_index = plain.CosineIndex(mapped)
            forward = (
                (zh, en, cosine)
                for zh in mapped
                for en, cosine in self.english.nearest(mapped[zh])
            )
            matches = {
                (zh, en): cosine
                for zh, en, cosine in forward
                if zh_index.nearest(self.en[en])[0][0] == zh
            }
        return [(*pair, cosine, pair in self.pairs) for pair, cosine in matches.items()]

    def nearest_word(self):
        return [(word, *self.translation(word)) for word in self.zh]

    def nearest_words_top10(self):
        vocab = {
            token for r in self.with_text for token in self.tokens(r.content)
        } & set(self.zh)
        return [
            (w, rank, *hit)
            for w in vocab
            for rank, hit in enumerate(self.english.nearest(self.mapped(w), 10), 1)
        ]

    def translate_tokens(self):
        def translate(text):
            words = [
                self.translation(token)[0] for token in plain.split_characters(text)
            ]
            return len(words), words, [self.en.get(word, self.zeros) for word in words]

        return self._per_review(translate, 3)

    def lookup_translation(self):
        def translate(text):
            return [self.glosses.get(t) for t in self.tokens(text)], sum(
                t in self.glosses for t in self.tokens(text)
            )

        return self._per_review(translate, 2)

    def translation_precision(self):
        ranked = {zh: self.english.nearest(self.mapped(zh), 10) for zh, _ in self.pairs}
        for k in (1, 5, 10):
            hits = sum(
                any((zh, en) in self.pairs for en, _ in neighbours[:k])
                for zh, neighbours in ranked.items()
            )
            yield k, len(ranked), hits, hits / len(ranked)

    def score_bilstm(self):
        for r in self.table("en_reviews"):
            tokens = [
                word if word in self.en else "<unk>"
                for word in plain.words(r.review_text or "")[:300]
            ]
            yield r.review_id, *(
                (None, None)
                if r.review_text is None
                else self._bilstm("<s>", *tokens, "</s>")
            )

    def score_stacked_lstm(self):
        return self._per_review(self._stacked, 2)

    def _labelled(self, rows):
        return [
            (r.review_id, threshold_label(r), *row[1:])
            for r, row in zip(self.zh_reviews, rows)
        ]

    def crosslingual_sentiment(self):
        return self._labelled(self._per_review(self._by_characters, 3))

    def crosslingual_sentiment_words(self):
        return self._labelled(
            self._per_review(lambda text: self._transfer(self.tokens(text)), 3)
        )

    def lexicon_transfer_sentiment(self):
        def score(text):
            words = [self.glosses.get(token) for token in self.tokens(text)]
            return sum(word in self.en for word in words), *self._bilstm(*words)

        return self._per_review(score, 3)

    def product_sentiment(self):
        reviews_by_product = group_by_key(
            (r.product_id, r) for r in self.zh_reviews if r.product_id is not None
        )
        for product_id, reviews in reviews_by_product.items():
            with_text = (r for r in reviews if r.content is not None)
            scored = [
                (threshold_label(r), *self._by_characters(r.content)[1:])
                for r in with_text
            ]
            metrics = [
                statistics.fmean(values)
                for values in zip(*((p, y == pred) for y, p, pred in scored))
            ]
            yield product_id, len(reviews), len(scored), sum(
                pred for *_, pred in scored
            ), *(metrics or [None, None])

    def accuracy_by_coverage(self):
        def get_coverage_bucket(tokens):
            return (
                10 * sum(token in self.zh for token in tokens) // len(tokens)
                if tokens
                else 0
            )

        results = (
            (r, threshold_label(r) == self._by_characters(r.content)[2])
            for r in self.with_text
        )
        groups = group_by_key(
            (get_coverage_bucket(plain.split_characters(r.content)), correct)
            for r, correct in results
        )
        return [
            (bucket, len(hits), sum(hits), statistics.fmean(hits))
            for bucket, hits in groups.items()
        ]

    def model_agreement(self):
        counts = Counter(
            (
                threshold_label(r),
                self._by_characters(r.content)[2],
                self._stacked(r.content)[1],
            )
            for r in self.with_text
        )
        return [
            (*combination, counts[combination])
            for combination in product((0, 1), repeat=3)
        ]

    def misclassified(self):
        for r in self.with_text:
            label, (probability, prediction) = int(
                r.source_file == "pos"
            ), self._stacked(r.content)
            if r.row_index and label != prediction:
                yield r.review_id, label, prediction, probability, self._decode(
                    ([0] * 98 + self._ids(r.content))[-98:]
                )

    def score_stream(self):
        scores = (
            (line.line_id, *self._stacked(line.text, 30_000))
            for line in self._live_lines()
        )
        return [
            (line_id, probability, "positive" if pred else "negative")
            for line_id, probability, pred in scores
        ]

    def crosslingual_stream(self):
        return [
            (line.line_id, *self._by_characters(line.text))
            for line in self._live_lines()
        ]

    def hourly_polarity_stream(self):
        events = (line for line in self._live_lines() if line.sent_at is not None)
        hour_start = {"minute": 0, "second": 0, "microsecond": 0}
        by_hour = group_by_key(
            (line.sent_at.replace(**hour_start), self._stacked(line.text, 30_000))
            for line in events
        )
        return [
            (hour, len(s), sum(y for _, y in s), statistics.fmean(p for p, _ in s))
            for hour, s in by_hour.items()
        ]

    def translation_table_stream(self):
        line_ids = group_by_key(
            (token, line.line_id)
            for line in self._live_lines()
            for token in self.tokens(line.text)
        )
        return [
            (word, *self.translation(word), len(ids), min(ids))
            for word, ids in line_ids.items()
            if word in self.zh
        ]

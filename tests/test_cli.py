"""End-to-end CLI tests that chain jobs together, starting from raw files."""

from __future__ import annotations

import bz2
import gzip
import json

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import Expected
from tonebridge import cli

FAST_TRAINING_ARGS = "--epochs 2 --batch-size 8 --workers 1 --learning-rate 0.01"


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        cli.main(command.split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture(scope="module")
def raw(toy, tmp_path_factory):
    """Write the toy tables in their raw formats. The JSONL dump and the glossary each get one malformed line."""
    en, zh = (
        toy[name].filter("review_id < 500").collect()
        for name in ("en_reviews", "zh_reviews")
    )
    header = b"60 12\n"
    text_vectors = "".join(
        f"{r.word} {' '.join(map(str, r.vector))}\n"
        for r in toy["zh_vectors"].collect()
    )
    entries = [
        f"{r.word} ".encode() + np.float32(r.vector).tobytes()
        for r in toy["en_vectors"].collect()
    ]
    dump = (
        "".join(
            json.dumps({"overall": r.overall, "reviewText": r.review_text}) + "\n"
            for r in en
        )
        + "{"
    )
    labelled_csv = "".join(
        f"{r.review_id},{float(r.overall > 3)},{r.review_text}\n" for r in en
    )
    files = {
        "zh.vec.bz2": bz2.compress(header + text_vectors.encode()),
        "en.bin.gz": gzip.compress(header + b"".join(entries)),
        "dump.json.gz": gzip.compress(dump.encode()),
        "films_even.csv": f",overall,reviewText\n{labelled_csv}".encode(),
        "wordsim.txt": "".join(
            "\t".join(r[:4]) + "\t1\n" for r in toy["wordsim"].collect()
        ).encode(),
        "glossary.txt": (
            "".join(f"{r.cn1}\t{r.en1},x\n" for r in toy["glossary"].collect())
            + "a\tb\tc"
        ).encode(),
    }
    for polarity in ("pos", "neg"):
        records = "".join(
            f"{r.review_id},{r.content},{r.score}\r\n"
            for r in zh
            if r.source_file == polarity
        )
        files[f"phone_{polarity}.csv"] = f",content,score\r\n{records}".encode("gbk")
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, content in files.items():
        (raw_dir / name).write_bytes(content)
    return raw_dir


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_crosslingual_pipeline_end_to_end(spark, run, raw, tmp_path):
    out = tmp_path
    lexicon_args = f"--wordsim {raw}/wordsim.txt --wordsim-format tsv --glossary {raw}/glossary.txt --glossary-format tsv"
    merged = run(f"build-lexicon {lexicon_args} --output {out}/a")["merged"]
    assert (merged["n_complete"], merged["n_distinct"]) == (80, 60)
    assert collect_rows(
        spark.read.parquet(f"{out}/a/_quarantine/glossary").drop("file")
    ) == [("glossary.txt", "a\tb\tc")]

    assert run(f"load-vectors --path {raw}/zh.vec.bz2 --output {out}/zh") == {
        "n_entries": 60,
        "n_rejected": 0,
    }
    en_vector_args = f"--en-vectors {raw}/en.bin.gz --en-vectors-format binary"
    vector_args = f"--zh-vectors {out}/zh/vectors {en_vector_args}"
    embedded = run(
        f"embed-lexicon --lexicon {out}/a/lexicon {vector_args} --output {out}/b"
    )
    assert embedded == {"n_pairs": 60, "n_embedded": 60}
    test_metrics = run(
        f"align-languages --pairs {out}/b/pairs --test-share 0.25 --seed 1 --output {out}/c"
    )["test"]
    assert test_metrics["n_pairs"] == 15 and test_metrics["mse"] < 1e-10

    corpus_args = f"--corpus {raw}/films_even.csv --corpus-format csv"
    run(
        f"train-english {corpus_args} {en_vector_args} --units 16 {FAST_TRAINING_ARGS} --output {out}/d"
    )
    review_args = f"--zh-reviews {raw}/phone_* --zh-reviews-format gbk-by-name"
    model_args = f"--mapping {out}/c/map --bilstm {out}/d/model"
    report = run(
        f"score-crosslingual {review_args} {vector_args} {model_args} --output {out}/e"
    )
    assert report["n_scored"] == 500 and report["micro_f1"] > 0.85


def test_trains_and_scores_chinese_model_from_raw_files(run, raw, toy, tmp_path):
    review_args = f"--zh-reviews {raw}/phone_* --zh-reviews-format gbk"
    input_args = f"{review_args} --zh-vectors {raw}/zh.vec.bz2 --zh-vectors-format text --tokenizer new-words"
    report = run(
        f"train-chinese {input_args} --zh-dictionary {toy.path('zh_dictionary')} {FAST_TRAINING_ARGS} --output {tmp_path}"
    )
    assert report["test_accuracy"] > 0.9
    assert (
        run(
            f"score-chinese {review_args} --stacked {tmp_path}/model --output {tmp_path}/again"
        )["n_scored"]
        == 500
    )


def test_jobs_accept_vector_limit_and_lexicon_with_index_column(
    run, raw, toy, tmp_path
):
    toy["glossary"].toDF("", "cn1", "en1").write.csv(f"{tmp_path}/lexicon", header=True)
    en_vector_args = (
        f"--en-vectors {raw}/en.bin.gz --en-vectors-format binary --en-vectors-limit 25"
    )
    vector_args = f"{en_vector_args} --zh-vectors {toy.path('zh_vectors')}"
    assert (
        run(
            f"embed-lexicon --lexicon {tmp_path}/lexicon {vector_args} --output {tmp_path}/a"
        )["n_embedded"]
        == 25
    )
    training_args = (
        f"--corpus {toy.path('en_reviews')} {en_vector_args} --units 2 --epochs 1"
    )
    assert (
        run(f"train-english {training_args} --output {tmp_path}/b")["n_vector_entries"]
        == 25
    )


def test_ingests_mixed_format_directory(run, raw, tmp_path):
    report = run(f"ingest-reviews --paths {raw} --output {tmp_path}")
    assert (report["n_files_loaded"], report["n_files_rejected"], report["n_kept"]) == (
        4,
        4,
        1_500,
    )


def test_rerun_overwrites_prepared_corpus(spark, run, raw, tmp_path):
    io_args = (
        f"--en-reviews {raw}/dump.json.gz --en-reviews-format jsonl --output {tmp_path}"
    )
    written_counts = run(f"prepare-reviews {io_args}")["written"]
    balanced_report = run(
        f"prepare-balanced-reviews {io_args} --class-size 20 --seed 3"
    )
    assert sum(written_counts.values()) == 500
    assert balanced_report == {
        "eligible": written_counts,
        "written": {"negative": 20, "positive": 20},
    }
    corpus_df = spark.read.csv(f"{tmp_path}/corpus", header=True)
    assert corpus_df.columns[0] == "review_id" and corpus_df.count() == 40


def test_stream_scoring_with_exported_model(spark, run, awkward, tmp_path):
    def build_table_args(*names):
        return " ".join(
            f"--{name.replace('_', '-')} {awkward.path(name)}" for name in names
        )

    run(
        f"export-models {build_table_args('model_weights', 'en_vectors', 'zh_vectors')} --output {tmp_path}/models"
    )
    path_args = f"--stacked {tmp_path}/models/stacked --output {tmp_path}/scores --checkpoint {tmp_path}/checkpoint"
    run(f"stream-scores {build_table_args('live_texts', 'zh_dictionary')} {path_args}")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores").drop("batch_id"),
        Expected(awkward.folder).score_stream(),
    )


def test_malformed_vector_file_fails_job(run, raw, tmp_path):
    vector_args = (
        f"--zh-vectors {raw}/glossary.txt --zh-vectors-format text --en-vectors unused"
    )
    with pytest.raises(ValueError, match="glossary.txt is broken: no valid header"):
        run(f"embed-lexicon --lexicon {tmp_path} {vector_args} --output {tmp_path}")


def test_table_with_wrong_schema_raises_instead_of_reading_as_empty(
    run, awkward, tmp_path
):
    with pytest.raises(
        ValueError, match="is no en_reviews table: it lacks overall, review_text"
    ):
        run(
            f"prepare-reviews --en-reviews {awkward.path('zh_reviews')} --output {tmp_path}"
        )


def test_rejects_invalid_options(run, toy, tmp_path):
    input_args = (
        f"--corpus {toy.path('en_reviews')} --en-vectors {toy.path('en_vectors')}"
    )
    with pytest.raises(ValueError, match="batch_size must be positive"):
        run(f"train-english {input_args} --batch-size 0 --output {tmp_path}")
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(
            ["prepare-reviews", "--en-reviews", "reviews", "--output", ""]
        )

"""The command-line jobs: exact lines in exact order from small files, several inputs, and no overwriting."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.errors import AnalysisException

from siftwork.plans import text, web


@pytest.fixture()
def books(tmp_path):
    (tmp_path / "one.txt").write_text("The cat's hat, the HAT\nzebra  Élan\n\n" + "tail " * 7, encoding="utf-8")
    (tmp_path / "two.txt").write_text("apple the cat\x0bdog\tzebra\n" + "hat " * 6, encoding="utf-8")
    return [str(tmp_path / "one.txt"), str(tmp_path / "two.txt")]


def lines(folder) -> list[str]:
    """All lines of a written folder, part file after part file."""
    return [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8").read().split("\n")[:-1]]


def test_weighted_word_count_of_several_files(spark, books, tmp_path):
    text.weighted_word_count_files(spark, books, str(tmp_path / "out"))
    assert lines(tmp_path / "out") == [
        "HAT\t2", "The\t2", "apple\t2", "cat\x0bdog\t2", "cat's\t2", "hat\t12", "hat,\t2", "tail\t14", "the\t4", "zebra\t4", "Élan\t2"]


def test_top_words_of_files(spark, books, tmp_path):
    text.top_words_files(spark, [str(tmp_path / "*.txt")], str(tmp_path / "out"))
    assert lines(tmp_path / "out") == ["hat\t8", "tail\t7"]


def test_stopword_tokens_of_files(spark, books, tmp_path):
    text.stopword_tokens_files(spark, books[:1], str(tmp_path / "out"))
    assert lines(tmp_path / "out") == ["cat's", "hat", "hat,", *["tail"] * 7, "zebra", "élan"]


def test_listing_report_file(spark, tmp_path):
    rows = [(2, 0, "0 title: B"), (1, 1, "1 title: null"), (1, 0, "0 title: A")]
    web.write_listing_report(spark.createDataFrame(rows, "page_id long, position int, line string"), str(tmp_path / "out"))
    assert lines(tmp_path / "out") == ["0 title: A", "1 title: null", "0 title: B"]


@pytest.mark.parametrize("job", [text.weighted_word_count_files, text.top_words_files, text.stopword_tokens_files])
def test_existing_folders_are_left_alone(spark, books, tmp_path, job):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "mine").write_text("x")
    with pytest.raises(AnalysisException):
        job(spark, books, str(tmp_path / "out"))
    assert (tmp_path / "out" / "mine").read_text() == "x"

"""Test that each CLI command reads its input tables and writes its output. All texts are synthetic test data."""

import os
import random

import pytest

from tests.llm.corpora import generate_text
from tickflow.llm.cli import main
from tickflow.llm.token_store import TokenStore
from tickflow.llm.web_archive import WebArchive

TEXTS = [generate_text(random.Random(i % 2), 40) for i in range(3)]


@pytest.fixture(scope="module")
def run(write_corpus, frame):
    """Return a CLI runner that expands `@table` arguments to table paths in a small test corpus."""
    rows = [(doc_id, text, text) for doc_id, text in enumerate(TEXTS)]
    corpus_dir = write_corpus(documents=rows, pages=rows, benchmark=[(1, TEXTS[1])])
    frame([(TEXTS[1], 1.0)], "source STRING, weight DOUBLE").write.parquet(
        f"{corpus_dir}/weights.parquet"
    )
    return lambda command: main(
        [
            f"{corpus_dir}/{arg[1:]}.parquet" if arg[0] == "@" else arg
            for arg in command.split()
        ]
    )


@pytest.mark.parametrize(
    ("command", "rows", "column"),
    [
        ("shard --shards 2", 3, "slot"),
        ("quality --labels @labels", 3, "kept"),
        ("secrets --ledger {folder}/ledger --identity doc_id,source", 3, "findings"),
        ("mix --weights @weights", 2, "source"),
        ("repeats --min-bytes 20", 3, "kept_bytes"),
        ("score --training @benchmark", 3, "score"),
        ("similar", 3, "n_links"),
        ("decontaminate --benchmark @benchmark", 2, "source"),
    ],
)
def test_command_writes_output_table(spark, run, tmp_path, command, rows, column):
    run(
        f"{command.format(folder=tmp_path)} --input @documents --output {tmp_path}/result"
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert (result_df.count(), result_df.columns[-1]) == (rows, column)


def test_commands_write_token_store_and_web_archive(spark, run, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    run(
        f"tokenize --input @documents --output {tmp_path}/ids --tokenizer {tokenizer_path}"
    )
    run(f"archive-pages --input @pages --output {tmp_path}/first")
    run(f"export-warc --input {tmp_path}/first --output {tmp_path}/files")
    run(f"import-warc --input {tmp_path}/files --output {tmp_path}/second")
    assert TokenStore(spark, f"{tmp_path}/ids").read().count() == 3
    assert (
        WebArchive(spark, f"{tmp_path}/second").pages().filter("refers_to = 0").count()
        == 1
    )

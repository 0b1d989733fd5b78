import random

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, generate_edge_case_documents, split_words
from tests.support import data_folder

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id BIGINT, quality INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


@pytest.fixture(scope="session")
def write_corpus(frame, tmp_path_factory):
    """Return a function that writes each table's rows to a new corpus directory. Omitted tables are empty."""

    def write_tables(**tables):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            frame(tables.get(name, []), schema).repartition(3).write.parquet(
                f"{corpus_dir}/{name}.parquet"
            )
        return str(corpus_dir)

    return write_tables


@pytest.fixture(scope="session")
def awkward_corpus(write_corpus):
    rng = random.Random(1)
    documents = generate_edge_case_documents()
    tokenized_samples = [split_words(text) for _, text, _ in rng.sample(documents, 25)]
    items = [
        ", ".join(words[2 : rng.choice([3, 7, 12, 30])]).upper()
        for words in tokenized_samples
    ]
    return write_corpus(
        documents=documents,
        labels=[
            (doc_id, rng.choice([1, 1, 1, 0, None])) for doc_id, _, _ in documents[::2]
        ]
        + [(9999, 0)],
        benchmark=[
            *enumerate(items),
            (2, items[3]),
            (100, items[2]),
            (101, None),
            (102, " ... "),
            (103, "ONE"),
        ],
        pages=[
            (doc_id, rng.choice([None, "http://a.example/ \r\n\r\nx"]), text)
            for doc_id, text, _ in documents
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(write_corpus):
    return write_corpus()


@pytest.fixture(scope="session", params=["awkward", "empty", "sf0.01"])
def corpus(request):
    """Return a corpus directory, parametrized over edge-case, empty and typical data."""
    if request.param.startswith("sf"):
        return data_folder(request.param)
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def as_if_large(settings_changed):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_changed(overrides):
        yield

"""Small corpora with many edge cases. All texts are synthetic test data."""

import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
TEXT_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "two one",
    "no break and\x85other\x1cblanks   stay",
    "İİ ÀÉ àé ß \U0001f642 漢字 " * 9,
    "nul\x00inside nul\x00\x00inside nul",
    "it's   they'll\n\n 've 12,5 a.b., c ,d <|endoftext|> e<|endoftext|>  f \n",
    "a" * 400,
    "ab" * 300,
    "x" * 70 + "1 " + "x" * 70 + "2",
    "same line\nsame line\n \n \nsame line\r\n# | <b> $5 & 100%",
]

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "_salt address before blob block cell first_slot group key key_hash left node offset overlap planned range "
    "rank row row_hash salt salts spans_id start verdict version weight"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text with heavily skewed word frequencies and occasional line breaks."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return "".join(
        f"w{word_id:x}é"[: 3 + word_id % 3] + rng.choice(" " * 14 + "\n")
        for word_id in word_ids
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(500)}"
    return " ".join(words)


def generate_edge_case_documents(seed: int = 3) -> list[tuple]:
    """Generate document rows with non-contiguous IDs.

    Includes edge-case texts, a very long document, exact and near duplicates, shared passages and a hot source key.
    """
    rng = random.Random(seed)
    originals = [
        generate_text(rng, rng.choice([3, 15, 40, 150, 400])) for _ in range(60)
    ]
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        generate_text(rng, 260_000),
        *rng.choices(originals, k=15),
        *[originals[0]] * 60,
    ]
    texts += [
        replace_random_words(rng, text, rng.choice([1, 2, 5]))
        for text in rng.choices(originals, k=40)
    ]
    texts += [
        replace_random_words(rng, base_text, rng.choice([1, 2, 3, 4, 6]))
        for _ in range(70)
    ]
    texts += [
        generate_text(rng, rng.randrange(30))
        + passage
        + generate_text(rng, rng.randrange(30))
        for _ in range(60)
    ]
    doc_ids = rng.sample(range(-500, 5000), len(texts))
    sources = rng.choices(
        ["hot"] * 6 + ["b", "B", "é", "\U0001f642", "Ａ", "", None], k=len(texts)
    )
    return [
        *zip(doc_ids, texts, sources, strict=True),
        (2**62, passage, "hot"),
        (6000, None, "wordless"),
    ]


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a corpus table as row tuples."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def split_words(
    text: str | None, *, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, optionally lowercasing ASCII letters only."""
    text_bytes = (text or "").encode()
    return re.findall(pattern, (text_bytes.lower() if lower else text_bytes).decode())


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    """Return all sliding windows of `width` consecutive items."""
    return list(zip(*(items[offset:] for offset in range(width)), strict=False))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns named after intermediate columns and the uppercased `output_columns`."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [
                *CONFLICTING_COLUMNS,
                *map(str.upper, output_columns),
                "odd.name",
            ]
        }
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the pass-through columns from `with_conflicting_columns` are unchanged and all names are unique."""
    assert result_df.select(
        *CONFLICTING_COLUMNS, "`odd.name`"
    ).distinct().collect() == [(*CONFLICTING_COLUMNS, "odd.name")]
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)

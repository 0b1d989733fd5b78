"""Queries that run each corpus operator with production settings, given a Spark session and a corpus directory.

A corpus directory contains a `<table>.parquet` export for each of `documents`, `labels`, `benchmark` and `pages`.
Every query returns one row per document or page, with digests in place of long values. Operators write their output
to scratch space.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.columns import utf8
from tickflow.llm.decontamination import find_overlap
from tickflow.llm.language_model import fit_language_model
from tickflow.llm.mixing import cyclic_weights, plan_mix
from tickflow.llm.quality import assess_quality, fit_quality_model
from tickflow.llm.repeats import remove_repeats
from tickflow.llm.secret_scans import BASE_RULES, BlobLedger
from tickflow.llm.sharding import assign_shards, link_exact_duplicates, stored_size
from tickflow.llm.similarity import cluster_near_duplicates
from tickflow.llm.token_store import TokenStore, ids_checksum
from tickflow.llm.web_archive import WebArchive
from tickflow.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def token_ids(spark: SparkSession, corpus: str) -> DataFrame:
    """Tokenize texts with the byte-level BPE in `TOKENIZER_DIR`, store the ids, and read back offsets and checksums."""
    store = TokenStore(spark, new_scratch_path(spark, "token-store"))
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store.write(read_corpus_table(spark, corpus, "documents"), tokenizer_file)
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates where they fit."""
    documents = read_corpus_table(spark, corpus, "documents")
    checksummed = documents.withColumn("text_crc32", F.crc32(utf8("text")))
    sharded = assign_shards(
        checksummed, link_exact_duplicates(documents), stored_size("text")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Archive every page as a WARC response or revisit record, then read the records back and summarize them."""
    archive = WebArchive(spark, new_scratch_path(spark, "web-archive"))
    archive.add_pages(read_corpus_table(spark, corpus, "pages"))
    payload_columns = F.length("content").cast("long").alias("payload_bytes"), F.sha2(
        "content", 256
    ).alias("payload_digest")
    return archive.pages().select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the model trained on `labels`."""
    documents = read_corpus_table(spark, corpus, "documents")
    scored = assess_quality(
        documents,
        fit_quality_model(documents, read_corpus_table(spark, corpus, "labels")),
    )
    statistics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *statistics, "base_failed", "kept", "quality_score")


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Scan all texts for secrets using a new ledger. Count and hash the base rule findings, and list all findings."""
    ledger = BlobLedger(spark, new_scratch_path(spark, "blob-ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return ledger.with_findings(read_corpus_table(spark, corpus, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 150 percent of the corpus, capped at two epochs."""
    documents = read_corpus_table(spark, corpus, "documents")
    plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and summarize each document's removed and retained bytes."""
    documents = read_corpus_table(spark, corpus, "documents")
    n_bytes = F.length(utf8("text")).cast("long")
    return remove_repeats(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score all documents with a suffix tree and a unigram baseline, both trained on six sevenths of the corpus."""
    documents = read_corpus_table(spark, corpus, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(documents.filter(~held_out), score_training=True)
    scores = model.training_scores().unionByName(
        model.score(documents.filter(held_out))
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_copy_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.9 on three-word shingles)."""
    return cluster_near_duplicates(
        read_corpus_table(spark, corpus, "documents"),
        width=3,
        threshold=0.9,
        count_links=True,
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap = find_overlap(
        read_corpus_table(spark, corpus, "documents"),
        read_corpus_table(spark, corpus, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )

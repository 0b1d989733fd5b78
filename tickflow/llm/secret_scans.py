"""Incremental secret scanning over all file versions, using only DataFrame operations."""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.columns import content_address, utf8
from tickflow.llm.frames import (
    freeing_shuffles,
    salted_join,
    materialize,
    unique_column_name,
)
from tickflow.sources.folders import Folder
from tickflow.sources.writers import appending

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret from the leftmost, non-overlapping matches of a Java regex.

    The pattern must never match an empty string, and capture group `group` must end where the match ends.
    Matches whose group is shorter than `min_length` characters are dropped. The finding spans that group, or the
    entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12, whole_match=True),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)


class BlobLedger:
    """A Parquet ledger of the rule versions that have scanned each distinct text, and their findings.

    Only digests and offsets are stored, never secrets. Each entry is written together with its findings, so the
    next scan resumes an interrupted one, and duplicate entries are harmless.

    The `versions` DataFrame needs a `text` column and may have any others. Its `identity` columns identify a row,
    for example by path and commit. Null text is treated as empty. Duplicate rows and null identities are allowed.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: Sequence[SecretRule] = RULES
    ):
        self.spark = spark
        self.root = root
        self.rules = tuple(dict.fromkeys(rules))
        Folder(spark, root).create()

    def entries(self) -> DataFrame:
        """Return one row per `blob` and scan, with the versions of the `rules` that ran and their `findings`."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.root)

    def scan(self, versions: DataFrame, identity: Sequence[str] = ("doc_id",)) -> int:
        """Scan the (text, rule version) pairs that are not yet in the ledger, and return their count."""
        hashed = versions.select(
            _blob_digest().alias("blob"), F.xxhash64(*identity).alias("holder"), "text"
        )
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        blobs = (
            hashed.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
        )
        pending_rules = F.array_except(
            self._versions(), F.coalesce("seen", F.array())
        ).alias("rules")
        pending = materialize(
            blobs.select("blob", "holder", pending_rules).filter(F.size("rules") > 0),
            "unseen-blobs",
        )
        num_pairs = pending.agg(F.sum(F.size("rules"))).first()[0] or 0
        if num_pairs:
            # Fetch each text from a single source row. Adding `holder` to the join key avoids skew on frequent texts.
            texts = (
                hashed.join(pending, ["blob", "holder"])
                .dropDuplicates(["blob", "holder"])
                .fillna({"text": ""})
            )
            with freeing_shuffles(self.spark):
                appending(_scan_texts(texts, self.rules)).parquet(self.root)
        return num_pairs

    def with_findings(
        self, versions: DataFrame, identity: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Run an incremental `scan`, then add each row's `findings` for the current rules.

        Findings are structs of `kind`, `start` and `end`, sorted by start and then by rule order. Offsets are in
        code points, and `end` is exclusive.
        """
        self.scan(versions, identity)
        blob_col = unique_column_name("blob", versions)
        kinds = F.lit([rule.kind for rule in self.rules])
        exploded = self.entries().select(
            F.col("blob").alias(blob_col), F.inline("findings")
        )
        ranked = exploded.withColumn(
            "rank", F.array_position(self._versions(), F.col("rule")).cast("int")
        )
        sorted_spans = F.array_sort(F.collect_set(F.struct("start", "rank", "end")))
        findings = F.transform(
            sorted_spans,
            lambda span: F.struct(kinds[span["rank"] - 1], span["start"], span["end"]),
        )
        findings_by_blob = (
            ranked.filter(F.col("rank") > 0)
            .groupBy(blob_col)
            .agg(findings.cast(_FINDINGS_TYPE).alias("findings"))
        )
        hashed = versions.drop("findings").withColumn(blob_col, _blob_digest())
        joined = salted_join(
            hashed, findings_by_blob, blob_col, F.struct(*identity), "left"
        )
        return joined.withColumn("findings", F.coalesce("findings", F.array())).drop(
            blob_col
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])


def _blob_digest() -> Column:
    return content_address(utf8("text"))


def _scan_texts(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger entries from rows of `blob`, `text` and pending `rules`.

    Spark returns regex matches and the text between them, but not their offsets, so those are derived from a
    running sum of the lengths.
    """
    matches = texts.select(
        "blob",
        "rules",
        F.inline_outer(F.concat(*(_extract_match_lengths(rule) for rule in rules))),
    )
    window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = matches.repartition("blob").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(window)
    )
    finding = F.struct("rule", (F.col("end") - F.col("secret")).alias("start"), "end")
    return with_offsets.groupBy("blob", "rules").agg(
        F.collect_list(F.when(F.col("passes"), finding)).alias("findings")
    )


def _extract_match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of the preceding `gap`, the match and its `secret` for each match of a pending rule.

    `passes` indicates whether the capture group meets the rule's `min_length`.
    """
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["match" if rule.whole_match else "value"]).alias("secret"),
            (F.length(segment["value"]) >= rule.min_length).alias("passes"),
        )

    rule_applies = F.array_contains("rules", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return F.when(rule_applies, F.transform(segments, measure_segment)).otherwise(
        F.array()
    )
